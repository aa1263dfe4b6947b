"""Sequential models of the change feed, to check the distributed operators against.

They read messages one by one in arrival order and keep plain dictionaries.
"""

import decimal
import json

import pyarrow.parquet as pq


def arrived(table_file):
    """Messages of a topic in arrival order."""
    rows = pq.read_table(table_file).to_pylist()
    return sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def parsed(text):
    """The JSON object of a message with numbers as written, or None."""

    def no_repeats(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        found = json.loads(text, parse_float=Written, parse_int=Written, object_pairs_hook=no_repeats)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


class Written(str):
    """A number's text."""


def cell(value):
    """Text of a cell; an empty string and null are None."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return value or None


def rule_events(folder):
    """(time or None, key, rule or None) of every rule set or deleted, in order."""
    events = [(None, (r["source_table"], r["operate_type"]), r) for r in pq.read_table(f"{folder}/rule_snapshot.parquet").to_pylist()]
    for message in sorted(pq.read_table(f"{folder}/rule_changes.parquet").to_pylist(), key=lambda r: (r["timestamp"], r["offset"])):
        change = parsed(message["value"])
        if not change or change.get("op") not in ("c", "r", "u", "d"):
            continue
        key = lambda row: (row["source_table"], row["operate_type"])
        before, after = change.get("before"), change.get("after")
        if before and (change["op"] == "d" or (change["op"] == "u" and key(before) != key(after))):
            events.append((message["timestamp"], key(before), None))
        if change["op"] != "d":
            events.append((message["timestamp"], key(after), after))
    return events


def dimension_columns(folder):
    """Columns of each dimension table, from the first valid insert rule."""
    found = {}
    for _, (_, operation), rule in rule_events(folder):
        if rule and operation == "insert" and rule["sink_type"] == "hbase":
            columns = rule["sink_columns"].split(",")
            if (rule["sink_pk"] or "id") in columns:
                found.setdefault(rule["sink_table"], columns)
    return found


def outcome(rule):
    """Where a rule sends a change."""
    if rule is None:
        return "no_rule"
    if rule["sink_type"] == "kafka":
        return "fact"
    if rule["sink_type"] != "hbase":
        return "unsupported_sink"
    return "dimension" if (rule["sink_pk"] or "id") in rule["sink_columns"].split(",") else "bad_rule"


def routed(folder):
    """Valid changes in arrival order: message, table, type, route, rule and data."""
    events = rule_events(folder)
    for message in arrived(f"{folder}/db_changes.parquet"):
        change = parsed(message["value"])
        if change is None or not isinstance(change.get("table"), str) or isinstance(change["table"], Written):
            continue
        if not change["table"].strip() or not isinstance(change.get("data"), dict):
            continue
        kind = "insert" if change.get("type") == "bootstrap-insert" else change.get("type")
        rules = {}
        for time, key, rule in events:
            if time is None or time <= message["timestamp"]:
                rules[key] = rule
        rule = rules.get((change["table"], kind))
        yield message, change["table"], kind, outcome(rule), rule, change["data"]


def facts(folder):
    """(message, topic, kept cells as text) of every change routed to a fact topic."""
    for message, _, _, route, rule, data in routed(folder):
        if route == "fact":
            kept = rule["sink_columns"].split(",")
            yield message, rule["sink_table"], {k: cell(v) for k, v in data.items() if k in kept}


def latest_facts(folder, topic):
    """Cells of each id's latest fact on a topic."""
    return {cells["id"]: cells for _, t, cells in facts(folder) if t == topic and cells.get("id") is not None}


def dimension_writes(folder):
    """(message, table, key, type, cells) of every change written to a dimension table."""
    columns = dimension_columns(folder)
    for message, _, kind, route, rule, data in routed(folder):
        key = cell(data.get(rule["sink_pk"] or "id")) if route == "dimension" else None
        if key is not None:
            kept = rule["sink_columns"].split(",")
            table = rule["sink_table"]
            yield message, table, key, kind, {k: cell(v) for k, v in data.items() if k in kept and k in columns.get(table, [])}


def dimensions(folder, on_delete="upsert"):
    """Rows of every dimension table, {(table, key): cells}."""
    rows = {}
    for _, table, key, kind, cells in dimension_writes(folder):
        if kind == "delete" and on_delete == "delete":
            rows.pop((table, key), None)
        else:
            rows.setdefault((table, key), {}).update(cells)
    return rows


def whole_number(text):
    """An integer of plain text, else None."""
    return int(text) if text and text.lstrip("+-").isdecimal() and text.isascii() else None


def amount(text):
    """A decimal with two places of plain text, else None."""
    try:
        value = decimal.Decimal(text) if text and not set(text) - set("+-.0123456789") else None
    except decimal.InvalidOperation:
        return None
    return value if value is not None and value == round(value, 2) else None


def log_records(folder, copies=True):
    """(message, record, kind, repaired flag) of accepted log records in arrival order."""
    first_days, seen = {}, set()
    for message in arrived(f"{folder}/app_log.parquet"):
        record = parsed(message["value"])
        common = (record or {}).get("common")
        if not isinstance(common, dict) or common.get("mid") is None:
            continue
        time = record.get("ts")
        time = int(time) if isinstance(time, Written) and time.lstrip("-").isdigit() else None
        kind = "start" if isinstance(record.get("start"), dict) else "page"
        page = record.get("page") if isinstance(record.get("page"), dict) else None
        claims = common.get("is_new") == "1"
        if (claims and time is None) or (kind == "page" and record.get("displays") and page is None):
            continue
        flag = common.get("is_new")
        if claims:
            day = time // 86_400_000
            flag = "1" if first_days.setdefault(common["mid"], day) == day else "0"
        if copies or message["value"] not in seen:
            yield message, record | {"ts": time, "page": page}, kind, flag
        seen.add(message["value"])


def visits(folder):
    """Visits as lists of (message, record, kind, flag), split at pauses of over 30 minutes."""
    devices = {}
    for found in log_records(folder, copies=False):
        if found[1]["ts"] is not None:
            devices.setdefault(found[1]["common"]["mid"], []).append(found)
    for mid, records in devices.items():
        records.sort(key=lambda r: (r[1]["ts"], r[0]["partition"], r[0]["offset"]))
        visit = []
        for record in records:
            if visit and record[1]["ts"] - visit[-1][1]["ts"] > 1_800_000:
                yield mid, visit
                visit = []
            visit.append(record)
        yield mid, visit
