import json

from shopwire.operators import logs as ops
from shopwire.operators import log_reports as reports
from shopwire.plans import logs as plans

TOPIC_SCHEMA = "partition int, offset bigint, timestamp timestamp, topic string, value string"

# Epoch milliseconds of 2024 dates, UTC.
JAN1 = 1704067200000
DAY = 86_400_000
HOUR = 3_600_000


def messages(spark, values, start_ts="2024-01-10 00:00:00"):
    rows = [(0, i, f"{start_ts}", "ods_base_log", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts string, topic string, value string")
    from pyspark.sql import functions as F

    return df.select(
        "partition",
        "offset",
        (F.to_timestamp("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("offset").cast("decimal(18,6)"))).alias("timestamp"),
        "topic",
        "value",
    )


def rec(mid="m", is_new="0", ts=JAN1, **extra):
    r = {"common": {"mid": mid, "is_new": is_new}, "ts": ts}
    r.update(extra)
    return json.dumps(r)


def test_decode_reasons(spark):
    # Made-up log records, several deliberately broken.
    values = [
        rec(page={"page_id": "home"}),
        '{"common":{"mid":"m","is_new":"0"},"ts":1',
        '{"a":1,"a":2}',
        "{'common':{}}",
        json.dumps({"ts": JAN1}),
        json.dumps({"common": "x", "ts": JAN1}),
        json.dumps({"common": {"is_new": "0"}, "ts": JAN1}),
        json.dumps({"common": {"mid": None, "is_new": "0"}, "ts": JAN1}),
        json.dumps({"common": {"mid": "", "is_new": 1}, "ts": JAN1}),
        json.dumps({"common": {"mid": "m", "is_new": "1"}}),
        json.dumps({"common": {"mid": "m", "is_new": "1"}, "ts": 1.5}),
        json.dumps({"common": {"mid": "m", "is_new": "0"}, "displays": [{"item": 1}]}),
        "[1, 2]",
        rec(start={}),
        rec(start=None, displays=[]),
    ]
    got = {r.offset: r for r in ops.decode(messages(spark, values)).collect()}
    assert got[0].reject_reason is None and got[0].kind == "page" and got[0].page_id == "home"
    assert [got[i].reject_reason for i in (1, 2, 3)] == ["malformed_json"] * 3
    assert [got[i].reject_reason for i in (4, 5)] == ["no_common"] * 2
    assert [got[i].reject_reason for i in (6, 7)] == ["no_mid"] * 2
    assert got[8].reject_reason is None and got[8].mid == "" and got[8].is_new == "1"
    assert [got[i].reject_reason for i in (9, 10)] == ["no_ts"] * 2
    assert got[11].reject_reason == "no_page"
    assert got[12].reject_reason == "malformed_json"
    assert got[13].kind == "start" and got[14].kind == "page" and got[14].n_displays == 0
    assert got[1].mid is None and got[1].partition == 0


def test_text_around_an_object_is_malformed(spark):
    # Made-up records with text after or before a valid object.
    good = rec(page={"page_id": "home"})
    values = [good, f" {good}\n", good + " junk}", good + ' {"x":1}', good + "}", good + ',{"x":1}', good + ",0] }", good + "]", "{}" + good, good + ","]
    got = {r.offset: r.reject_reason for r in ops.decode(messages(spark, values)).collect()}
    assert got == {0: None, 1: None} | {i: "malformed_json" for i in range(2, len(values))}


def test_cleaning_job_without_accepted_messages(spark, tmp_path):
    messages(spark, ["broken", "{}"]).write.parquet(f"{tmp_path}/app_log.parquet")
    counts = dict(plans.log_cleaning_job(spark, str(tmp_path), f"{tmp_path}/out").collect())
    assert counts.pop("rejects") == 2 and set(counts.values()) == {0} and len(counts) == 3


def test_new_visitor_repair(spark):
    # Arrival order follows the offsets.
    values = [
        rec("a", "1", JAN1 + DAY),
        rec("a", "1", JAN1 + DAY + 17 * HOUR),
        rec("a", "1", JAN1 + 2 * DAY),
        rec("a", "1", JAN1),
        rec("b", "0", JAN1),
        rec("b", "1", JAN1 + DAY),
        rec("c", "0", JAN1),
    ]
    df = messages(spark, values)
    utc = {r.offset: r.is_new_out for r in ops.repair_new_visitor(ops.decode(df, keep_record=True)).collect()}
    assert [utc[i] for i in range(7)] == ["1", "1", "0", "0", "0", "1", "0"]
    local = {
        r.offset: r.is_new_out
        for r in ops.repair_new_visitor(ops.decode(df, keep_record=True), "Asia/Shanghai").collect()
    }
    assert local[1] == "0" and local[0] == "1"


def test_split_and_topic_records(spark):
    values = [
        rec(start={}, displays=[{"item": 1}]),
        rec(start=None, page={"page_id": "home"}, displays=[]),
        rec(page={"page_id": "home"}, displays=[{"item": 1}, {"item": 2, "page_id": "x"}]),
        rec(extra=[1]),
        rec(displays=[{"item": 1}]),
        rec(page={"page_id": "p", "during_time": 12}, displays=[{"item": "9", "order": 2, "pos_id": 3, "display_type": "promotion"}], unknown={"k": 12.50}),
    ]
    repaired = ops.repair_new_visitor(ops.decode(messages(spark, values), keep_record=True))
    starts = [r.offset for r in ops.start_rows(repaired).collect()]
    pages = {r.offset: r for r in ops.page_rows(repaired).collect()}
    displays = ops.display_rows(repaired).collect()
    assert starts == [0]
    assert sorted(pages) == [1, 2, 3, 5]
    assert pages[5].during_time == 12 and pages[5].page_id == "p"
    assert sorted((d.offset, d.pos, d.page_id) for d in displays) == [(2, 0, "home"), (2, 1, "home"), (5, 0, "p")]
    d5 = [d for d in displays if d.offset == 5][0]
    assert (d5.item, d5.display_type, d5.display_order, d5.pos_id) == ("9", "promotion", 2, 3)
    recs = ops.topic_records(repaired).collect()
    by = {(r.topic, r.offset, r.pos): json.loads(r.value) for r in recs}
    assert by[("dwd_display_log", 2, 1)] == {"item": 2, "page_id": "home"}
    page = by[("dwd_page_log", 3, None)]
    assert page["extra"] == [1] and page["common"]["is_new"] == "0"
    assert by[("dwd_page_log", 5, None)]["unknown"] == {"k": 12.5}
    assert ("dwd_start_log", 0, None) in by and len(recs) == 1 + 4 + 3


def test_decode_matches_python_model(spark, sf001):
    def no_dupes(pairs):
        d = {}
        for k, v in pairs:
            if k in d:
                raise ValueError("repeated key")
            d[k] = v
        return d

    def text(x):
        if x is None:
            return None
        if isinstance(x, bool):
            return "true" if x else "false"
        return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))

    expect = {}
    for r in spark.read.parquet(f"{sf001}/app_log.parquet").collect():
        try:
            o = json.loads(r.value, object_pairs_hook=no_dupes)
            assert isinstance(o, dict)
        except (ValueError, AssertionError):
            expect[(r.partition, r.offset)] = "malformed_json"
            continue
        c = o.get("common")
        ts = o.get("ts") if isinstance(o.get("ts"), int) and not isinstance(o.get("ts"), bool) else None
        kind = "start" if isinstance(o.get("start"), dict) else "page"
        nd = len(o["displays"]) if isinstance(o.get("displays"), list) else 0
        if not isinstance(c, dict):
            reason = "no_common"
        elif c.get("mid") is None:
            reason = "no_mid"
        elif text(c.get("is_new")) == "1" and ts is None:
            reason = "no_ts"
        elif kind == "page" and nd > 0 and not isinstance(o.get("page"), dict):
            reason = "no_page"
        else:
            reason = None
        expect[(r.partition, r.offset)] = reason
    got = {(r.partition, r.offset): r.reject_reason for r in plans.app_log_decode(spark, sf001).collect()}
    assert got == expect


def test_repair_laws(spark, sf001):
    rows = plans.new_visitor_repair(spark, sf001).collect()
    days = {}
    for r in rows:
        assert r.is_new_out != "1" or r.is_new_in == "1"
        if r.is_new_out == "1":
            days.setdefault(r.mid, set()).add(r.day)
    assert all(len(v) == 1 for v in days.values())
    claimed = {r.mid for r in rows if r.is_new_in == "1"}
    daily = plans.daily_new_devices(spark, sf001).collect()
    assert sum(d.new_devices for d in daily) == len(claimed)


def test_rejects_partition_the_topic(spark, sf001):
    decoded = plans.app_log_decode(spark, sf001)
    accepted = decoded.filter("reject_reason is null").count()
    rejects = plans.app_log_rejects(spark, sf001).count()
    assert accepted + rejects == spark.read.parquet(f"{sf001}/app_log.parquet").count()
    counts = {r.output: r.rows for r in plans.log_cleaning_job(spark, sf001).collect()}
    assert counts["dwd_start_log"] + counts["dwd_page_log"] + counts["rejects"] == accepted + rejects
    assert counts["dwd_display_log"] == plans.display_log(spark, sf001).count()


def test_top_devices_exact(spark, sf001):
    decoded = plans.app_log_decode(spark, sf001).filter("reject_reason is null and ts is not null").collect()
    import datetime

    per_day = {}
    for r in decoded:
        day = datetime.datetime.fromtimestamp(r.ts / 1000, datetime.timezone.utc).date()
        per_day.setdefault(day, {}).setdefault(r.mid, 0)
        per_day[day][r.mid] += 1
    expect = set()
    for day, counts in per_day.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (mid, n) in enumerate(ranked):
            expect.add((day, i + 1, mid, n))
    assert set(map(tuple, plans.top_devices_by_day(spark, sf001).collect())) == expect


def test_approximate_reports_within_bounds(spark, sf001):
    exact = {}
    for r in plans.app_log_decode(spark, sf001).filter("reject_reason is null and ts is not null").collect():
        exact.setdefault(r.ts // 86_400_000, set()).add(r.mid)
    for r in plans.daily_active_devices_approx(spark, sf001).collect():
        n = len(exact[(r.day - __import__("datetime").date(1970, 1, 1)).days])
        assert abs(r.devices - n) <= 0.05 * n
    pages = plans.page_log(spark, sf001).filter("during_time is not null").collect()
    by = {}
    for p in pages:
        by.setdefault(p.page_id, []).append(p.during_time)
    import math

    for r in plans.page_duration_quantiles_approx(spark, sf001).collect():
        vals = sorted(by[r.page_id])
        assert r.views == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_redelivered_points_to_first(spark):
    df = messages(spark, ["a", "b", "a", "a"])
    got = sorted(map(tuple, reports.redelivered(df, "app_log").collect()))
    assert got == [("app_log", 0, 2, 0, 0), ("app_log", 0, 3, 0, 0)]


def test_topic_records_match_python_rebuild(spark, sf001):
    flags = {(r.partition, r.offset): r.is_new_out for r in plans.new_visitor_repair(spark, sf001).collect()}
    raw = {(r.partition, r.offset): json.loads(r.value) for r in spark.read.parquet(f"{sf001}/app_log.parquet").collect()
           if (r.partition, r.offset) in flags}
    expect = {}
    for key, rec in raw.items():
        out = json.loads(json.dumps(rec))
        out["common"]["is_new"] = flags[key]
        kind = "dwd_start_log" if isinstance(rec.get("start"), dict) else "dwd_page_log"
        expect[(kind, *key, None)] = out
        if kind == "dwd_page_log" and isinstance(rec.get("page"), dict):
            for i, e in enumerate(rec.get("displays") or []):
                d = dict(e)
                d.pop("page_id", None)
                if rec["page"].get("page_id") is not None:
                    d["page_id"] = rec["page"]["page_id"]
                expect[("dwd_display_log", *key, i)] = d
    got = {(r.topic, r.partition, r.offset, r.pos): json.loads(r.value) for r in plans.log_topic_records(spark, sf001).collect()}
    assert got == expect
