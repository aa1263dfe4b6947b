"""Warehouse jobs against sequential models of the same feed."""

import datetime
from collections import Counter
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shopwire.operators import visits as V
from shopwire.plans import changes, logs, orders
from shopwire.sources.dimensions import StoredDimensions

from . import models
from .helpers import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_dimension_tables(spark, folder):
    columns = models.dimension_columns(folder)
    for on_delete, plan in (("upsert", changes.dim_upsert), ("delete", changes.dim_upsert_delete)):
        want = [(t, k, c, cells.get(c)) for (t, k), cells in models.dimensions(folder, on_delete).items() for c in columns[t]]
        assert rows(plan(spark, folder)) == sorted(want, key=repr)


def test_history_of_dimension_cells(spark, folder):
    columns = models.dimension_columns(folder)
    held = {}
    writes = models.dimension_writes(folder)
    for time, together in groupby(writes, key=lambda w: w[0]["timestamp"]):
        for _, table, key, _, cells in together:
            for c in columns[table]:
                values = held.setdefault((table, key, c), [])
                value = cells[c] if c in cells else values[-1][1] if values else None
                if values and values[-1][0] == time:
                    values.pop()
                if not values or values[-1][1] != value:
                    values.append((time, value))
    want = []
    for cell, values in held.items():
        ends = [*(t for t, _ in values[1:]), None]
        want += [(*cell, value, start, end) for (start, value), end in zip(values, ends)]
    found = changes.dim_upsert_history(spark, folder)
    got = [(*r[:4], *(t and t.astimezone(want[0][4].tzinfo) for t in r[4:])) for r in rows(found)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(want) > len(held)
    now = found.filter("valid_to is null").select("dim_table", "key", "column", "value")
    assert rows(now) == rows(changes.dim_upsert(spark, folder))


def test_wide_order_lines(spark, folder, tmp_path):
    dimensions = models.dimensions(folder)
    buyers, want = models.latest_facts(folder, "dwd_order_info"), []
    for line, cells in models.latest_facts(folder, "dwd_order_detail").items():
        order = buyers.get(cells.get("order_id"), {})
        user, province, sku = order.get("user_id"), order.get("province_id"), cells.get("sku_id")
        row = lambda table, key: dimensions.get((table, key), {})
        number, price = models.whole_number(cells.get("sku_num")), models.amount(cells.get("order_price"))
        want.append((
            line, cells.get("order_id"), user, row("dim_user_info", user).get("user_level"), row("dim_user_info", user).get("gender"),
            province, row("dim_base_province", province).get("name"),
            sku, row("dim_sku_info", sku).get("tm_id"), row("dim_sku_info", sku).get("category3_id"),
            number, price, None if number is None or price is None else number * price,
        ))
    got = orders.order_wide_job(spark, folder, str(tmp_path))
    assert want and rows(got) == sorted(want, key=repr)

    # Another session finds the stored tables, and joins them without moving them.
    stored = StoredDimensions(spark, f"{tmp_path}/dimensions")
    spark.sql(f"DROP TABLE {stored._name('dim_user_info')}")
    assert stored.table("dim_user_info").count() == sum(t == "dim_user_info" for t, _ in dimensions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = stored.rows_for(got, "user_id", "dim_user_info", {"gender": "gender"})
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    dimension_side = plan[plan.rindex("Sort [_key") :]
    assert "Bucketed: true" in dimension_side and "Exchange" not in dimension_side


def test_missed_changes_reach_their_outputs(spark, folder, tmp_path):
    now = {key: rule for _, key, rule in models.rule_events(folder)}
    columns, want, facts = models.dimension_columns(folder), [], Counter()
    writes = [(w[0], *w[1:]) for w in models.dimension_writes(folder)]
    for message, table, kind, missed_as, _, data in models.routed(folder):
        rule = now.get((table, kind))
        route = models.outcome(rule)
        if missed_as in ("fact", "dimension") or route not in ("fact", "dimension"):
            continue
        kept = sorted(k for k in data if k in rule["sink_columns"].split(","))
        key = (rule["sink_pk"] or "id") if route == "dimension" else rule["sink_pk"]
        want.append((message["partition"], message["offset"], table, kind, missed_as, route, rule["sink_table"], key, kept))
        if route == "fact":
            facts[rule["sink_table"]] += 1
        elif models.cell(data.get(key)) is not None:
            cells = {k: models.cell(data[k]) for k in kept if k in columns[rule["sink_table"]]}
            writes.append((message, rule["sink_table"], models.cell(data[key]), kind, cells))
    tables = {}
    for _, table, key, _, cells in sorted(writes, key=lambda w: [w[0][c] for c in ("timestamp", "partition", "offset")]):
        tables.setdefault((table, key), {}).update(cells)
    assert want and rows(changes.missed_change_replay_job(spark, folder, str(tmp_path))) == sorted(want, key=repr)
    written = spark.read.json(f"{tmp_path}/facts").groupBy("topic").count().collect() if facts else []
    assert {r["topic"]: r["count"] for r in written} == facts
    cells = [(t, k, c, row.get(c)) for (t, k), row in tables.items() for c in columns[t]]
    assert rows(spark.read.parquet(f"{tmp_path}/dimensions")) == sorted(cells, key=repr)


def test_visits(spark, folder):
    want = []
    for mid, visit in models.visits(folder):
        pages = [models.cell((r["page"] or {}).get("page_id")) for _, r, kind, _ in visit if kind == "page"]
        want.append((
            mid, visit[0][1]["ts"], visit[-1][1]["ts"], str(int(any(flag == "1" for *_, flag in visit))),
            len(visit) - len(pages), len(pages), pages[0] if pages else None, pages[-1] if pages else None,
        ))
    assert rows(logs.visit_sessions_job(spark, folder)) == sorted(want, key=repr)


def test_a_pause_of_exactly_30_minutes_continues_a_visit(spark):
    # Made-up times in milliseconds, also before 1970 and at the 64-bit limits.
    limit = 2**63 - 1
    times = [-1, 0, 1_799_999, 3_599_999, 5_400_000, limit, -limit]
    record = "mid string, ts bigint, partition int, offset bigint, is_new string, kind string, page_id string, during_time bigint, channel string, area string"
    found = V.visits(spark.createDataFrame([("a", t, 0, i, None, "page", None, None, None, None) for i, t in enumerate(times)], record))
    got = sorted((r["started_at"], r["ended_at"], r["pages"]) for r in found.collect())
    assert got == [(-limit, -limit, 1), (-1, 3_599_999, 4), (5_400_000, 5_400_000, 1), (limit, limit, 1)]


def test_traffic_adds_up(spark, folder, tmp_path):
    got = logs.channel_traffic_job(spark, folder, str(tmp_path)).collect()
    groups = {}
    for mid, visit in models.visits(folder):
        common = visit[0][1]["common"]
        day = datetime.date(1970, 1, 1) + datetime.timedelta(visit[0][1]["ts"] // 86_400_000)
        channel, area = models.cell(common.get("ch")), models.cell(common.get("ar"))
        for key in (("channel_area", channel, area), ("channel", channel, None), ("area", None, area), ("all", None, None)):
            groups.setdefault((day, *key), []).append((mid, visit))
    want = []
    for key, found in groups.items():
        pages = [[r for _, r, kind, _ in visit if kind == "page"] for _, visit in found]
        spent = [models.whole_number((r["page"] or {}).get("during_time")) or 0 for p in pages for r in p]
        want.append((
            *key, len(found), len({mid for mid, _ in found}), sum(any(f == "1" for *_, f in v) for _, v in found),
            sum(len(p) == 1 for p in pages), sum(map(len, pages)), Decimal(sum(spent)),
        ))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_daily_products(spark, folder):
    sums = {}

    def add(day, sku, **measures):
        if day and sku:
            sums.setdefault((str(day), sku), Counter()).update(measures)

    for _, record, kind, _ in models.log_records(folder, copies=False):
        day = record["ts"] is not None and datetime.date(1970, 1, 1) + datetime.timedelta(record["ts"] // 86_400_000)
        page = record["page"]
        if kind == "page" and page:
            for shown in record.get("displays") or []:
                if shown.get("item_type") == "sku_id":
                    add(day, shown.get("item"), displays=1)
            if page.get("page_id") == "good_detail" and page.get("item_type") == "sku_id":
                add(day, page.get("item"), detail_views=1)
    paid = {cells.get("order_id") for _, topic, cells in models.facts(folder) if topic == "dwd_payment_info"}
    for cells in models.latest_facts(folder, "dwd_cart_info").values():
        add((cells.get("create_time") or "")[:10], cells.get("sku_id"), cart_adds=1)
    ordered = set()
    for cells in models.latest_facts(folder, "dwd_order_detail").values():
        day, sku, order = (cells.get("create_time") or "")[:10], cells.get("sku_id"), cells.get("order_id")
        number, price = models.whole_number(cells.get("sku_num")) or 0, models.amount(cells.get("order_price")) or 0
        new = int(order is not None and (day, sku, order) not in ordered)
        ordered.add((day, sku, order))
        add(day, sku, orders=new, units=number, amount=number * price, paid_orders=new * (order in paid))
    names = ["displays", "detail_views", "cart_adds", "orders", "units", "amount", "paid_orders"]
    want = [(*key, *(Decimal(c[n]) if n == "amount" else c[n] for n in names)) for key, c in sums.items()]
    got = orders.product_daily_job(spark, folder).withColumn("day", F.col("day").cast("string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and all(any(r[i] for r in want) for i in range(2, 9))


def test_products_bought_together(spark, folder):
    baskets, want = {}, []
    for cells in models.latest_facts(folder, "dwd_order_detail").values():
        if cells.get("order_id") and cells.get("sku_id"):
            baskets.setdefault(cells["order_id"], set()).add(cells["sku_id"])
    alone = Counter(sku for basket in baskets.values() for sku in basket)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    for sku in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == sku)[:10]
        want += [(sku, i + 1, b, -n, -n / alone[sku]) for i, (n, b) in enumerate(best)]
    assert want and rows(orders.bought_together_job(spark, folder)) == sorted(want, key=repr)
