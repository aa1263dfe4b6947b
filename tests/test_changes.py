import json

from pyspark.sql import functions as F

from shopwire.operators import changes as C
from shopwire.operators import dimensions as D
from shopwire.operators import routing as RT
from shopwire.operators import rules as R
from shopwire.plans import changes as plans

RULES = [
    ("user_info", "insert", "hbase", "dim_user_info", "id,name,segment,ref_id", None, None),
    ("user_info", "update", "hbase", "dim_user_info", "id,name,segment", "id", None),
    ("user_info", "delete", "hbase", "dim_user_info", "id,segment", "id", None),
    ("order_info", "insert", "kafka", "dwd_order_info", "id,ref_id", "id", None),
    ("order_stats", "insert", "clickhouse", "order_stats", "id", "id", None),
    ("sku_info", "insert", "hbase", "dim_sku", "name, id", None, None),
    ("sku_info", "update", "hbase", "dim_sku", "name", None, ""),
]
RULE_SCHEMA = ", ".join(f"{c} string" for c in R.RULE_FIELDS)

# Made-up changes of a shop database, in arrival order.
CHANGES = [
    ("user_info", "bootstrap-insert", {"id": 1, "name": "O'Neil", "segment": "A", "x": 9}),
    ("user_info", "update", {"id": 1, "segment": "B"}),
    ("user_info", "update", {"id": 1, "name": None}),
    ("user_info", "delete", {"id": 1, "segment": "B"}),
    ("user_info", "bootstrap-start", {}),
    ("order_info", "insert", {"id": 7, "ref_id": None, "x": 9, "amount": 12.50}),
    ("order_info", "update", {"id": 7}),
    ("order_stats", "insert", {"id": 7}),
    ("\t", "insert", {"id": 7}),
    ("order_info", "insert", None),
    ("sku_info", "insert", {"id": 3, "name": "lamp"}),
]


def topic(spark, values):
    rows = [(0, i, f"2024-05-06 00:00:{i:02d}", "t", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts string, topic string, value string")
    return df.select("partition", "offset", F.to_timestamp("ts").alias("timestamp"), "topic", "value")


def change_values():
    out = [json.dumps({"database": "shop", "table": t, "type": ty, "ts": 1, "data": d}) for t, ty, d in CHANGES]
    out[5] = out[5].replace("12.5", "12.50")
    return out


def routed(spark):
    snap = spark.createDataFrame(RULES, RULE_SCHEMA)
    decoded = C.decode(topic(spark, change_values()))
    return RT.route(C.valid_changes(decoded), R.snapshot_versions(snap)), snap


def test_filter_and_normalise(spark):
    decoded = C.decode(topic(spark, change_values() + ['{"table": "x"', "[]"]))
    v = {r.offset: r.valid for r in C.with_validity(decoded).collect()}
    assert v[4] is True and v[8] is False and v[9] is False
    assert sorted(r.offset for r in decoded.filter("reject_reason is not null").collect()) == [11, 12]
    types = {r.offset: r.type for r in C.valid_changes(decoded).collect()}
    assert types[0] == "insert" and types[4] == "bootstrap-start"


def test_routes(spark):
    r, _ = routed(spark)
    got = {x.offset: x for x in RT.route_rows(r).collect()}
    assert got[0].route == "dimension" and got[0].kept == ["id", "name", "segment"]
    assert got[0].sink_pk == "id"
    assert got[4].route == "no_rule" and got[6].route == "no_rule"
    assert got[5].route == "fact" and got[5].kept == ["id", "ref_id"]
    assert got[7].route == "unsupported_sink" and got[7].kept == []
    assert got[10].route == "bad_rule"
    assert 8 not in got and 9 not in got


def test_cells_and_facts(spark):
    r, _ = routed(spark)
    cells = {(x.offset, x.column): x.cell for x in RT.kept_cells(r).collect()}
    assert cells[(0, "name")] == "O'Neil" and cells[(0, "id")] == "1"
    assert cells[(5, "ref_id")] is None
    facts = {x.offset: json.loads(x.value) for x in RT.fact_records(r).collect()}
    assert facts == {5: {"id": 7}}


def test_cell_text_keeps_number_spelling(spark):
    from shopwire.functions import json as J

    value = '{"data":{"price":12.50,"n":3,"s":"12.50","e":1e3,"o":{"a":1}},"old":{"price":1.0}}'
    df = spark.createDataFrame([(value,)], "value string")
    cells = J.as_map(J.parse_object(F.col("value")), "$.data")
    got = df.select(J.cells_text(F.col("value"), cells).alias("m")).first().m
    assert got == {"price": "12.50", "n": "3", "s": "12.50", "e": "1e3", "o": '{"a":1}'}


def test_number_spelling_comes_from_the_new_values(spark):
    from shopwire.functions import json as J

    value = '{"old":{"price":12.5},"data":{"id":1,"price":12.50}}'
    df = spark.createDataFrame([(value,)], "value string")
    cells = J.as_map(J.parse_object(F.col("value")), "$.data")
    assert df.select(J.cells_text(F.col("value"), cells).alias("m")).first().m == {"id": "1", "price": "12.50"}


def test_routing_job_without_facts(spark, sf001, tmp_path):
    for name in ("rule_snapshot", "rule_changes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    topic(spark, ["broken"]).write.parquet(f"{tmp_path}/db_changes.parquet")
    counts = dict(plans.change_routing_job(spark, str(tmp_path), f"{tmp_path}/out").collect())
    assert counts.pop("malformed") == 1 and not any(counts.values()) and "changed_keys" in counts


def test_dimension_upsert(spark):
    r, snap = routed(spark)
    tables_ = D.provision(R.feed(snap, snap.limit(0).select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("int").alias("step"),
        F.lit("insert").alias("type"), *R.RULE_FIELDS)).filter(F.col("type").isin("insert", "update")))
    assert sorted(x.column for x in tables_.collect()) == ["id", "name", "ref_id", "segment"]
    writes = D.dimension_cells(RT.kept_cells(r), tables_)
    dim = {(x.key, x.column): x.value for x in D.upsert(writes, tables_).collect()}
    assert dim == {("1", "id"): "1", ("1", "name"): None, ("1", "segment"): "B", ("1", "ref_id"): None}
    assert D.upsert(writes, tables_, on_delete="delete").count() == 0
    keys = [x.cache_key for x in D.changed_keys(RT.kept_cells(r)).collect()]
    assert keys == ["dim:dim_user_info:1"]
    rejects = {(x.source_table, x.operate_type) for x in D.rule_rejects(snap.withColumn("_order", F.lit(1))).collect()}
    assert rejects == {("sku_info", "insert"), ("sku_info", "update")}


def rule_msg(op, before=None, after=None):
    """A made-up rule changefeed message for the tests."""
    def rule(st, ot, cols="id"):
        return {"source_table": st, "operate_type": ot, "sink_type": "kafka", "sink_table": "t_" + st,
                "sink_columns": cols, "sink_pk": "id", "sink_extend": None}

    return json.dumps({"op": op, "before": before and rule(*before), "after": after and rule(*after),
                       "source": {"db": "cfg", "table": "table_process"}})


def test_changefeed_and_as_of_routing(spark):
    feed_msgs = [
        rule_msg("c", after=("order_info", "insert", "id,ref_id")),
        rule_msg("u", before=("order_info", "insert"), after=("order_info", "insert", "id")),
        rule_msg("d", before=("order_info", "insert")),
        rule_msg("t"),
        '{"op": "c"',
        rule_msg("u", before=("a", "insert"), after=("a", "update")),
    ]
    base = 1714953600  # 2024-05-06 00:00:00 UTC
    rows = [(0, i, base + 10 * (i + 1), "cfg", v) for i, v in enumerate(feed_msgs)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, ts bigint, topic string, value string").select(
        "partition", "offset", F.timestamp_seconds("ts").alias("timestamp"), "topic", "value")
    events = R.normalize_changefeed(msgs)
    ev = sorted((x.offset, x.step, x.type, x.operate_type) for x in events.collect())
    assert ev == [(0, 0, "insert", "insert"), (1, 0, "update", "insert"), (2, 0, "delete", "insert"),
                  (5, 0, "delete", "insert"), (5, 1, "update", "update")]
    rej = sorted((x.offset, x.reason) for x in R.changefeed_rejects(msgs).collect())
    assert rej == [(3, "unknown_op"), (4, "malformed_json")]
    snap = spark.createDataFrame([], RULE_SCHEMA)
    feed = R.feed(snap, events)
    assert {(x.source_table, x.operate_type) for x in R.current(feed).collect()} == {("a", "update")}
    changes = [
        (i, json.dumps({"table": "order_info", "type": "insert", "data": {"id": 7, "ref_id": 1}}))
        for i in (5, 15, 25, 35)
    ]
    crow = [(0, i, base + s, "t", v) for i, (s, v) in enumerate(changes)]
    cdf = spark.createDataFrame(crow, "partition int, offset bigint, ts bigint, topic string, value string").select(
        "partition", "offset", F.timestamp_seconds("ts").alias("timestamp"), "topic", "value")
    r = RT.route(C.valid_changes(C.decode(cdf)), R.versions(feed))
    got = sorted((x.offset, x.route, tuple(x.kept)) for x in r.collect())
    assert got == [(0, "no_rule", ()), (1, "fact", ("id", "ref_id")), (2, "fact", ("id",)), (3, "no_rule", ())]


def test_queries_on_tables(spark, sf001):
    routes = plans.route_as_of(spark, sf001)
    valid = plans.change_filter(spark, sf001).filter("valid").count()
    assert routes.count() == valid
    unrouted = plans.unrouted_changes(spark, sf001).count()
    assert unrouted == routes.filter(F.col("route").isin(RT.UNROUTED)).count()
    facts = plans.fact_topic_records(spark, sf001).count()
    assert facts == routes.filter("route = 'fact'").count()
    vol = plans.change_volume_by_table(spark, sf001).agg(F.sum("changes")).first()[0]
    assert vol == plans.change_decode(spark, sf001).filter("reject_reason is null").count()
    dim = plans.dim_upsert(spark, sf001)
    assert dim.groupBy("dim_table", "key", "column").count().filter("count > 1").count() == 0
    sku = plans.dim_sql_scan(spark, sf001)
    assert sku.count() == dim.filter("dim_table = 'dim_sku_info'").select("key").distinct().count()
    lookups = plans.dim_lookup(spark, sf001)
    assert lookups.count() == plans.fact_topic_records(spark, sf001).filter("topic = 'dwd_order_info'").count()
    counts = {x.output: x.rows for x in plans.change_routing_job(spark, sf001).collect()}
    assert counts["malformed"] == plans.change_decode(spark, sf001).filter("reject_reason is not null").count()
    assert counts["changed_keys"] == plans.dim_changed_keys(spark, sf001).count()


def test_query_rows_binds_types_exactly(spark):
    from shopwire.sources.sql import query_rows

    data = spark.createDataFrame(
        [("7", "12.5", "2024-05-06 00:01:02", "x"), ("7.0", "12.505", " 2024-05-06 00:01:02", "y"), (" 8", "abc", None, None)],
        "id string, price string, create_time string, name string",
    )
    got = query_rows(
        spark,
        "SELECT * FROM {t}",
        "id bigint, price decimal(12,2), create_time timestamp, name string",
        t=data,
    ).collect()
    assert got[0].id == 7 and str(got[0].price) == "12.50" and got[0].create_time is not None
    assert got[1].id is None and got[1].price is None and got[1].create_time is None
    assert got[2].id is None and got[2].price is None
