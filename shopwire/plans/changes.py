"""Change routing queries and jobs over ``db_changes`` and the rule table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.storage import stored
from ..operators import changes as C
from ..operators import dimensions as D
from ..operators import routing as RT
from ..operators import rules as R
from ..sources import tables
from ..sources.sql import query_rows
from ..sources.topics import write_topics_to_folders


class ChangeFeed:
    """The change topic and rule tables of one folder, with the derived
    DataFrames built once and shared by the queries that need them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._memo: dict = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def messages(self) -> DataFrame:
        return self._get("messages", lambda: tables.db_changes(self.spark, self.tables_dir))

    @property
    def decoded(self) -> DataFrame:
        return self._get("decoded", lambda: C.decode(self.messages))

    @property
    def snapshot(self) -> DataFrame:
        return self._get("snapshot", lambda: tables.rule_snapshot(self.spark, self.tables_dir))

    @property
    def rule_messages(self) -> DataFrame:
        return self._get("rule_messages", lambda: tables.rule_changes(self.spark, self.tables_dir))

    @property
    def rule_events(self) -> DataFrame:
        return self._get("rule_events", lambda: R.normalize_changefeed(self.rule_messages))

    @property
    def feed(self) -> DataFrame:
        return self._get("feed", lambda: R.feed(self.snapshot, self.rule_events))

    @property
    def versions_bound(self) -> int:
        return self._get(
            "bound", lambda: R.versions_row_bound(self.snapshot, self.rule_messages)
        )

    def routed(self, as_of: bool = True) -> DataFrame:
        def build():
            valid = C.valid_changes(self.decoded)
            if as_of:
                versions = R.versions(self.feed)
            else:
                versions = R.snapshot_versions(self.snapshot)
            return RT.route(valid, versions, self.versions_bound)

        return self._get(("routed", as_of), build)

    @property
    def cells(self) -> DataFrame:
        return self._get("cells", lambda: RT.kept_cells(self.routed()))

    @property
    def dim_tables(self) -> DataFrame:
        return self._get(
            "dim_tables", lambda: D.provision(R.rule_rows(self.snapshot, self.rule_events))
        )

    @property
    def dim_writes(self) -> DataFrame:
        return self._get("dim_writes", lambda: D.dimension_cells(self.cells, self.dim_tables))

    def dims(self, on_delete: str = "upsert") -> DataFrame:
        return self._get(
            ("dims", on_delete), lambda: D.upsert(self.dim_writes, self.dim_tables, on_delete)
        )


# Decoding and filtering ------------------------------------------------------


def change_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields of every change message, or ``malformed_json``."""
    d = ChangeFeed(spark, tables_dir).decoded
    ok = F.col("reject_reason").isNull()
    return d.select(
        "partition",
        "offset",
        *[F.when(ok, F.col(c)).alias(c) for c in C.DECODED_COLUMNS[2:-1]],
        "reject_reason",
    )


def change_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changes with ``valid``: non-blank table name and a data object."""
    return C.with_validity(ChangeFeed(spark, tables_dir).decoded).select(
        "partition", "offset", "source_table", "type", "valid"
    )


def bootstrap_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes with the sent type and the type used for routing."""
    return C.valid_changes(ChangeFeed(spark, tables_dir).decoded).select(
        "partition", "offset", "source_table", "type_in", F.col("type").alias("type_out")
    )


def json_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change topic as a table with a fixed envelope schema."""
    return C.envelope_table(tables.db_changes(spark, tables_dir))


# Rules -----------------------------------------------------------------------


def debezium_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule changefeed as insert, update and delete events of whole rule rows."""
    return ChangeFeed(spark, tables_dir).rule_events.drop("timestamp")


def rule_change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule change messages that cannot be applied, with the reason."""
    return R.changefeed_rejects(tables.rule_changes(spark, tables_dir))


def rule_changefeed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule snapshot followed by its normalised changes, in feed order."""
    return ChangeFeed(spark, tables_dir).feed.orderBy("_order").drop("_order")


def current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule set in force after the whole changefeed."""
    return R.current(ChangeFeed(spark, tables_dir).feed)


def rule_sync_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a current copy of the rule table from its snapshot and changefeed.

    Writes ``<out>/versions`` (every rule version with its validity),
    ``<out>/rules`` (the current rule table) and ``<out>/rejects``; returns
    the current rules as written.
    """
    out = out_dir or session.run_dir(spark, "rule_sync")
    cf = ChangeFeed(spark, tables_dir)
    R.versions(cf.feed).write.mode("overwrite").parquet(f"{out}/versions")
    R.changefeed_rejects(cf.rule_messages).write.mode("overwrite").parquet(f"{out}/rejects")
    R.current(cf.feed).write.mode("overwrite").parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


# Routing ---------------------------------------------------------------------


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change routed by the start-of-week rule snapshot."""
    return RT.route_rows(ChangeFeed(spark, tables_dir).routed(as_of=False))


def route_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change routed by the rule in force at its message time."""
    return RT.route_rows(ChangeFeed(spark, tables_dir).routed())


def unrouted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes that reach no output, with the reason."""
    return RT.unrouted(ChangeFeed(spark, tables_dir).routed())


def rule_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells each routed change keeps, as text."""
    return ChangeFeed(spark, tables_dir).cells.select(
        "partition", "offset", "column", F.col("cell").alias("value")
    )


def fact_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact messages: kept cells as JSON, on the topic the rule names."""
    return RT.fact_records(ChangeFeed(spark, tables_dir).routed()).select(
        "partition", "offset", "topic", "value"
    )


def change_volume_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per source table, type as sent and routing outcome."""
    cf = ChangeFeed(spark, tables_dir)
    invalid = (
        C.with_validity(cf.decoded)
        .filter(~F.col("valid"))
        .select("source_table", "type", F.lit("invalid").alias("outcome"))
    )
    routed = cf.routed().select(
        "source_table", F.col("type_in").alias("type"), F.col("route").alias("outcome")
    )
    return invalid.unionByName(routed).groupBy("source_table", "type", "outcome").agg(
        F.count(F.lit(1)).alias("changes")
    )


# Dimensions ------------------------------------------------------------------


def dim_provision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension tables to create: columns, key and creation suffix."""
    return ChangeFeed(spark, tables_dir).dim_tables


def dim_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rules whose column list lacks their key."""
    cf = ChangeFeed(spark, tables_dir)
    return D.rule_rejects(R.rule_rows(cf.snapshot, cf.rule_events))


def dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension tables in long form after upserting every routed dimension change."""
    return ChangeFeed(spark, tables_dir).dims()


def dim_upsert_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension tables where a delete removes the key's row."""
    return ChangeFeed(spark, tables_dir).dims(on_delete="delete")


def dim_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a dimension cell has held, with the time it was held."""
    cf = ChangeFeed(spark, tables_dir)
    return D.history(stored(cf.dim_writes, "dimension-writes"), cf.dim_tables)


def dim_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache keys of dimension rows changed by updates or deletes."""
    return D.changed_keys(ChangeFeed(spark, tables_dir).cells)


def dim_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts enriched with the buyer's user dimension row; a miss gives NULLs."""
    cf = ChangeFeed(spark, tables_dir)
    facts = RT.fact_texts(cf.routed(), "dwd_order_info", ["id", "user_id"]).select(
        "partition", "offset", F.col("id").alias("order_id"), "user_id"
    )
    users = D.wide(cf.dims(), "dim_user_info", ["name", "user_level", "gender"])
    return D.lookup(facts, "user_id", users).select(
        "partition", "offset", "order_id", "user_id", "name", "user_level", "gender"
    )


def dim_lookup_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order detail facts checked against the product dimension by two ANDed
    equalities, product id and product name, one dimension row per lookup."""
    cf = ChangeFeed(spark, tables_dir)
    facts = RT.fact_texts(cf.routed(), "dwd_order_detail", ["sku_id", "sku_name"]).drop("timestamp")
    skus = D.wide(cf.dims(), "dim_sku_info", ["id", "sku_name", "price", "tm_id"])
    return D.lookup_first(
        facts, skus, [("sku_id", "id"), ("sku_name", "sku_name")], ["price", "tm_id"]
    )


SKU_SCHEMA = (
    "id bigint, spu_id bigint, price decimal(12,2), sku_name string, tm_id bigint, "
    "category3_id bigint, create_time timestamp"
)


def dim_sql_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension read back by SQL as typed rows; values that do
    not convert exactly become NULL."""
    cols = ["id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time"]
    sku = D.wide(ChangeFeed(spark, tables_dir).dims(), "dim_sku_info", cols)
    return query_rows(spark, "SELECT * FROM {dim_sku_info}", SKU_SCHEMA, dim_sku_info=sku)


def province_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders and amount per province, from the latest message of each order."""
    cf = ChangeFeed(spark, tables_dir)
    latest = RT.latest_facts(cf.routed(), "dwd_order_info", ["province_id", "total_amount", "create_time"])
    latest = latest.select(
        "id",
        "province_id",
        F.col("total_amount").try_cast("decimal(18,2)").alias("amount"),
        F.col("create_time").substr(1, 10).try_cast("date").alias("day"),
    )
    provinces = D.wide(cf.dims(), "dim_base_province", ["name"])
    j = D.lookup(latest, "province_id", provinces, prefix="province_")
    return j.groupBy("day", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.count("id").alias("orders"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


# Batch jobs ------------------------------------------------------------------


def missed_change_replay_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Deliver the changes that reached no output when they arrived but have a usable rule now.

    Writes ``<out>/replayed`` (returned: each such change with its old and new route),
    ``<out>/facts/topic=<t>`` (the missing messages) and ``<out>/dimensions`` (the
    dimension tables with the missing changes merged in, in long form).  The tables to
    merge into are the cell state in ``state_dir`` (``dimensions.cell_state``), or what
    the feed gives.  Changes keep their arrival position, so newer values stay.
    """
    out = out_dir or session.run_dir(spark, "missed_changes")
    cf = ChangeFeed(spark, tables_dir)
    routed = cf.routed().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        missed = routed.filter(F.col("route").isin(RT.UNROUTED)).withColumn("missed_as", F.col("route"))
        plain = missed.drop("route", "sink_table", "sink_pk", "kept")
        again = RT.route(plain, R.snapshot_versions(R.current(cf.feed)), cf.versions_bound, keep=("missed_as",))
        again = again.filter(F.col("route").isin(RT.ROUTED))
        replayed = again.select("partition", "offset", "source_table", "type", "missed_as", "route", "sink_table", "sink_pk", "kept")
        replayed.write.mode("overwrite").parquet(f"{out}/replayed")
        facts = RT.fact_records(again).select("topic", "partition", "offset", "value")
        write_topics_to_folders(facts, f"{out}/facts")
        now = spark.read.parquet(state_dir) if state_dir else D.cell_state(cf.dim_writes)
        late = D.cell_state(D.dimension_cells(RT.kept_cells(again), cf.dim_tables))
        merged = D.table_cells(D.merge_states(now.unionByName(late)), cf.dim_tables)
        merged.write.mode("overwrite").parquet(f"{out}/dimensions")
    finally:
        routed.unpersist()
    return spark.read.parquet(f"{out}/replayed")


def change_routing_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch job: change topic + live rules -> fact topics, dimension tables,
    changed-key feed and reports of unrouted, invalid and malformed changes.

    The decoded changes are kept (memory, spilling to disk) because they feed
    several outputs.  Writes under ``<out>``: ``facts/topic=<t>`` (JSON
    lines), ``dimensions/dim_table=<t>`` (long form, Parquet),
    ``changed_keys``, ``unrouted``, ``invalid``, ``malformed``.  Returns
    ``output, rows`` per output.
    """
    out = out_dir or session.run_dir(spark, "change_routing")
    cf = ChangeFeed(spark, tables_dir)
    decoded = cf.decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables_ = cf.dim_tables
        tables_.write.mode("overwrite").parquet(f"{out}/dimension_tables")
        decoded.filter(F.col("reject_reason").isNotNull()).select(
            "partition", "offset", "timestamp", "value"
        ).write.mode("overwrite").parquet(f"{out}/malformed")
        checked = C.with_validity(decoded)
        checked.filter(~F.col("valid")).select(
            "partition", "offset", "timestamp", "source_table", "type", "value"
        ).write.mode("overwrite").parquet(f"{out}/invalid")
        routed = cf.routed().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            RT.unrouted(routed).write.mode("overwrite").parquet(f"{out}/unrouted")
            facts = RT.fact_records(routed).select("topic", "partition", "offset", "value")
            write_topics_to_folders(facts, f"{out}/facts")
            cells = RT.kept_cells(routed)
            writes = D.dimension_cells(cells, tables_)
            D.upsert(writes, tables_).write.mode("overwrite").partitionBy("dim_table").parquet(
                f"{out}/dimensions"
            )
            D.changed_keys(cells).write.mode("overwrite").parquet(f"{out}/changed_keys")
        finally:
            routed.unpersist()
    finally:
        decoded.unpersist()
    return written_change_counts(spark, out)


def written_change_counts(spark: SparkSession, out: str) -> DataFrame:
    """``output, rows`` for the outputs of :func:`change_routing_job` under ``out``."""
    # One JSON message per line: count lines, the topic comes from the folder.
    facts = spark.read.schema("topic string").json(f"{out}/facts")
    fact_counts = facts.groupBy(F.col("topic").alias("output")).agg(F.count(F.lit(1)).alias("rows"))
    dims = spark.read.schema("key string, dim_table string").parquet(f"{out}/dimensions")
    dim_keys = dims.select("dim_table", "key").distinct()
    made = spark.read.parquet(f"{out}/dimension_tables").select("dim_table").distinct()
    dim_counts = (
        made.join(dim_keys, "dim_table", "left")
        .groupBy(F.col("dim_table").alias("output"))
        .agg(F.count("key").alias("rows"))
    )
    unrouted = spark.read.parquet(f"{out}/unrouted")
    reasons = spark.createDataFrame([(r,) for r in RT.UNROUTED], "output string")
    reason_counts = reasons.join(
        unrouted.groupBy(F.col("reason").alias("output")).agg(F.count(F.lit(1)).alias("rows")),
        "output",
        "left",
    )

    def total(name: str, path: str) -> DataFrame:
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )

    parts = [
        fact_counts,
        dim_counts,
        total("changed_keys", f"{out}/changed_keys"),
        reason_counts,
        total("invalid", f"{out}/invalid"),
        total("malformed", f"{out}/malformed"),
    ]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.select("output", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
