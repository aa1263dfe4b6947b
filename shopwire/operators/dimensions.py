"""Dimension tables maintained from routed changes.

A dimension table is created by the first ``hbase`` rule for operation
``insert`` whose columns list its key; all its columns are text.  Changes
routed to it upsert cells: last write wins per (table, key, column), a JSON
null or empty string clears a cell, and columns a change does not carry keep
their values.  Tables are kept in long form ``(dim_table, key, column,
value)``, which merges per cell without knowing each table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.neighbours import with_previous
from ..functions.storage import stored
from . import rules as R

DIM_COLUMNS = ["dim_table", "key", "column", "value"]


def provision(rule_rows: DataFrame) -> DataFrame:
    """Tables to create: ``dim_table, position, column, is_key, suffix``.

    ``rule_rows`` are rules in feed order (``_order``).  The first valid
    ``hbase`` + ``insert`` rule per sink table creates it; later rules never
    alter it.  ``suffix`` keeps ``sink_extend`` as metadata only.
    """
    cand = rule_rows.filter(
        (F.col("sink_type") == "hbase")
        & (F.col("operate_type") == "insert")
        & R.key_listed(F.col("sink_columns"), F.col("sink_pk"))
    )
    first = cand.groupBy(F.col("sink_table").alias("dim_table")).agg(
        F.min_by(F.struct("sink_columns", "sink_pk", "sink_extend"), F.col("_order")).alias("r")
    )
    key = R.rule_key(F.col("r.sink_pk"))
    cols = first.select(
        "dim_table",
        key.alias("_key"),
        F.when(F.col("r.sink_extend") != "", F.col("r.sink_extend")).alias("suffix"),
        F.posexplode(R.rule_columns(F.col("r.sink_columns"))).alias("position", "column"),
    )
    return cols.select(
        "dim_table",
        F.col("position").cast("int").alias("position"),
        "column",
        (F.col("column") == F.col("_key")).alias("is_key"),
        "suffix",
    )


def rule_rejects(rule_rows: DataFrame) -> DataFrame:
    """Dimension rules whose column list lacks their key column."""
    bad = rule_rows.filter(
        (F.col("sink_type") == "hbase") & ~R.key_listed(F.col("sink_columns"), F.col("sink_pk"))
    )
    return bad.select(
        "source_table", "operate_type", "sink_table", R.rule_key(F.col("sink_pk")).alias("key_column")
    ).distinct()


def dimension_cells(cells: DataFrame, tables: DataFrame) -> DataFrame:
    """Cell writes of dimension changes: ``dim_table, key, column, value, type``
    with the change's arrival ``_arrival``.

    ``cells`` are kept cells of routed changes (``routing.kept_cells``);
    ``tables`` is :func:`provision`.  The key is the text of the change's key
    cell; changes without it are ignored; only columns of the created table
    are written.  An empty string writes NULL.  The column list comes from
    the rules and has few distinct keys, so it is broadcast after a size
    check: a shuffle join on it would send a whole table to one task.
    """
    d = cells.filter((F.col("route") == "dimension") & F.col("key").isNotNull())
    keyed = d.withColumn("_arrival", F.struct("timestamp", "partition", "offset"))
    cols = broadcast_if_small(tables.select(F.col("dim_table").alias("sink_table"), "column"))
    written = keyed.join(cols, ["sink_table", "column"])
    return written.select(
        F.col("sink_table").alias("dim_table"),
        "key",
        "column",
        F.when(F.col("cell") != "", F.col("cell")).alias("value"),
        "type",
        "_arrival",
    )


def cell_state(writes: DataFrame) -> DataFrame:
    """Cell writes reduced to what decides a dimension table: its cell state.

    One row per (dim_table, key, column) with the last write's ``value`` and
    arrival (``timestamp, partition, offset``), and one per deleted key, with
    ``column`` NULL, whose arrival is that of the key's last delete.
    """
    marked = F.when(F.col("type") == "delete", F.array("column", F.lit(None))).otherwise(F.array("column"))
    rows = writes.select("dim_table", "key", F.explode(marked).alias("column"), "value", "_arrival.*")
    return merge_states(rows)


def merge_states(states: DataFrame) -> DataFrame:
    """One cell state of several, unioned.

    The latest arrival wins, so neither the order in which states are merged nor
    merging one of them again matters.
    """
    last = F.max(F.struct("timestamp", "partition", "offset", "value")).alias("s")
    return states.groupBy("dim_table", "key", "column").agg(last).select("dim_table", "key", "column", "s.*")


def key_rows(state: DataFrame, on_delete: str = "upsert") -> DataFrame:
    """``dim_table, key, cells`` (a map from column to value) of every row a cell state holds.

    ``on_delete="upsert"`` treats a delete like an update, so the row stays.
    ``on_delete="delete"`` drops what was written up to a key's last delete, and
    the key if nothing is left.  A row gathers at most one entry per column.
    """
    if on_delete not in ("upsert", "delete"):
        raise ValueError("on_delete must be 'upsert' or 'delete'")
    arrival = F.struct("timestamp", "partition", "offset")
    cell = F.struct(F.col("column").alias("key"), F.col("value").alias("value"), arrival.alias("arrival"))
    rows = state.groupBy("dim_table", "key").agg(
        F.collect_list(F.when(F.col("column").isNotNull(), cell)).alias("all"),
        F.max(F.when(F.col("column").isNull(), arrival)).alias("deleted"),
    )
    live = F.col("all")
    if on_delete == "delete":
        live = F.filter("all", lambda c: F.col("deleted").isNull() | (c["arrival"] > F.col("deleted")))
    rows = rows.select("dim_table", "key", live.alias("live")).filter(F.size("live") > 0)
    entries = F.transform("live", lambda c: F.struct(c["key"], c["value"]))
    return rows.select("dim_table", "key", F.map_from_entries(entries).alias("cells"))


def table_cells(state: DataFrame, tables: DataFrame, on_delete: str = "upsert") -> DataFrame:
    """Dimension tables in long form: every column of each key's table, value NULL where not written."""
    # Few distinct tables: broadcast the column list (size-checked) so keys
    # are expanded in place rather than shuffled by table.
    cols = broadcast_if_small(tables.select("dim_table", "column"))
    return key_rows(state, on_delete).join(cols, "dim_table").select(
        "dim_table", "key", "column", F.col("cells")[F.col("column")].alias("value")
    )


def upsert(writes: DataFrame, tables: DataFrame, on_delete: str = "upsert") -> DataFrame:
    """Apply cell writes: last write wins per (table, key, column); see :func:`key_rows`."""
    return table_cells(cell_state(writes), tables, on_delete)


def history(writes: DataFrame, tables: DataFrame) -> DataFrame:
    """Every value a cell has held: ``dim_table, key, column, value, valid_from, valid_to``.

    A write takes effect at its message's timestamp.  From the first write of a key
    on, all columns of its table exist, NULL until written.  Of several writes at one
    time the last by arrival counts.  Neighbouring equal values are one interval;
    ``valid_to`` is exclusive, NULL for the value still held.  ``writes`` are read
    several times and should be a stored table.
    """
    cell = ["dim_table", "key", "column"]
    born = writes.groupBy("dim_table", "key").agg(F.min("_arrival.timestamp").alias("timestamp"))
    blank = born.join(broadcast_if_small(tables.select("dim_table", "column")), "dim_table").select(
        *cell, F.lit(None).cast("string").alias("value"), "timestamp", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset")
    )
    every = writes.select(*cell, "value", "_arrival.*").unionByName(blank)
    held = every.groupBy(*cell, "timestamp").agg(F.max_by(F.struct("value"), F.struct("partition", "offset")).alias("v"))
    held = stored(held.select(*cell, "timestamp", "v.value"), "dimension-values")
    day = F.date_trunc("day", "timestamp")
    before = with_previous(held, cell, day, "timestamp", "value")
    is_new = F.col("previous").isNull() | ~F.col("value").eqNullSafe(F.col("previous.value"))
    changes = stored(before.filter(is_new).drop("previous"), "dimension-changes")
    later = with_previous(changes, cell, day, "timestamp", "timestamp", backwards=True)
    return later.select(*cell, "value", F.col("timestamp").alias("valid_from"), F.col("previous.timestamp").alias("valid_to"))


def changed_keys(cells: DataFrame) -> DataFrame:
    """Cache keys ``dim:<lower(table)>:<key>`` of dimension keys touched by an
    update or delete; ``cells`` are kept cells of routed changes
    (``routing.kept_cells``).  Inserts and backfill evict nothing."""
    u = cells.filter(
        (F.col("route") == "dimension")
        & F.col("key").isNotNull()
        & F.col("type").isin("update", "delete")
    )
    return u.select(
        F.concat(F.lit("dim:"), F.lower(F.col("sink_table")), F.lit(":"), F.col("key")).alias(
            "cache_key"
        )
    ).distinct()


def wide(dim: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One dimension table in wide form: ``key`` plus the given columns."""
    t = dim.filter(F.col("dim_table") == table)
    return t.groupBy("key").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]
    )


def lookup(facts: DataFrame, fact_key: str, dim_wide: DataFrame, prefix: str = "") -> DataFrame:
    """Left join of facts to a dimension by exact text equality of
    ``fact_key`` and the dimension key; a miss gives NULL attributes."""
    d = dim_wide.select(
        F.col("key").alias("_dim_key"), *[F.col(c).alias(prefix + c) for c in dim_wide.columns if c != "key"]
    )
    return facts.join(d, F.col(fact_key) == F.col("_dim_key"), "left").drop("_dim_key")


def lookup_first(
    facts: DataFrame, dim_wide: DataFrame, on: list[tuple[str, str]], attributes: list[str]
) -> DataFrame:
    """Look dimension rows up by several ANDed text equalities, one row per lookup.

    ``on`` pairs a fact column with a dimension column.  Where several rows
    match, the one with the lowest key wins (by text), so the result does not
    depend on partitioning.  A miss, or a NULL in any lookup column, gives
    NULL attributes.
    """
    dcols = [d for _, d in on]
    best = dim_wide.groupBy(*[F.col(d).alias(f"_l{i}") for i, d in enumerate(dcols)]).agg(
        F.min_by(F.struct(F.col("key").alias("dim_key"), *attributes), F.col("key")).alias("_row")
    )
    cond = None
    for i, (f, _) in enumerate(on):
        c = F.col(f) == F.col(f"_l{i}")
        cond = c if cond is None else cond & c
    j = facts.join(best, cond, "left")
    return j.select(
        *facts.columns,
        F.col("_row.dim_key").alias("dim_key"),
        *[F.col(f"_row.{a}").alias(a) for a in attributes],
    )


def typed_decimal(s, precision: int, scale: int):
    """DECIMAL(precision, scale) of plain decimal text that converts exactly, else NULL.

    Zeros at the end of a fraction do not count: ``12.500`` is 12.50."""
    pattern = rf"^[+-]?[0-9]+(\.[0-9]{{0,{scale}}}0*)?(?<!\.)\z"
    return F.when(s.rlike(pattern), s.try_cast(f"decimal({precision},{scale})"))


def typed_timestamp_utc(s):
    """TIMESTAMP of ``yyyy-MM-dd HH:mm:ss`` text read in UTC, else NULL."""
    pat = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
    parts = [F.regexp_extract(s, pat, i).cast("int") for i in range(1, 7)]
    return F.when(
        s.rlike(pat),
        F.try_make_timestamp(
            parts[0], parts[1], parts[2], parts[3], parts[4], parts[5].cast("decimal(8,6)"), F.lit("UTC")
        ),
    )
