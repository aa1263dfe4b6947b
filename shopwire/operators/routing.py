"""Rule-driven routing of database changes to fact topics and dimension tables.

Each valid change is matched, exactly and case-sensitively, on
``(source_table, type)`` to the rule version in force at its message time.
Its route is ``fact`` (sink type ``kafka``), ``dimension`` (``hbase`` whose
columns list the key), ``bad_rule`` (``hbase`` without the key),
``unsupported_sink`` (any other sink type) or ``no_rule``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.joins import broadcast_if_small
from . import rules as R

ROUTE_COLUMNS = [
    "partition",
    "offset",
    "source_table",
    "type",
    "route",
    "sink_table",
    "sink_pk",
    "kept",
]
ROUTED = ["fact", "dimension"]
UNROUTED = ["no_rule", "unsupported_sink", "bad_rule"]


def route(
    changes: DataFrame, rule_versions: DataFrame, versions_bound: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Route valid changes (see ``changes.valid_changes``) by rule versions; ``keep`` names extra columns to carry along.

    The rule versions are a configuration table, a few rows per source table
    and operation; they are broadcast after a size check (``versions_bound``
    is an upper bound on their rows when known), so the change stream is
    never shuffled for routing.  Adds ``route``, ``sink_table``,
    ``sink_pk`` (``id`` default for dimensions), ``kept`` (sorted data keys
    listed by the rule; empty unless routed) and ``_key`` (dimension key
    column).
    """
    rv = rule_versions.select(
        F.col("source_table").alias("_r_table"),
        F.col("operate_type").alias("_r_op"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("deleted").alias("_deleted"),
        F.col("sink_type").alias("_sink_type"),
        F.col("sink_table").alias("_sink_table"),
        F.col("sink_pk").alias("_sink_pk"),
        R.rule_columns(F.col("sink_columns")).alias("_cols"),
    )
    rv = broadcast_if_small(rv, row_bound=versions_bound)
    ts = F.col("timestamp")
    cond = (
        (F.col("source_table") == F.col("_r_table"))
        & (F.col("type") == F.col("_r_op"))
        & (F.col("_from").isNull() | (F.col("_from") <= ts))
        & (F.col("_to").isNull() | (ts < F.col("_to")))
    )
    j = changes.join(rv, cond, "left")
    has_rule = F.col("_r_table").isNotNull() & ~F.coalesce(F.col("_deleted"), F.lit(False))
    key = R.rule_key(F.col("_sink_pk"))
    key_ok = F.coalesce(F.array_contains(F.col("_cols"), key), F.lit(False))
    route_col = (
        F.when(~has_rule, F.lit("no_rule"))
        .when(F.col("_sink_type") == "kafka", F.lit("fact"))
        .when((F.col("_sink_type") == "hbase") & key_ok, F.lit("dimension"))
        .when(F.col("_sink_type") == "hbase", F.lit("bad_rule"))
        .otherwise(F.lit("unsupported_sink"))
    )
    j = j.withColumn("route", route_col)
    routed = F.col("route").isin(ROUTED)
    kept = F.array_sort(
        F.filter(F.map_keys(F.col("_cells")), lambda k: F.array_contains(F.col("_cols"), k))
    )
    return j.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        "source_table",
        "type_in",
        "type",
        "route",
        F.when(routed, F.col("_sink_table")).alias("sink_table"),
        F.when(F.col("route") == "dimension", key)
        .when(routed, F.col("_sink_pk"))
        .alias("sink_pk"),
        F.when(routed, kept).otherwise(F.array().cast("array<string>")).alias("kept"),
        "_cells",
        *keep,
    )


def route_rows(routed: DataFrame) -> DataFrame:
    return routed.select(*ROUTE_COLUMNS)


def unrouted(routed: DataFrame) -> DataFrame:
    """Valid changes that reach no output, with the reason."""
    return routed.filter(F.col("route").isin(UNROUTED)).select(
        "partition", "offset", "source_table", "type", F.col("route").alias("reason")
    )


def kept_cells(routed: DataFrame) -> DataFrame:
    """``(change, column, cell)`` for every kept cell of a routed change;
    ``cell`` is the text with numbers as written, NULL for JSON null.
    Dimension changes also carry ``key``, the text of their key cell."""
    r = J.materialize(routed.filter(F.col("route").isin(ROUTED)), _fractions=J.written_fractions(F.col("value")))
    e = r.select(
        "partition",
        "offset",
        "timestamp",
        "type",
        "route",
        "sink_table",
        "sink_pk",
        "_cells",
        "_fractions",
        F.when(
            F.col("route") == "dimension",
            J.cell_text(F.col("_fractions"), F.col("sink_pk"), F.col("_cells")[F.col("sink_pk")]),
        ).alias("key"),
        F.explode("kept").alias("column"),
    )
    return e.select(
        "partition",
        "offset",
        "timestamp",
        "type",
        "route",
        "sink_table",
        "sink_pk",
        "key",
        "column",
        J.cell_text(F.col("_fractions"), F.col("column"), F.col("_cells")[F.col("column")]).alias(
            "cell"
        ),
    )


def fact_records(routed: DataFrame) -> DataFrame:
    """Fact messages: topic = the rule's sink table, value = JSON of the kept
    cells without JSON-null cells; the change type is not included."""
    f = routed.filter(F.col("route") == "fact")
    kept_map = F.map_filter(
        F.col("_cells"), lambda k, v: F.array_contains(F.col("kept"), k) & ~F.is_variant_null(v)
    )
    return f.select(
        "partition",
        "offset",
        "timestamp",
        F.col("sink_table").alias("topic"),
        F.to_json(kept_map).alias("value"),
        "_cells",
        F.col("value").alias("_raw"),
    )


def fact_texts(routed: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """Every fact of ``topic`` with the texts of the given cells (NULL when not kept)."""
    facts = routed.filter((F.col("route") == "fact") & (F.col("sink_table") == topic))
    facts = J.materialize(facts, _fractions=J.written_fractions(F.col("value")))

    def cell(c: str):
        return F.when(F.array_contains("kept", c), J.cell_text(F.col("_fractions"), F.lit(c), F.col("_cells")[c]))

    return facts.select("partition", "offset", "timestamp", *[cell(c).alias(c) for c in columns])


def latest_facts(routed: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """``id`` and ``columns`` of each fact of ``topic``, from its latest message in arrival order.

    Messages without an id are left out.  The aggregation combines map-side.
    """
    facts = fact_texts(routed, topic, ["id", *columns]).filter(F.col("id").isNotNull())
    last = facts.groupBy("id").agg(F.max_by(F.struct(*columns), F.struct("timestamp", "partition", "offset")).alias("f"))
    return last.select("id", *[F.col("f")[c].alias(c) for c in columns])
