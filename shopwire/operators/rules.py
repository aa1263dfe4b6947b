"""The routing rule table: its Debezium changefeed, rejects, versions and current state.

A rule maps ``(source_table, operate_type)`` to a sink: ``sink_type``
(``kafka`` for a fact topic, ``hbase`` for a dimension table), ``sink_table``,
the comma-separated ``sink_columns`` to keep, the dimension key ``sink_pk``
(``id`` when null or empty) and a table-creation suffix ``sink_extend``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import json as J

RULE_FIELDS = [
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
]
# Debezium operation codes: create, snapshot read, update, delete.
KNOWN_OPS = ["c", "r", "u", "d"]
DEFAULT_KEY = "id"


def rule_key(sink_pk: Column) -> Column:
    """The dimension key column: ``sink_pk``, or ``id`` when null or empty."""
    return F.when(sink_pk.isNull() | (sink_pk == ""), F.lit(DEFAULT_KEY)).otherwise(sink_pk)


def rule_columns(sink_columns: Column) -> Column:
    """``sink_columns`` split on commas, untrimmed."""
    return F.split(sink_columns, ",", -1)


def key_listed(sink_columns: Column, sink_pk: Column) -> Column:
    return F.coalesce(F.array_contains(rule_columns(sink_columns), rule_key(sink_pk)), F.lit(False))


def _rule_struct(v: Column, side: str) -> Column:
    return F.struct(*[J.text(v, f"$.{side}.{c}").alias(c) for c in RULE_FIELDS])


def _parsed(messages: DataFrame) -> DataFrame:
    parsed = J.with_parsed(messages.select("partition", "offset", "timestamp", "value"))
    return parsed.withColumn("_op", J.text(F.col("_v"), "$.op"))


def normalize_changefeed(messages: DataFrame) -> DataFrame:
    """Rule change messages -> insert, update and delete events of whole rule rows.

    ``c``/``r``: insert of ``after``.  ``u``: update of ``after``, preceded by
    a delete of ``before``'s key when the key (source_table, operate_type)
    changed.  ``d``: delete of ``before``'s key, carrying the ``before`` row.
    Columns: ``partition, offset, timestamp, step, type, database, table`` and
    the rule fields.
    """
    p = _parsed(messages).filter(F.col("_v").isNotNull() & F.col("_op").isin(KNOWN_OPS))
    v = F.col("_v")
    p = p.select(
        "partition",
        "offset",
        "timestamp",
        "_v",
        "_op",
        _rule_struct(v, "before").alias("_before"),
        _rule_struct(v, "after").alias("_after"),
        J.is_object(J.field(v, "$.before")).alias("_has_before"),
    )
    before, after = F.col("_before"), F.col("_after")
    key_changed = F.col("_has_before") & ~(
        before["source_table"].eqNullSafe(after["source_table"])
        & before["operate_type"].eqNullSafe(after["operate_type"])
    )

    def event(kind: str, rule: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), rule.alias("rule"))

    op = F.col("_op")
    events = (
        F.when(op.isin("c", "r"), F.array(event("insert", after)))
        .when(op == "d", F.array(event("delete", before)))
        .when(key_changed, F.array(event("delete", before), event("update", after)))
        .otherwise(F.array(event("update", after)))
    )
    out = p.select(
        "partition",
        "offset",
        "timestamp",
        J.text(v, "$.source.db").alias("database"),
        J.text(v, "$.source.table").alias("table"),
        F.posexplode(events).alias("step", "e"),
    )
    return out.select(
        "partition",
        "offset",
        "timestamp",
        F.col("step").cast("int").alias("step"),
        F.col("e.type").alias("type"),
        "database",
        "table",
        *[F.col(f"e.rule.{c}").alias(c) for c in RULE_FIELDS],
    )


def changefeed_rejects(messages: DataFrame) -> DataFrame:
    """Messages that change no rule: ``malformed_json`` or ``unknown_op``."""
    p = _parsed(messages)
    reason = F.when(F.col("_v").isNull(), F.lit("malformed_json")).when(
        ~F.coalesce(F.col("_op").isin(KNOWN_OPS), F.lit(False)), F.lit("unknown_op")
    )
    return p.select("partition", "offset", reason.alias("reason"), "value").filter(
        F.col("reason").isNotNull()
    )


def feed(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The snapshot (origin ``snapshot``, type insert) followed by the
    normalised changes (origin ``change``, ``effective_at`` = message time).

    ``_order`` sorts the feed: snapshot rows first, then (effective_at,
    partition, offset, step).
    """
    snap = snapshot.select(
        F.lit("snapshot").alias("origin"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("timestamp").alias("effective_at"),
        F.lit("insert").alias("type"),
        *RULE_FIELDS,
    )
    chg = events.select(
        F.lit("change").alias("origin"),
        "partition",
        "offset",
        "step",
        F.col("timestamp").alias("effective_at"),
        "type",
        *RULE_FIELDS,
    )
    both = snap.unionByName(chg)
    order = F.struct(
        (F.col("origin") == "change").alias("o"),
        F.col("effective_at").alias("t"),
        F.col("offset").alias("f"),
        F.col("step").alias("s"),
        F.col("partition").alias("p"),
    )
    return both.withColumn("_order", order)


def current(feed_rows: DataFrame) -> DataFrame:
    """Rules in force after the whole feed: per (source_table, operate_type)
    the last event wins; a key whose last event is a delete has no rule."""
    last = feed_rows.groupBy("source_table", "operate_type").agg(
        F.max_by(F.struct("type", *RULE_FIELDS[2:]), F.col("_order")).alias("r")
    )
    return last.filter(F.col("r.type") != "delete").select(
        "source_table", "operate_type", *[F.col(f"r.{c}").alias(c) for c in RULE_FIELDS[2:]]
    )


def versions(feed_rows: DataFrame) -> DataFrame:
    """Rule versions per (source_table, operate_type) with their validity
    ``[valid_from, valid_to)`` in message time; NULL bounds are open.

    A delete yields a version with ``deleted`` true.  Versions sharing a
    timestamp collapse to the last one, as a change sees every rule event at
    or before its own time.
    """
    w = Window.partitionBy("source_table", "operate_type").orderBy("_order")
    v = feed_rows.withColumn("valid_to", F.lead("effective_at").over(w))
    v = v.filter(
        F.col("valid_to").isNull()
        | F.col("effective_at").isNull()
        | (F.col("valid_to") > F.col("effective_at"))
    )
    return v.select(
        "source_table",
        "operate_type",
        F.col("effective_at").alias("valid_from"),
        "valid_to",
        (F.col("type") == "delete").alias("deleted"),
        *RULE_FIELDS[2:],
    )


def versions_row_bound(snapshot: DataFrame, messages: DataFrame) -> int:
    """Upper bound on rule versions: one per snapshot row, at most two per
    change message (a key change emits a delete and an update)."""
    return snapshot.count() + 2 * messages.count()


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """The snapshot alone as rule versions valid for all time."""
    return snapshot.select(
        "source_table",
        "operate_type",
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(False).alias("deleted"),
        *RULE_FIELDS[2:],
    )


def rule_rows(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Every rule row set by the snapshot or an insert/update event, in feed
    order (``_order``), for provisioning and rule checks."""
    f = feed(snapshot, events)
    return f.filter(F.col("type").isin("insert", "update"))
