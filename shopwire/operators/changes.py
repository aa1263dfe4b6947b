"""Database change messages (Maxwell format): decode, validity filter and
backfill normalisation.

A change is ``{"database", "table", "type", "ts", "xid", "commit", "data": {...},
"old": {...}}``; ``data`` holds the row's cells.  Changes are identified by
``(partition, offset)`` and ordered by arrival ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import fail_on, not_blank, seconds_to_timestamp

DECODED_COLUMNS = [
    "partition",
    "offset",
    "database",
    "source_table",
    "type",
    "commit_ts",
    "xid",
    "n_fields",
    "reject_reason",
]


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Envelope fields of each change and ``reject_reason`` (``malformed_json``
    when the text is not one JSON object).

    Keeps ``timestamp``, the raw ``value`` and the parsed record ``_v`` for the
    routing steps, plus ``_table_ok`` / ``_data_ok`` for the validity filter.
    With ``strict`` a malformed message fails the query instead.
    """
    parsed = J.with_parsed(messages.select("partition", "offset", "timestamp", "value"))
    v = F.col("_v")
    ok = v.isNotNull()
    data = J.field(v, "$.data")
    table = J.field(v, "$.table")
    malformed = F.when(~ok, F.lit("malformed_json"))
    out = J.materialize(
        parsed,
        database=J.text(v, "$.database"),
        source_table=J.text(v, "$.table"),
        type=J.text(v, "$.type"),
        commit_ts=J.integer(v, "$.ts"),
        xid=J.integer(v, "$.xid"),
        n_fields=F.when(J.is_object(data), F.size(J.as_map(data))).cast("int"),
        reject_reason=fail_on(malformed, "change message") if strict else malformed,
        _table_ok=J.is_string(table) & not_blank(J.text(table)),
        _data_ok=J.is_object(data),
    )
    return out


def with_validity(decoded: DataFrame) -> DataFrame:
    """Decoded changes (not malformed) with ``valid``: table is a non-blank
    string and data is a JSON object (``{}`` counts)."""
    return decoded.filter(F.col("reject_reason").isNull()).withColumn(
        "valid", F.col("_table_ok") & F.col("_data_ok")
    )


def normalize_type(type_col):
    """``bootstrap-insert`` becomes ``insert``; every other type stays as sent."""
    return F.when(type_col == "bootstrap-insert", F.lit("insert")).otherwise(type_col)


def valid_changes(decoded: DataFrame) -> DataFrame:
    """Routable changes with ``type_in`` (as sent), ``type`` (normalised) and
    ``_cells``, the data object as MAP<STRING, VARIANT>."""
    v = with_validity(decoded).filter(F.col("valid"))
    return v.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        "source_table",
        F.col("type").alias("type_in"),
        normalize_type(F.col("type")).alias("type"),
        J.as_map(F.col("_v"), "$.data").alias("_cells"),
    )


def envelope_table(messages: DataFrame) -> DataFrame:
    """The change topic as a table with a fixed envelope schema; a field of
    another JSON type, and every field of a message that is not one JSON
    object, is NULL."""
    parsed = J.with_parsed(messages.select("partition", "offset", "value"))
    v = F.col("_v")

    def string_field(path: str):
        x = J.field(v, path)
        return F.when(J.is_string(x), J.text(x))

    ts = J.integer(v, "$.ts")
    return parsed.select(
        "partition",
        "offset",
        string_field("$.database").alias("database"),
        string_field("$.table").alias("table_name"),
        string_field("$.type").alias("type"),
        seconds_to_timestamp(ts).alias("commit_ts"),
        J.integer(v, "$.xid").alias("xid"),
        J.boolean(v, "$.commit").alias("committed"),
    )
