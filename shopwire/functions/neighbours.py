"""Neighbouring rows within keys that may be very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: list[str], chunk: Column, order: str, value: str, backwards: bool = False
) -> DataFrame:
    """``df`` with ``previous``, a struct of ``value`` from the row before it by ``order`` within its key.

    ``previous`` is NULL for the first row; with ``backwards`` it holds the row after.
    Rows of one key are sorted chunk by chunk (``chunk`` must never decrease along
    ``order``), so a busy key is spread over many tasks.  Only the last row of each
    chunk is carried over to the next.  ``df`` is read twice and should be a stored table.
    """
    df = df.withColumn("_chunk", chunk)
    ranked = F.desc if backwards else F.asc
    pick = F.min if backwards else F.max
    inside = F.lag(F.struct(value)).over(Window.partitionBy(*keys, "_chunk").orderBy(ranked(order)))
    ends = df.groupBy(*keys, "_chunk").agg(pick(F.struct(F.col(order).alias("o"), F.struct(value).alias("v"))).alias("_end"))
    carried = F.lag("_end.v").over(Window.partitionBy(*keys).orderBy(ranked("_chunk")))
    carried = ends.select(*keys, "_chunk", carried.alias("_carried"))
    rows = df.withColumn("previous", inside).join(carried, [*keys, "_chunk"], "left")
    return rows.withColumn("previous", F.coalesce("previous", "_carried")).drop("_chunk", "_carried")
