"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwire.session import run_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read back.

    This cuts the lineage at a copy that outlives lost executors, and gives the
    optimizer the true size of the rows, so that it broadcasts only small ones.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_rank(df: DataFrame, group: str, order: list[str], name: str, slots: int = 1024) -> DataFrame:
    """Add the gapless rank from 0 of each row within its ``group``.

    A group may hold most rows: it is dealt to ``slots`` parts by a hash of the
    ordering columns, each part is ranked on its own, and the parts' counts
    give every part its first rank.  ``df`` is read twice, so it should be a
    stored table.
    """
    df = df.withColumn("_slot", F.pmod(F.xxhash64(*order), F.lit(slots)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        df.groupBy(group, "_slot")
        .agg(F.count("*").alias("_n"))
        .select(group, "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_slot").orderBy(*order))
    return (
        df.withColumn("_inside", inside)
        .join(first, [group, "_slot"])
        .withColumn(name, F.col("_first") + F.col("_inside") - 1)
        .drop("_slot", "_inside", "_first")
    )
