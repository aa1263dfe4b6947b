"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the shared folder and read back.

    What follows reads the copy, however often, instead of working ``df`` out again,
    also after executors are lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
