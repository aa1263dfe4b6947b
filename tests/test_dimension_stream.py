"""Streamed dimension tables: any order of reading, retries and half-written batches give the batch result."""

import os
import time

import pytest
from pyspark.sql import functions as F

from shopwire.operators import dimensions as D
from shopwire.sources import tables

from .helpers import rows


def deliver(messages, folder, name):
    """One more file in a topic folder, later than those before it."""
    messages.coalesce(1).write.parquet(f"{folder}/{name}")
    for file in os.listdir(f"{folder}/{name}"):
        stamp = time.time() - 1000 + len(os.listdir(folder))
        os.utime(f"{folder}/{name}/{file}", (stamp, stamp))


def test_an_old_write_never_brings_a_deleted_row_back(spark):
    writes = spark.createDataFrame(
        [
            # Made-up writes, in the order they are read: the key's first write comes last.
            ("t", "1", "id", "1", "delete", 3), ("t", "1", "name", "b", "delete", 3),
            ("t", "1", "id", "1", "update", 4),
            ("t", "2", "id", "2", "delete", 5),
            ("t", "1", "id", "1", "insert", 1), ("t", "1", "name", "a", "insert", 1), ("t", "2", "id", "2", "insert", 2),
        ],
        "dim_table string, key string, column string, value string, type string, t int",
    ).withColumn("_arrival", F.struct(F.timestamp_seconds("t").alias("timestamp"), F.lit(0).alias("partition"), F.col("t").cast("bigint").alias("offset")))
    columns = spark.createDataFrame([("t", "id"), ("t", "name")], "dim_table string, column string")
    parts = [D.cell_state(writes.filter(c)) for c in ("t >= 3", "t < 3", "t < 3")]
    state = D.merge_states(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert rows(D.table_cells(state, columns, "delete")) == [("t", "1", "id", "1"), ("t", "1", "name", None)]
    assert rows(D.table_cells(state, columns)) == [
        ("t", "1", "id", "1"), ("t", "1", "name", "b"), ("t", "2", "id", "2"), ("t", "2", "name", None),
    ]
