"""Dimension tables stored for lookups: wide, one folder each, bucketed by key."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The bucketing column.  Dimension columns are named by rules, so it keeps out of their way.
KEY = "_key"


class StoredDimensions:
    """Dimension tables under ``root``, each a table with ``_key`` and its text columns.

    Rows are dealt to ``buckets`` by key and sorted within them, so a lookup joins the
    stored files as they lie: the dimension is neither built again nor shuffled.  The
    number of buckets belongs to the stored files and is part of their path.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}/buckets-{self.buckets}"

    def _name(self, table: str) -> str:
        """The catalog name of a stored table: one per path."""
        return f"shopwire_{hashlib.sha256(self._path(table).encode()).hexdigest()[:24]}"

    def write(self, rows: DataFrame, tables: DataFrame) -> None:
        """Store the rows of every table in ``tables`` (``dimensions.provision``).

        ``rows`` are ``dimensions.key_rows`` and are read once per table.
        """
        columns: dict[str, list[str]] = {}
        for r in tables.orderBy("dim_table", "position").collect():  # the rules' own column lists
            columns.setdefault(r["dim_table"], []).append(r["column"])
        for table, names in columns.items():
            mine = rows.filter(F.col("dim_table") == table)
            wide = mine.select(F.col("key").alias(KEY), *[F.col("cells")[c].alias(c) for c in dict.fromkeys(names)])
            writer = wide.repartition(self.buckets, KEY).write.mode("overwrite").format("parquet")
            writer.bucketBy(self.buckets, KEY).sortBy(KEY).option("path", self._path(table)).saveAsTable(self._name(table))

    def table(self, table: str) -> DataFrame:
        """A stored table; other sessions than the one that wrote it register it first."""
        name = self._name(table)
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.parquet(self._path(table)).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            path = self._path(table).replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
                f"INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(name)

    def rows_for(self, facts: DataFrame, fact_key: str, table: str, attributes: dict[str, str]) -> DataFrame:
        """(fact_key, attributes) of the stored rows that ``facts`` name; ``attributes`` maps result names to columns.

        To be joined back to the facts.  Each key is looked up once, however many facts
        name it, and meets the stored buckets where they lie.  Spark then broadcasts the
        result or splits the join by its real size, so a key that most facts name does no harm.
        """
        wanted = facts.select(F.col(fact_key).alias(KEY)).filter(F.col(KEY).isNotNull()).distinct()
        found = wanted.repartition(self.buckets, KEY).join(self.table(table), KEY)
        return found.select(F.col(KEY).alias(fact_key), *[F.col(c).alias(a) for a, c in attributes.items()])
