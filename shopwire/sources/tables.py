"""Batch readers for the feed's tables, stored as Parquet under one folder.

Each reader selects only the columns its callers use, so Parquet scans prune
the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a message topic captured to a table: queue partition, position,
# append time, topic name and the message text.
TOPIC_COLUMNS = ["partition", "offset", "timestamp", "topic", "value"]
RULE_COLUMNS = [
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
]
LINE_COLUMNS = ["path", "line_no", "line"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client log messages of topic ``ods_base_log``."""
    return read_table(spark, tables_dir, "app_log", TOPIC_COLUMNS)


def db_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row changes of the shop database, topic ``ods_base_db_m``."""
    return read_table(spark, tables_dir, "db_changes", TOPIC_COLUMNS)


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changefeed of the routing rule table."""
    return read_table(spark, tables_dir, "rule_changes", TOPIC_COLUMNS)


def rule_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing rules in force at the start."""
    return read_table(spark, tables_dir, "rule_snapshot", RULE_COLUMNS)


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order event CSV lines, one row per line with its file and line number."""
    return read_table(spark, tables_dir, "order_log", LINE_COLUMNS)


def receipt_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment receipt CSV lines, one row per line with its file and line number."""
    return read_table(spark, tables_dir, "receipt_log", LINE_COLUMNS)
