"""Client log queries and the log cleaning job over the ``app_log`` topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import json as J
from ..operators import log_reports as reports
from ..operators import logs as ops
from ..operators import visits
from ..sources import tables
from ..sources.topics import write_topics_to_folders


def _decoded(spark: SparkSession, tables_dir: str, keep_record: bool = False) -> DataFrame:
    return ops.decode(tables.app_log(spark, tables_dir), keep_record=keep_record)


def _repaired(spark: SparkSession, tables_dir: str, timezone: str = "UTC") -> DataFrame:
    return ops.repair_new_visitor(_decoded(spark, tables_dir, keep_record=True), timezone)


def app_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log message's key fields, with a reject reason or NULL."""
    return _decoded(spark, tables_dir).select(*ops.DECODED_COLUMNS)


def app_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages that cannot be processed, with the raw text and the reason."""
    return ops.rejects(_decoded(spark, tables_dir, keep_record=True))


def new_visitor_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired new-visitor flag of every accepted message, days in UTC."""
    return ops.repaired_rows(_repaired(spark, tables_dir, "UTC"))


def new_visitor_repair_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired new-visitor flag with days in the shop's zone, Asia/Shanghai."""
    return ops.repaired_rows(_repaired(spark, tables_dir, "Asia/Shanghai"))


def start_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App start records with the repaired flag."""
    return ops.start_rows(_repaired(spark, tables_dir))


def page_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records (every accepted record that is not a start) with the repaired flag."""
    return ops.page_rows(_repaired(spark, tables_dir))


def display_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per displayed item of each page record, tagged with its page."""
    return ops.display_rows(_decoded_accepted(spark, tables_dir))


def _decoded_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, keep_record=True).filter(F.col("reject_reason").isNull())


def log_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cleaned log topics as JSON messages."""
    return ops.topic_records(_repaired(spark, tables_dir))


def daily_new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: genuinely new devices, and new-visitor claims kept or cleared."""
    return reports.daily_new_devices(_repaired(spark, tables_dir))


def page_views_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct viewing devices per page and UTC day."""
    return reports.page_views_by_day(page_log(spark, tables_dir))


def display_counts_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displays and distinct positions per page, item and display type."""
    return reports.display_counts_by_item(display_log(spark, tables_dir))


def daily_active_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active devices and exact messages per UTC day."""
    return reports.daily_active_devices_approx(_decoded(spark, tables_dir))


def page_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile dwell time per page."""
    return reports.page_duration_quantiles_approx(page_log(spark, tables_dir))


def top_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest devices per UTC day."""
    return reports.top_devices_by_day(_decoded(spark, tables_dir))


def late_log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, log records arriving more than 1 s, 1 min and 1 h after their event time."""
    return reports.late_log_arrivals(_decoded(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the log and change topics delivered again, pointing to the first copy."""
    return reports.redelivered(tables.app_log(spark, tables_dir), "app_log").unionByName(
        reports.redelivered(tables.db_changes(spark, tables_dir), "db_changes")
    )


LOG_OUTPUTS = [ops.START_TOPIC, ops.PAGE_TOPIC, ops.DISPLAY_TOPIC, "rejects"]


def log_cleaning_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, timezone: str = "UTC"
) -> DataFrame:
    """Batch job: raw log topic -> cleaned start, page and display logs plus quarantine.

    The source is decoded once and kept (memory, spilling to disk) for the
    two uses of it, the per-device first-claim aggregation and the repaired
    records.  Cleaned messages are written as JSON lines under
    ``<out>/topic=<name>``, rejects with reason and raw text as Parquet under
    ``<out>/rejects``.  Returns ``output, rows``: messages written per output.
    """
    out = out_dir or session.run_dir(spark, "log_cleaning")
    decoded = _decoded(spark, tables_dir, keep_record=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ops.rejects(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        repaired = ops.repair_new_visitor(decoded, timezone)
        records = ops.topic_records(repaired)
        # Devices are few beside their messages: hashing them spares a sort of all texts.
        with session.settings(spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}):
            write_topics_to_folders(records, f"{out}/topics")
    finally:
        decoded.unpersist()
    return written_log_counts(spark, out)


def written_log_counts(spark: SparkSession, out: str) -> DataFrame:
    """``output, rows`` for every log output written under ``out``, 0 included."""
    # One JSON message per line: count lines, the topic comes from the folder.
    topics = spark.read.schema("topic string").json(f"{out}/topics")
    counts = topics.groupBy(F.col("topic").alias("output")).agg(F.count(F.lit(1)).alias("rows"))
    rej = spark.read.parquet(f"{out}/rejects").select(
        F.lit("rejects").alias("output"), F.lit(1).alias("one")
    )
    rej_counts = rej.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(n,) for n in LOG_OUTPUTS], "output string")
    found = counts.unionByName(rej_counts)
    return names.join(found, "output", "left").select(
        "output", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def _visit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log records with a time, without redelivered copies, as ``visits.visits`` takes them."""
    v = F.col("_v")
    records = _repaired(spark, tables_dir).filter(F.col("ts").isNotNull()).select(
        "partition", "offset", "mid", "ts", F.col("is_new_out").alias("is_new"), "kind", "page_id",
        J.integer(v, "$.page.during_time").alias("during_time"),
        J.text(v, "$.common.ch").alias("channel"), J.text(v, "$.common.ar").alias("area"),
    )
    copies = reports.redelivered(tables.app_log(spark, tables_dir), "app_log")
    return records.join(copies, ["partition", "offset"], "left_anti")


def visit_sessions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group each device's log records into visits, which end at a pause of over 30 minutes.

    Writes ``<out>/visits``, with what the traffic report needs besides the columns returned.
    """
    out = out_dir or session.run_dir(spark, "visits")
    visits.visits(_visit_records(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/visits")
    return spark.read.parquet(f"{out}/visits").drop("page_ms", "channel", "area")


def channel_traffic_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily visits, devices, bounces and page time per download channel and area, with subtotals.

    Writes ``<out>/visits`` and ``<out>/traffic``, which is returned.
    """
    out = out_dir or session.run_dir(spark, "traffic")
    visit_sessions_job(spark, tables_dir, out)
    visits.traffic(spark.read.parquet(f"{out}/visits")).write.mode("overwrite").parquet(f"{out}/traffic")
    return spark.read.parquet(f"{out}/traffic")
