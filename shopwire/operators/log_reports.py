"""Reports over the cleaned client logs: new devices, page views, displays,
activity, dwell time, busiest devices, lateness and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import day_of_millis


def daily_new_devices(repaired: DataFrame) -> DataFrame:
    """Per UTC day: devices whose claim was kept, and claims kept or cleared."""
    r = repaired.filter(F.col("ts").isNotNull())
    claim = F.col("is_new_in") == "1"
    return r.groupBy("day").agg(
        F.count_distinct(F.when(F.col("is_new_out") == "1", F.col("mid"))).alias("new_devices"),
        F.count(F.when(claim & (F.col("is_new_out") == "1"), F.lit(1))).alias("claims_kept"),
        F.count(F.when(claim & (F.col("is_new_out") == "0"), F.lit(1))).alias("claims_cleared"),
    )


def page_views_by_day(pages: DataFrame) -> DataFrame:
    """Views and distinct devices per UTC day and page."""
    p = pages.filter(F.col("ts").isNotNull())
    return p.groupBy(day_of_millis(F.col("ts")).alias("day"), "page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("devices")
    )


def display_counts_by_item(displays: DataFrame) -> DataFrame:
    """Displays and distinct display positions per page, item and display type."""
    return displays.groupBy("page_id", "item", "display_type").agg(
        F.count(F.lit(1)).alias("displays"), F.count_distinct("display_order").alias("positions")
    )


def daily_active_devices_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct devices (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact message count."""
    a = decoded.filter(F.col("reject_reason").isNull() & F.col("ts").isNotNull())
    return a.groupBy(day_of_millis(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("mid", rsd).cast("bigint").alias("devices"),
        F.count(F.lit(1)).alias("messages"),
    )


def page_duration_quantiles_approx(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per page: exact views and approximate median and 95th percentile dwell time."""
    p = pages.filter(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.95], accuracy)
    return p.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"), q.alias("q")).select(
        "page_id",
        "views",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
    )


def top_devices_by_day(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest devices per UTC day by accepted messages.

    Counts are pre-aggregated per (day, device); the rank filter lets Spark
    keep only the top ``k`` per day inside each partition before the shuffle
    to the day, so a day's ranking never gathers every device in one task.
    """
    a = decoded.filter(F.col("reject_reason").isNull() & F.col("ts").isNotNull())
    counts = a.groupBy(day_of_millis(F.col("ts")).alias("day"), "mid").agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("mid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "mid", "messages")


def late_log_arrivals(decoded: DataFrame) -> DataFrame:
    """Per UTC day of ts: messages, how many arrived over 1 s, 1 min, 1 h after
    their event time, and the largest lateness in milliseconds."""
    a = decoded.filter(F.col("reject_reason").isNull() & F.col("ts").isNotNull())
    late = F.try_subtract(F.unix_millis(F.col("timestamp")), F.col("ts"))
    a = a.select(day_of_millis(F.col("ts")).alias("day"), late.alias("lateness"))
    return a.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lateness") > 1_000, F.lit(1))).alias("late_1s"),
        F.count(F.when(F.col("lateness") > 60_000, F.lit(1))).alias("late_1m"),
        F.count(F.when(F.col("lateness") > 3_600_000, F.lit(1))).alias("late_1h"),
        F.max("lateness").alias("max_lateness_ms"),
    )


def redelivered(messages: DataFrame, source: str) -> DataFrame:
    """Messages whose text equals that of an earlier message, with the first delivery.

    Messages are grouped by a SHA-256 digest of the text plus its length, so
    only 40 bytes per message travel through the shuffle.  The per-digest
    first arrival is a map-side combined aggregation; only digests seen more
    than once are joined back.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    d = messages.select(
        "timestamp",
        "partition",
        "offset",
        F.sha2(F.col("value"), 256).alias("_digest"),
        F.length("value").alias("_len"),
    )
    firsts = (
        d.groupBy("_digest", "_len")
        .agg(F.min(arrival).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    j = d.join(firsts, ["_digest", "_len"])
    return j.filter(arrival != F.col("_first")).select(
        F.lit(source).alias("source"),
        "partition",
        "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )

