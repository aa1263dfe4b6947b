"""Visits: a device's log records up to a pause of more than 30 minutes.

Two records within one half hour of the clock never lie further apart than the pause,
so they belong to one visit.  Records are first combined per device and half hour,
which Spark does before the shuffle and which spreads a busy device over many tasks.
Only those sums, at most 48 a day and device, are put in order to find the pauses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import day_of_millis

PAUSE_MS = 30 * 60 * 1000
ORDER = ["ts", "partition", "offset"]


def visits(records: DataFrame) -> DataFrame:
    """One row per visit of ``records`` (mid, ts, partition, offset, is_new, kind, page_id, during_time, channel, area).

    A pause of exactly 30 minutes continues a visit.  Rows: ``mid, started_at, ended_at``
    (epoch milliseconds), ``is_new`` ("1" if any record has it), ``starts, pages,
    entry_page, exit_page``, and for traffic reports ``page_ms`` and the first record's
    ``channel`` and ``area``.
    """
    at = F.struct(*ORDER)
    page = F.when(F.col("kind") == "page", F.struct(*ORDER, "page_id"))
    parts = records.groupBy("mid", F.try_subtract("ts", F.pmod("ts", F.lit(PAUSE_MS))).alias("_half_hour")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max(F.coalesce(F.col("is_new") == "1", F.lit(False))).alias("new"),
        F.count_if(F.col("kind") == "start").alias("starts"),
        F.count_if(F.col("kind") == "page").alias("pages"),
        F.min(page).alias("entry"),
        F.max(page).alias("exit"),
        F.min(F.struct(*ORDER, "channel", "area")).alias("first"),
        F.sum(F.when(F.col("kind") == "page", F.col("during_time").cast("decimal(20,0)"))).alias("page_ms"),
    )
    device = Window.partitionBy("mid").orderBy("_half_hour")
    # NULL for the first part, and where the difference exceeds 64 bits.
    pause = F.try_subtract("started_at", F.lag("ended_at").over(device))
    parts = parts.withColumn("_starts_visit", F.coalesce(pause > PAUSE_MS, F.lit(True)).cast("int"))
    upto = device.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = parts.withColumn("_visit", F.sum("_starts_visit").over(upto)).groupBy("mid", "_visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("new").alias("new"),
        F.sum("starts").alias("starts"),
        F.sum("pages").alias("pages"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.min("first").alias("first"),
        F.sum("page_ms").alias("page_ms"),
    )
    return found.select(
        "mid", "started_at", "ended_at", F.when(F.col("new"), "1").otherwise("0").alias("is_new"), "starts", "pages",
        F.col("entry.page_id").alias("entry_page"), F.col("exit.page_id").alias("exit_page"),
        F.coalesce("page_ms", F.lit(0)).alias("page_ms"), F.col("first.channel").alias("channel"), F.col("first.area").alias("area"),
    )


# Which of channel and area a level groups by, by grouping id.
LEVELS = {0: "channel_area", 1: "channel", 2: "area", 3: "all"}


def traffic(found: DataFrame) -> DataFrame:
    """Traffic of :func:`visits` per UTC day: by channel and area, by each of them, and in all.

    A missing channel or area is a group of its own.
    """
    by_day = found.withColumn("day", day_of_millis(F.col("started_at")))
    # Grouping by day twice would add levels without it, so only the two others are rolled up.
    sets = [("day", "channel", "area"), ("day", "channel"), ("day", "area"), ("day",)]
    totals = by_day.groupingSets([[F.col(c) for c in s] for s in sets], "day", "channel", "area").agg(
        F.grouping_id().alias("_level"),
        F.count("*").alias("visits"),
        F.count_distinct("mid").alias("devices"),
        F.count_if(F.col("is_new") == "1").alias("new_visits"),
        F.count_if(F.col("pages") == 1).alias("bounces"),
        F.sum("pages").alias("page_views"),
        F.sum("page_ms").cast("decimal(38,0)").alias("page_ms"),
    )
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])[F.col("_level").cast("int")]
    return totals.select("day", level.alias("level"), *[c for c in totals.columns if c not in ("day", "_level")])
