"""Jobs that turn routed order facts and dimensions into warehouse tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.storage import stored
from ..functions.text import strict_bigint
from ..operators import dimensions as D
from ..operators import log_reports, products
from ..operators import logs as L
from ..operators import routing as RT
from ..sources import tables
from ..sources.dimensions import StoredDimensions
from .changes import ChangeFeed


def order_wide_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order line with its order, buyer, province and product.

    Writes ``<out>/dimensions`` (the dimension tables, bucketed by key),
    ``<out>/lines`` (the latest message of each order line with its order's buyer and
    province) and ``<out>/order_wide``, which is returned.  Order lines without a match
    stay, with NULLs.
    """
    out = out_dir or session.run_dir(spark, "order_wide")
    feed = ChangeFeed(spark, tables_dir)
    dimensions = StoredDimensions(spark, f"{out}/dimensions")
    routed = feed.routed().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dimensions.write(stored(D.key_rows(D.cell_state(feed.dim_writes)), "dimension-rows"), feed.dim_tables)
        details = RT.latest_facts(routed, "dwd_order_detail", ["order_id", "sku_id", "sku_num", "order_price"])
        orders = RT.latest_facts(routed, "dwd_order_info", ["user_id", "province_id"])
        lines = details.withColumnRenamed("id", "line_id").join(orders.withColumnRenamed("id", "order_id"), "order_id", "left")
        lines.write.mode("overwrite").parquet(f"{out}/lines")
    finally:
        routed.unpersist()

    wide = lines = spark.read.parquet(f"{out}/lines")
    for key, table, attributes in (
        ("user_id", "dim_user_info", {"user_level": "user_level", "gender": "gender"}),
        ("province_id", "dim_base_province", {"province_name": "name"}),
        ("sku_id", "dim_sku_info", {"tm_id": "tm_id", "category3_id": "category3_id"}),
    ):
        wide = wide.join(dimensions.rows_for(lines, key, table, attributes), key, "left")
    number, price = strict_bigint(F.col("sku_num")).try_cast("int"), D.typed_decimal(F.col("order_price"), 12, 2)
    wide.select(
        "line_id", "order_id", "user_id", "user_level", "gender", "province_id", "province_name", "sku_id", "tm_id", "category3_id",
        number.alias("sku_num"), price.alias("order_price"), (number * price).cast("decimal(23,2)").alias("amount"),
    ).write.mode("overwrite").parquet(f"{out}/order_wide")
    return spark.read.parquet(f"{out}/order_wide")


def product_daily_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day and product: displays, detail views, cart adds, orders, units, amount and paid orders.

    Writes ``<out>/product_daily``, which is returned.  Redelivered log messages count once.
    """
    out = out_dir or session.run_dir(spark, "product_daily")
    messages = tables.app_log(spark, tables_dir)
    copies = log_reports.redelivered(messages, "app_log")
    first = L.decode(messages, keep_record=True).filter("reject_reason is null").join(copies, ["partition", "offset"], "left_anti")
    routed = ChangeFeed(spark, tables_dir).routed().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        carts = RT.latest_facts(routed, "dwd_cart_info", ["sku_id", "create_time"])
        lines = RT.latest_facts(routed, "dwd_order_detail", ["order_id", "sku_id", "sku_num", "order_price", "create_time"])
        paid = RT.fact_texts(routed, "dwd_payment_info", ["order_id"])
        daily = products.daily_products(products.log_measures(first), products.cart_measures(carts), products.order_measures(lines, paid))
        daily.write.mode("overwrite").parquet(f"{out}/product_daily")
    finally:
        routed.unpersist()
    return spark.read.parquet(f"{out}/product_daily")


def bought_together_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every product, the ten products most often bought in the same order.

    Writes ``<out>/bought_together``, which is returned.
    """
    out = out_dir or session.run_dir(spark, "bought_together")
    lines = RT.latest_facts(ChangeFeed(spark, tables_dir).routed(), "dwd_order_detail", ["order_id", "sku_id"])
    pairs = products.bought_together(stored(lines.select("order_id", "sku_id").dropna().distinct(), "bought-lines"))
    pairs.write.mode("overwrite").parquet(f"{out}/bought_together")
    return spark.read.parquet(f"{out}/bought_together")
