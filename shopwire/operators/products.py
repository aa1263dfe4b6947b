"""Daily product measures from client logs and order facts, summed in one aggregation.

Each source gives rows of (day, sku_id) with the measures it knows; the others count 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import day_of_millis, strict_bigint
from .dimensions import typed_decimal

COUNTS = ["displays", "detail_views", "cart_adds", "orders", "units", "paid_orders"]


def _measures(df: DataFrame, day: Column, sku_id: Column, **measures: Column) -> DataFrame:
    zero = {c: F.lit(0) for c in [*COUNTS, "amount"]}
    types = {"amount": "decimal(33,2)"}
    return df.select(
        day.alias("day"), sku_id.alias("sku_id"), *[m.cast(types.get(c, "bigint")).alias(c) for c, m in (zero | measures).items()]
    ).filter(F.col("day").isNotNull() & F.col("sku_id").isNotNull())


def log_measures(accepted: DataFrame) -> DataFrame:
    """Displays and detail views of products in accepted log records (``logs.decode`` with records)."""
    v = F.col("_v")
    pages = accepted.filter(F.col("kind") == "page")
    is_sku = lambda e, path: J.text(e, f"{path}.item_type") == "sku_id"
    shown = F.transform(
        F.filter(J.as_array(v, "$.displays"), lambda e: is_sku(e, "$")),
        lambda e: F.struct(J.text(e, "$.item").alias("sku_id"), F.lit(1).alias("displays"), F.lit(0).alias("views")),
    )
    seen = F.struct(J.text(v, "$.page.item").alias("sku_id"), F.lit(0).alias("displays"), F.lit(1).alias("views"))
    has_page = J.is_object(J.field(v, "$.page"))
    detail = has_page & (F.col("page_id") == "good_detail") & is_sku(v, "$.page")
    none = F.filter(F.array(seen), lambda _: F.lit(False))
    items = F.concat(
        F.when(has_page, F.coalesce(shown, none)).otherwise(none), F.when(detail, F.array(seen)).otherwise(none)
    )
    found = pages.select(day_of_millis(F.col("ts")).alias("day"), F.explode(items).alias("i"))
    return _measures(found, F.col("day"), F.col("i.sku_id"), displays=F.col("i.displays"), detail_views=F.col("i.views"))


def _created(create_time: Column) -> Column:
    day = F.substring(create_time, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))


def cart_measures(carts: DataFrame) -> DataFrame:
    """Products put into carts; ``carts`` are the latest facts (sku_id, create_time)."""
    return _measures(carts, _created(F.col("create_time")), F.col("sku_id"), cart_adds=F.lit(1))


def order_measures(lines: DataFrame, paid: DataFrame) -> DataFrame:
    """Orders, units, amount and paid orders of the latest order lines; ``paid`` lists order_ids with a payment.

    Lines are summed per product and order first, so that an order counts once.
    """
    number = F.coalesce(strict_bigint(F.col("sku_num")), F.lit(0))
    price = F.coalesce(typed_decimal(F.col("order_price"), 12, 2), F.lit(0).cast("decimal(12,2)"))
    each = lines.select("order_id", "sku_id", _created(F.col("create_time")).alias("day"), number.alias("n"), (number.cast("decimal(20,0)") * price).alias("a"))
    per_order = each.groupBy("day", "sku_id", "order_id").agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    marked = per_order.join(paid.select("order_id", F.lit(1).alias("_paid")).distinct(), "order_id", "left")
    is_order = F.col("order_id").isNotNull().cast("int")
    return _measures(marked, F.col("day"), F.col("sku_id"), orders=is_order, units=F.col("n"), amount=F.col("a"), paid_orders=F.coalesce("_paid", F.lit(0)))


def daily_products(*measures: DataFrame) -> DataFrame:
    """One row per day and product with the sums of all measures."""
    every = reduce(DataFrame.unionByName, measures)
    sums = {c: F.sum(c).cast("bigint") for c in COUNTS} | {"amount": F.sum("amount").cast("decimal(33,2)")}
    columns = ["displays", "detail_views", "cart_adds", "orders", "units", "amount", "paid_orders"]
    return every.groupBy("day", "sku_id").agg(*[sums[c].alias(c) for c in columns])


def bought_together(lines: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` products bought most often in orders with each product, ranked from 1.

    ``lines`` (order_id, sku_id) are distinct.  Pairs are formed within an order, whose
    lines one buyer chose, and counted before they travel.
    """
    other = lines.select("order_id", F.col("sku_id").alias("other_sku_id"))
    together = lines.join(other, "order_id").filter("sku_id != other_sku_id")
    counts = together.groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("orders_together"))
    order = Window.partitionBy("sku_id").orderBy(F.desc("orders_together"), "other_sku_id")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    orders = lines.groupBy("sku_id").agg(F.count("*").alias("_orders"))
    return ranked.join(orders, "sku_id").select(
        "sku_id", "rank", "other_sku_id", "orders_together", (F.col("orders_together") / F.col("_orders")).alias("share")
    )
