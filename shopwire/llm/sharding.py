"""Shards of near equal bytes by k-d tree partitioning on document metadata.

The tree starts with all documents.  Each node is cut at the weighted median of
its widest dimension, weighted by bytes, until every leaf is one shard.  All
nodes of a level are cut together: histograms of the dimension's values find
each median, so no task sorts a node's documents.

Documents with equal texts stay together: they are one point of the tree.  Only
a text whose copies outweigh a shard can therefore make shards uneven.

Defined cases: a null text has no bytes and counts as an empty one; null sources
and languages are values of their own; repeated rows are placed together; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored, with_rank

# Two histograms of 2 ** 16 ranges find a median among 2 ** 32 places.
STEP = 16


def _code(value: Column) -> Column:
    """A category's place between 0 and 1."""
    return F.pmod(F.xxhash64(value), F.lit(997)) / 997.0


def metadata_points(rows: DataFrame) -> DataFrame:
    """One point per text: its bytes over all copies and its place in each dimension."""
    grouped = rows.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("size"), F.min("source").alias("source"), F.min("lang").alias("lang")
    )
    places = F.array(_code(F.col("source")), F.log2("size") / 40, _code(F.col("lang")))
    return grouped.select("digest", "bytes", places.alias("at"))


def _medians(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, widest, cut): the last place of each node's lower part."""
    found = nodes.select("node", "widest", "wanted", F.lit(0).cast("long").alias("prefix"))
    for level in (1, 0):
        near = points.join(found, "node").withColumn("place", _place(F.col("at"), F.col("widest"), F.col("digest")))
        near = near.filter(F.shiftright("place", STEP * (level + 1)) == F.col("prefix"))
        ranges = near.groupBy("node", "widest", "wanted", F.shiftright("place", STEP * level).alias("prefix")).agg(F.sum("bytes").alias("held"))
        order = Window.partitionBy("node").orderBy("prefix")
        ranges = ranges.withColumn("before", F.sum("held").over(order) - F.col("held"))
        hit = ranges.filter("before < wanted and wanted <= before + held")
        found = stored(hit.select("node", "widest", (F.col("wanted") - F.col("before")).alias("wanted"), "prefix", "held"), "shard-medians")
    return found.select("node", "widest", (F.col("prefix") - F.when(F.col("wanted") * 2 < F.col("held"), 1).otherwise(0)).alias("cut"))


def _place(at: Column, widest: Column, digest: Column) -> Column:
    """A point's place in one dimension as 32 bits; ties are parted by the text's digest."""
    value = F.floor(F.least(F.element_at(at, widest), F.lit(1.0)) * 4095)
    return F.shiftleft(value, 20).bitwiseOR(F.shiftrightunsigned(digest, 44))


def split_tree(points: DataFrame, shards: int) -> DataFrame:
    """(digest, shard).  A node is named by its first shard and holds ``many`` of them."""
    points = points.withColumn("node", F.lit(0)).withColumn("many", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        points = stored(points, "shard-points")
        spans = F.array(*(F.max(F.col("at")[i]) - F.min(F.col("at")[i]) for i in range(3)))
        nodes = points.filter("many > 1").groupBy("node", "many").agg(F.sum("bytes").alias("bytes"), spans.alias("spans"))
        nodes = nodes.select(
            "node",
            F.array_position("spans", F.array_max("spans")).cast("int").alias("widest"),
            (F.col("bytes") * F.floor(F.col("many") / 2) / F.col("many")).alias("wanted"),
        )
        lower = F.floor(F.col("many") / 2).cast("int")
        above = F.coalesce(_place(F.col("at"), F.col("widest"), F.col("digest")) > F.col("cut"), F.lit(False))
        whole = F.col("many") == 1
        points = points.join(_medians(points, stored(nodes, "shard-nodes")), "node", "left").select(
            "digest",
            "bytes",
            "at",
            F.when(~whole & above, F.col("node") + lower).otherwise(F.col("node")).alias("node"),
            F.when(whole, 1).when(above, F.col("many") - lower).otherwise(lower).alias("many"),
        )
    return points.select("digest", F.col("node").alias("shard"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot, the gapless place in the shard.

    Give the number of ``shards``, or ``target_bytes``, the most a shard should hold.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"), "source", "lang"
    )
    rows = stored(rows, "shard-rows")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    placed = rows.join(split_tree(metadata_points(rows), shards), "digest")
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard"), "shard-placed")
    return with_rank(placed, "shard", ["doc_id", "text_crc32"], "slot")
