"""Mix sources to target weights by capped water-filling.

Every source has a weight and a size.  The mix is as large as all sources
together (times ``share``), and each source's target is its weighted part of
it.  A source is never repeated more than ``max_epochs`` times: what its target
exceeds that by is shared out again by weight among the other sources, until no
target is above its limit.  A target is then met by whole repetitions of the
source and one more repetition of a seeded part of its documents.

Defined cases: a null source is a source of its own, last in order; a null text
has size 0; documents of size 0 are taken as often as their source's whole
repetitions say; an empty table gives an empty mix.  Repeated document ids are
taken or left together.  Columns other than the named ones pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
# The seeded order of a source's documents is cut into this many ranges.
RANGE_BITS = 12


def _draw(seed: int):
    """The document's place in the seeded order of its source, a random long."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def cycled_weights(sources: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Give the sources ``weights`` in turn, in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def source_targets(sources: DataFrame, max_epochs: float = 3, share: float = 1.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Filling all sources at rates in proportion to their weights, a source is full
    at the level ``limit / weight``.  In the order of those levels, a source is
    clamped exactly if what is left for it and its successors lifts them to its
    own level or above; the first one that is not gives the final level of all
    others.  The table has one row per source, so one task sorts it.
    """
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("_limit", limit)
        .withColumn("_full", F.col("_limit") / F.col("weight"))
        .withColumn("_level", left / weight_left)
        .withColumn("_place", F.row_number().over(order))
        .withColumn("_level", F.min(F.when(F.col("_full") > F.col("_level"), F.struct("_place", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit"))))
        .drop("_limit", "_full", "_level", "_place")
    )


def plan_mix(sized: DataFrame, weights=WEIGHTS, max_epochs: float = 3, share: float = 1.0, seed: int = 11) -> DataFrame:
    """One row per source: source_size, target, copies and cut.

    A document is taken ``copies`` times, and once more if its draw is at most
    ``cut``.  The cut is found from the summed sizes of ranges of draws; only
    the documents of the one range that holds it are put in order.
    ``sized`` has doc_id, source and size and is read twice.
    """
    ranged = sized.withColumn("_draw", _draw(seed)).withColumn("_range", F.shiftright("_draw", 64 - RANGE_BITS))
    ranges = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    sources = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = (
        source_targets(cycled_weights(sources, weights), max_epochs, share)
        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("_part", F.col("target") - F.col("copies") * F.col("source_size"))
    )
    targets = stored(targets, "mix-targets")
    order = Window.partitionBy("source").orderBy("_range")
    last = (
        ranges.withColumn("_before", F.sum("_size").over(order) - F.col("_size"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .filter((F.col("_before") <= F.col("_part")) & (F.col("_part") < F.col("_before") + F.col("_size")))
        .select("_source", F.col("_range").alias("_last"), "_before", "_part")
    )
    last = stored(last, "mix-ranges")
    inside = Window.partitionBy("source").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranged.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last")))
        .withColumn("_middle", F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("_source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("_middle") <= F.col("_part"), F.col("_draw"))),
                F.shiftleft(F.first("_last"), 64 - RANGE_BITS),
            ).alias("cut")
        )
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "weight", "target", "copies", "cut"
    )


def times_taken(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Add the plan's source_size and target, and ``times``, to each document."""
    names = {c: f"_plan_{c}" for c in plan.columns}
    renamed = plan.withColumnsRenamed(names)
    extra = F.coalesce((_draw(seed) <= F.col("_plan_cut")).cast("long"), F.lit(0))
    return (
        docs.drop("source_size", "target", "times")
        .join(renamed, F.col("source").eqNullSafe(F.col("_plan_source")))
        .withColumn("source_size", F.col("_plan_source_size"))
        .withColumn("target", F.col("_plan_target"))
        .withColumn("times", F.col("_plan_copies") + extra)
        .drop(*names.values())
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size), the size in words."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_epochs: float = 3, share: float = 1.0, seed: int = 11) -> DataFrame:
    """The mix itself: each document's row as many times as it is taken, columns unchanged."""
    plan = stored(plan_mix(sized_documents(docs), weights, max_epochs, share, seed), "mix-plan")
    names = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "source")}
    taken = times_taken(docs.withColumnsRenamed(names), plan, seed)
    taken = taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
    back = reduce(lambda d, c: d.withColumnRenamed(names[c], c), names, taken.drop("source_size", "target", "times"))
    return back.select(*docs.columns)


def source_mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: size, its source's size and target, and the words the mix takes from it."""
    sized = sized_documents(docs)
    plan = stored(plan_mix(sized, **options), "mix-plan")
    return times_taken(sized, plan, options.get("seed", 11)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times"
    )
