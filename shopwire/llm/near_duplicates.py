"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint takes, for each of 64 bits, the majority vote of the
hashes of its word shingles.  Documents are linked if their fingerprints differ
in few bits, and groups are what links connect.

Links are found by tables of structured bit masks.  Each bit position has a
non-zero vector of ``radius + 1`` bits, and each such vector v gives one table,
whose mask holds the positions that are not orthogonal to v.  At most ``radius``
vectors always leave some v orthogonal to all of them, so any pair within the
radius agrees on all bits of at least one mask: no link is missed.

Equal fingerprints are merged first.  A bucket with many different fingerprints
is dealt out again by further masks with the same promise.  After four masks so
few bits are free that no bucket can be large.

Defined cases: a null or empty text, or one of white space only, has fingerprint
zero and is linked like any other; with fewer words than a shingle has, the
whole sequence is one shingle; repeated rows belong to one group.  Other columns
are ignored.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored
from shopwire.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
LEVELS = 4
# Fingerprints compared with each other in one piece of work.
BUCKET = 1024


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lowers A-Z only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14), None].view(np.uint8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) of every document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = [text_fingerprint(t if isinstance(t, str) else None, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fp": np.array(fp, np.int64)})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInPandas(read, "doc_id long, text_hash long, fp long")


def covering_masks(radius: int = RADIUS, level: int = 0) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks of one level, as signed 64-bit numbers."""
    vectors = range(1, 2 ** (radius + 1))
    places = [vectors[i % len(vectors)] for i in range(BITS)]
    random.Random(level + 1).shuffle(places)
    masks = [sum(1 << i for i, p in enumerate(places) if (p & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def largest_bucket(radius: int = RADIUS) -> int:
    """The most different fingerprints a bucket can hold after all levels."""
    levels = [covering_masks(radius, i) for i in range(LEVELS)]
    full = (1 << BITS) - 1
    return max(2 ** (BITS - (reduce(or_, masks) & full).bit_count()) for masks in product(*levels))


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same values as all links within the radius do."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    waiting, links = np.ones(len(values), bool), []
    for start in range(len(values)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        for at in reached:
            found = np.flatnonzero(near[at] & waiting)
            waiting[found] = False
            links += [(at, i) for i in found]
            reached += found.tolist()
    return [(int(values[a]), int(values[b])) for a, b in links]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links that connect all different ``fp`` within ``radius`` bits."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {x for fps in batch["fps"] for x in _forest(np.asarray(fps, np.int64), radius)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype=np.int64)

    def dealt(rows: DataFrame, level: int) -> DataFrame:
        tables = F.array(*(F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(covering_masks(radius, level))))
        rows = rows.withColumn("_x", F.explode(tables))
        return rows.select("fp", (F.col("table") * 64 + F.col("_x.t")).alias("table"), F.col("key").bitwiseOR(F.col("_x.k")).alias("key"))

    rows, found = distinct.select("fp", F.lit(0).alias("table"), F.lit(0).cast("long").alias("key")), []
    for level in range(LEVELS):
        rows = dealt(rows, level)
        sizes = rows.groupBy("table", "key").agg(F.count("*").alias("_n")).filter("_n > 1")
        rows = rows.join(sizes, ["table", "key"])
        last = level == LEVELS - 1
        shared = stored(rows, "near-buckets") if not last else rows
        whole = shared if last else shared.filter(F.col("_n") <= BUCKET)
        found.append(whole.groupBy("table", "key").agg(F.collect_list("fp").alias("fps")).select("fps").mapInPandas(link, "a long, b long"))
        rows = shared.filter(F.col("_n") > BUCKET).drop("_n")
        if last or rows.isEmpty():
            break
    return reduce(DataFrame.union, found).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document: doc_id, fp and component_id, the smallest doc_id of its group."""
    marked = stored(fingerprints(docs, shingle_words), "near-fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "near-distinct")
    roots = connected_components(near_links(first, radius))
    linked = stored(first.join(roots.withColumnRenamed("node", "fp"), "fp"), "near-linked")
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    of_linked = linked.join(groups, "root").select("fp", "component_id", "root")
    by_fingerprint = first.join(of_linked, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(by_fingerprint, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group, columns unchanged: that with the smallest id, or without an id if none has one.

    A document is its id and text: repeated rows are one, and texts that share an id are several.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("_kept")
    kept = groups.groupBy("root").agg(best).select("_kept")
    mine = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("_document").eqNullSafe(F.struct("_kept.doc_id", "_kept.text_hash"))
    turn = F.row_number().over(Window.partitionBy("_document").orderBy(F.lit(0)))
    left = docs.withColumn("_document", mine).join(kept, same, "left_semi")
    return left.withColumn("_turn", turn).filter("_turn = 1").select(*docs.columns)
