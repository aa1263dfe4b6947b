"""Remove every byte that lies in a repeated string of 200 bytes.

All 200-byte strings of all documents are compared, without listing them.  Each
string has one anchor: the 64-byte piece inside it with the smallest hash, the
leftmost if several have it.  Equal strings have equal anchors at equal places,
so only strings of anchors that occur more than once can repeat.  For those, the
bytes around the anchor are compared: prefix polynomial hashes give the hash of
every string in constant time, and strings with equal hashes are verified on
their bytes.

Defined cases: a null or empty text has no bytes, and texts under 200 bytes lose
none; repeated rows are documents of their own and so remove each other's bytes;
overlapping strings of one document count; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored

LENGTH = 200
PIECE = 64
BASE = 0x9E3779B97F4A7C15 | 1
# Texts are read in parts of this many bytes, each with the start of the next.
PART = 1 << 22
# Different surroundings of one anchor that are compared in one task.
GROUP = 2000


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hasher:
    """Hashes of all strings of one length in a text, from prefix polynomial hashes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            n = max(1 << 16, 2 * len(data))
            self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])])

    def strings(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        n = len(prefixes) - length
        found = (prefixes[length:] - prefixes[:n]) * self.down[:n]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))


def anchors(data: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """(hash, place, first, last): anchors and the first and last string that has each."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    pieces = hasher.strings(hasher.prefixes(data), PIECE)
    place_bits = np.uint64(24)
    least = (pieces >> place_bits << place_bits) | np.arange(len(pieces), dtype=np.uint64)
    width, wanted = 1, LENGTH - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return pieces[place[first]].view(np.int64), place[first], first, last


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for key, text in zip(batch["key"][start : start + 500], batch["text"][start : start + 500]):
                    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                    for at in range(0, len(data), PART):
                        found = anchors(data[at : at + PART + LENGTH - 1], hasher)
                        rows.append((np.full(len(found[0]), key), found[0], found[1] + at, found[2] + at, found[3] + at))
                columns = map(np.concatenate, zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
                yield pd.DataFrame(dict(zip(["key", "anchor", "place", "first", "last"], columns)))

    return docs.mapInPandas(read, "key long, anchor long, place long, first long, last long")


def repeated_starts(surroundings: list[bytes], before: np.ndarray, copies: np.ndarray, hasher: Hasher) -> list[np.ndarray]:
    """Which strings of each surrounding also start elsewhere, by their start in it.

    ``before`` is where the anchor lies in each.  Strings can only be equal if
    their anchors lie at the same place in them.
    """
    owner, start, ahead, value = [], [], [], []
    for i, data in enumerate(surroundings):
        hashes = hasher.strings(hasher.prefixes(np.frombuffer(data, np.uint8)), LENGTH)
        owner.append(np.full(len(hashes), i))
        start.append(np.arange(len(hashes)))
        ahead.append(before[i] - start[-1])
        value.append(hashes)
    owner, start, ahead, value = map(np.concatenate, (owner, start, ahead, value))
    order = np.lexsort((value, ahead))
    same = (np.diff(value[order]) == 0) & (np.diff(ahead[order]) == 0)
    hit = copies[owner] > 1
    for i in np.flatnonzero(same):
        a, b = order[i], order[i + 1]
        if not (hit[a] and hit[b]):
            x, y = surroundings[owner[a]], surroundings[owner[b]]
            if x[start[a] : start[a] + LENGTH] == y[start[b] : start[b] + LENGTH]:
                hit[a] = hit[b] = True
    return [start[(owner == i) & hit] for i in range(len(surroundings))]


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring numbers as (first, last)."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist()))


def _cut_surroundings(texts: DataFrame) -> DataFrame:
    """One row per shared anchor of each document, with the bytes of all its strings."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = []
                for key, text, spots in batch[["key", "text", "spots"]][start : start + 200].itertuples(index=False):
                    data = text.encode("utf-8", "surrogatepass")
                    rows += [(key, s["anchor"], s["first"], s["place"] - s["first"], data[s["first"] : s["last"] + LENGTH]) for s in spots]
                yield pd.DataFrame(rows, columns=["key", "anchor", "first", "before", "around"])

    return texts.mapInPandas(cut, "key long, anchor long, first long, before long, around binary")


def _shared_runs(different: DataFrame) -> DataFrame:
    """(anchor, before, digest, runs) for the different surroundings of each anchor."""
    sizes = different.groupBy("anchor").agg(F.count("*").alias("kinds"))
    sized = stored(different.join(sizes, "anchor"), "passages-kinds")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            rows = []
            for anchor, kinds in zip(batch["anchor"], batch["all"]):
                before = np.array([k["before"] for k in kinds])
                hits = repeated_starts([bytes(k["around"]) for k in kinds], before, np.array([k["copies"] for k in kinds]), hasher)
                rows += [(anchor, k["before"], k["digest"], [{"a": a, "b": b} for a, b in _runs(h)]) for k, h in zip(kinds, hits) if len(h)]
            yield pd.DataFrame(rows, columns=["anchor", "before", "digest", "runs"])

    kind = F.struct("before", "digest", "copies", "around")
    few = sized.filter(F.col("kinds") <= GROUP).groupBy("anchor").agg(F.collect_list(kind).alias("all"))
    few = few.mapInPandas(compare, "anchor long, before long, digest long, runs array<struct<a: long, b: long>>")
    # An anchor with very many surroundings: its strings are grouped by Spark instead.
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("around") - LENGTH)).alias("start")
    many = sized.filter(F.col("kinds") > GROUP).select("anchor", "before", "digest", "copies", "around", starts)
    many = many.withColumn("string", F.sha2(F.substring("around", F.col("start") + 1, F.lit(LENGTH)), 256)).drop("around")
    times = many.groupBy("anchor", "string").agg(F.sum("copies").alias("times")).filter("times > 1")
    run = F.struct(F.col("start").cast("long").alias("a"), F.col("start").cast("long").alias("b"))
    many = many.join(times, ["anchor", "string"]).groupBy("anchor", "before", "digest").agg(F.collect_list(run).alias("runs"))
    return few.union(many)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text); the key tells apart different texts under one doc_id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("key"), "doc_id", text.alias("text"))


def passage_cuts(docs: DataFrame) -> DataFrame:
    """Documents that lose bytes: key, doc_id, kept (the remaining bytes) and spans, what was removed."""
    keyed = keyed_texts(docs)
    found = _anchor_rows(keyed.select("key", "text"))
    shared = found.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).filter("times > 1")
    spots = shared.groupBy("key").agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("spots"))
    texts = stored(keyed.join(spots, "key"), "passages-texts")

    around = stored(_cut_surroundings(texts.select("key", "text", "spots")).withColumn("digest", F.xxhash64("around")), "passages-around")
    different = around.groupBy("anchor", "before", "digest", "around").agg(F.count("*").alias("copies"))
    runs = _shared_runs(different)
    hits = around.select("key", "anchor", "before", "digest", "first").join(runs, ["anchor", "before", "digest"])
    moved = F.transform("runs", lambda r: F.struct((r["a"] + F.col("first")).alias("a"), (r["b"] + F.col("first") + LENGTH).alias("b")))
    hits = hits.select("key", moved.alias("runs")).groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc_id, text, runs in batch[["key", "doc_id", "text", "runs"]].itertuples(index=False):
                data, spans, kept, at = text.encode("utf-8", "surrogatepass"), [], [], 0
                for a, b in sorted((r["a"], r["b"]) for r in runs):
                    if spans and a <= spans[-1]["end"]:
                        spans[-1]["end"] = max(b, spans[-1]["end"])
                    else:
                        spans.append({"start": a, "end": b})
                for s in spans:
                    kept.append(data[at : s["start"]])
                    at = s["end"]
                rows.append((key, doc_id, b"".join([*kept, data[at:]]), spans))
            yield pd.DataFrame(rows, columns=["key", "doc_id", "kept", "spans"])

    schema = "key long, doc_id long, kept binary, spans array<struct<start: long, end: long>>"
    return texts.select("key", "doc_id", "text").join(hits, "key").mapInPandas(cut, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many spans, and the digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cuts = passage_cuts(docs).select("key", removed.alias("removed"), F.size("spans").alias("spans"), F.sha2("kept", 256).alias("rest")).distinct()
    whole = keyed_texts(docs).select("key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return whole.join(cuts, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
    )
