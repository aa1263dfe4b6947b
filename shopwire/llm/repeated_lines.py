"""Remove lines that repeat an earlier line, word for word or nearly.

A line's tokens are its different runs of five words, lower-cased.  A line of one
to four words has one token, all its words, so that it matches only lines of the
same words.  Two lines match if the Jaccard similarity of their token sets is at
least 0.8, and a line is removed if any earlier line, in order of (doc_id, line
number), matches it.

The join is exact.  Lines with equal sets are settled by one aggregation.  For the
rest, two lines that match share one of the first fifth of their tokens in whatever
order the tokens are put (prefix filter).  Taken in order of their hashes, this finds
the few lines that share such a token with a different line at all; most tokens stand
in one line only.  The tokens of these lines are counted exactly and ordered by rarity,
so that passages shared by many lines come last.  Pairs of lines with a common token in
the first fifth of that order are dropped if sizes or positions rule out the needed
overlap (length and positional filters), and the others are verified on their whole
sets.  A line is first compared with the earliest line that shares a token, which
settles near copies in linear time; only lines that this leaves open meet the rest of
their groups.

Defined cases: lines without words are kept, as they have no token; a null text
stays null; a text whose lines all go becomes empty, and no document is dropped;
rows that repeat a doc_id are one document with one text; documents without a doc_id
stay as they are; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored
from shopwire.llm.line_tokens import chunks, line_tokens

TOKEN_WORDS = 5
SIMILARITY = 0.8
# Up to so many tokens (32 MB) are sent to all tasks instead of moving all lines' tokens to them.
BROADCAST_TOKENS = 4_000_000


def _prefix(n):
    """How many of ``n`` ordered tokens must hold one that a match shares."""
    ceil = np.ceil if isinstance(n, np.ndarray) else F.ceil
    return n - ceil(n * SIMILARITY - 1e-9) + 1


def _least_overlap(n: Column, m: Column) -> Column:
    return F.ceil((n + m) * F.lit(SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _lines(docs: DataFrame, whole: bool) -> DataFrame:
    """(doc_id, line_no, n, set_hash, tokens) of every line with words.

    ``tokens`` are the line's different tokens in order of their values, all of them or
    only the first fifth.  A column ``only`` names the lines to return; without it all are.
    """
    some = "only" in docs.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode("utf-8", "replace") for t in batch.column(1)]
            for start, end in chunks(texts):
                text, line, first, tokens = line_tokens(texts[start:end], TOKEN_WORDS)
                if not len(first):
                    continue
                n = np.diff(first, append=len(tokens))
                spread = (tokens.view(np.uint64) >> np.uint64(7)) * np.uint64(0xD6E8FEB86659FD93)
                hashes = np.add.reduceat(spread ^ (spread >> np.uint64(32)), first).view(np.int64)
                keep = np.ones(len(n), bool)
                if some:
                    wanted = batch.column(2).slice(start, end - start).to_pylist()
                    keep = np.concatenate([np.isin(line[text == i], w) for i, w in enumerate(wanted)])
                length = np.where(keep, n if whole else _prefix(n), 0).astype(np.int64)
                inside = np.arange(len(tokens)) - np.repeat(first, n) < np.repeat(length, n)
                offsets = np.concatenate([[0], np.cumsum(length[keep])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text[keep] + start)), pa.array(line[keep].astype(np.int32)), pa.array(n[keep].astype(np.int32)),
                        pa.array(hashes[keep]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[inside])),
                    ],
                    ["doc_id", "line_no", "n", "set_hash", "tokens"],
                )

    texts = docs.select("doc_id", F.lower("text").alias("text"), *["only"] * some)
    return texts.mapInArrow(read, "doc_id long, line_no int, n int, set_hash long, tokens array<long>")


def _sets(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, n, tokens): whole token sets of some lines (doc_id, line_no); a repeated document gives its lines again."""
    wanted = stored(lines.groupBy("doc_id").agg(F.collect_set("line_no").alias("only")), "lines-wanted")
    return _lines(docs.join(wanted, "doc_id"), whole=True).select(F.struct("doc_id", "line_no").alias("line"), "n", "tokens")


def _by_rarity(sets: DataFrame) -> DataFrame:
    """(line, n, pos, token): the first fifth of each line's tokens, the rarest first, without those of one line only.

    A match shares four fifths of a line's tokens, so lines with more tokens of their own are left out.
    """
    each = sets.select("id", "n", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("lines")).filter("lines > 1")
    mine = Window.partitionBy("id")
    shared = each.join(counts, "token").withColumn("shared", F.count("*").over(mine)).filter(F.col("shared") >= F.col("n") * SIMILARITY - 1e-9)
    # Tokens of this line alone come first, and share nothing.
    place = F.col("n") - F.col("shared") + F.row_number().over(mine.orderBy("lines", "token")) - 1
    ranked = shared.withColumn("pos", place).filter(F.col("pos") < _prefix(F.col("n")))
    return ranked.join(sets.select("id", "line"), "id").select("line", "n", "pos", "token")


def _possible(pairs: DataFrame) -> DataFrame:
    """Length and positional filters on pairs of (n, pos) and first.(n, pos)."""
    n, m = F.col("n"), F.col("first.n")
    most = F.least(n - F.col("pos"), m - F.col("first.pos"))
    return pairs.filter((m >= n * SIMILARITY - 1e-9) & (n >= m * SIMILARITY - 1e-9) & (most >= _least_overlap(n, m)))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (line, first) whose whole token sets match."""
    pairs = pairs.select("line", F.col("first.line").alias("first")).distinct()
    both = pairs.join(sets.select("line", "tokens"), "line").join(sets.select(F.col("line").alias("first"), F.col("tokens").alias("other")), "first")
    shared = F.size(F.array_intersect("tokens", "other"))
    return both.filter(shared >= _least_overlap(F.size("tokens"), F.size("other"))).select("line").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of the lines that an earlier line matches; line numbers start at 0."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    lines = stored(_lines(docs, whole=False), "lines-prefixes")
    line = F.struct("doc_id", "line_no")
    firsts = lines.groupBy("set_hash", "n").agg(F.min(line).alias("first"), F.count("*").alias("copies"))
    repeated = firsts.filter("copies > 1").drop("copies")
    copies = lines.select("doc_id", "line_no", "set_hash", "n").join(repeated, ["set_hash", "n"]).filter(line != F.col("first"))
    copies = stored(copies.select("doc_id", "line_no").distinct(), "lines-copies")

    # Lines of different sets that share a token with another one.
    different = lines.join(copies, ["doc_id", "line_no"], "left_anti").select("doc_id", "line_no", F.explode("tokens").alias("token"))
    shared = stored(different.groupBy("token").agg(F.count("*").alias("lines")).filter("lines > 1").select("token"), "lines-tokens")
    if shared.count() <= BROADCAST_TOKENS:
        shared = F.broadcast(shared)
    open_lines = different.join(shared, "token", "left_semi").select("doc_id", "line_no").distinct()
    sets = stored(_sets(docs, open_lines).withColumn("id", F.monotonically_increasing_id()), "lines-sets")

    index = stored(_by_rarity(sets), "lines-index")
    entry = F.struct("line", "n", "pos")
    heads = index.groupBy("token").agg(F.min(entry).alias("first"), F.count("*").alias("lines")).filter("lines > 1")
    later = stored(index.join(heads, "token").filter(F.col("line") != F.col("first.line")), "lines-shared")
    near = stored(_verified(_possible(later), sets), "lines-near")
    rest = later.filter("lines > 2").join(near, "line", "left_anti").drop("first")
    others = later.filter("lines > 2").select("token", entry.alias("first"))
    pairs = _possible(rest.join(others, "token").filter(F.col("first.line") < F.col("line")))
    near = near.union(_verified(pairs, sets))
    # What matches the first line of its kind takes the line's copies with it, and they are copies already.
    return copies.union(near.select("line.*")).distinct()


def without_repeated_lines(docs: DataFrame, removed: str = "removed") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the column ``removed``, their numbers from 0."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias(removed))
    none = F.array().cast("array<int>")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(removed, i))
    return (
        docs.drop(removed)
        .join(gone, "doc_id", "left")
        .withColumn("text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn(removed, F.coalesce(removed, none))
    )
