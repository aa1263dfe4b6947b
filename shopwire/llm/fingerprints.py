"""Fingerprints of documents that tell which paragraphs two texts do not share.

A text is cut into paragraphs, after line breaks and ends of sentences.  Where these
are far apart, it is also cut after words that their hash picks, so that an edit
moves only the cuts near it.  Each different paragraph is known by a 64-bit digest.  An invertible Bloom lookup
sketch adds every digest to one cell in each of three tables; a cell holds the
number of its digests, their exclusive or, and that of their check hashes.  Cells
of two texts subtract: what both share cancels out.  A cell left with one digest
gives it away, which frees that digest's other cells in turn, until all digests
that differ are known.  If some stay hidden, the two texts get larger sketches.

A fingerprint to store is such a sketch, with two cells a table unless more are asked
for.  Two stored ones of the same size are enough to learn the digests that differ, about
as many as they have cells; ``hidden`` tells when there are more.  Likeness is the share
of both texts' paragraphs that they have in common.

Every text is shuffled once, to meet the next document.  Cells of a document stay
in its partition for all steps of the recovery.

Defined cases: a null text counts as empty, and an empty text is one paragraph;
repeated rows are documents of their own and follow each other; null ids come
last; the only document of a table is followed by itself; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored

ENDS = r"[.!?\n。！？｡؟۔।॥։።፧။។]"
PARAGRAPH_END = rf"(?<={ENDS})(?!{ENDS}|\z)"
# In scripts without spaces, every character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
WORD_END = rf"(?<=\s)(?=\S)|(?<={UNSPACED})(?!\z)"
# A paragraph ends at the first picked word after SHORT characters, one word in PICKED, or else at LONG characters.
SHORT, LONG, PICKED = 300, 900, 8
# Stands after picked words while a paragraph is cut; Unicode keeps it out of texts.
MARK = "\uffff"
TABLES = 3
SMALLEST = 2
# Steps of recovery, each over one table, before a larger sketch is tried.
STEPS = 9


def _parts(paragraph: Column) -> Column:
    """A long paragraph cut after picked words; each cut depends only on the text before it."""
    mark = lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(PICKED)) == 0, F.concat(w, F.lit(MARK))).otherwise(w)
    marked = F.array_join(F.transform(F.split(paragraph, WORD_END), mark), "")
    parts = F.regexp_extract_all(marked, F.lit(f"(?s).{{{SHORT},{LONG}}}?{MARK}|.{{1,{LONG}}}"), F.lit(0))
    return F.filter(F.transform(parts, lambda p: F.replace(p, F.lit(MARK), F.lit(""))), lambda p: p != "")


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text in order; together they are the text."""
    cut = lambda p: F.when(F.char_length(p) > SHORT, _parts(p)).otherwise(F.array(p))
    return F.flatten(F.transform(F.split(text, PARAGRAPH_END), cut))


def paragraph_digests(text: Column) -> Column:
    """Digests of the different paragraphs of a text."""
    return F.array_distinct(F.transform(paragraphs(text), lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: int, cells: Column) -> Column:
    """The digest's cell in one of the tables; other sizes give unrelated cells."""
    return F.pmod(F.xxhash64(digest, F.lit(table), cells), cells)


def _hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def fingerprint(digests: Column, cells: int = SMALLEST) -> Column:
    """A sketch as bytes: each cell's count (4 bytes), digests (8) and check hashes (8), table by table."""
    zero = F.lit(0).cast("long")
    none = F.struct(zero.alias("n"), zero.alias("digest"), zero.alias("check"))

    def held(table: int, cell: int) -> Column:
        def add(kept: Column, d: Column) -> Column:
            more = F.struct(
                (kept["n"] + 1).alias("n"), kept["digest"].bitwiseXOR(d).alias("digest"), kept["check"].bitwiseXOR(F.xxhash64(d)).alias("check")
            )
            return F.when(_cell(d, table, F.lit(cells).cast("long")) == cell, more).otherwise(kept)

        return F.aggregate(digests, none, add, lambda c: F.concat(F.right(_hex(c["n"]), F.lit(8)), _hex(c["digest"]), _hex(c["check"])))

    return F.unhex(F.concat(*(held(t, c) for t in range(TABLES) for c in range(cells))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by descending doc_id; after the last comes the first.

    Documents are dealt to ranges of ids that hold about equally many.  The first document
    of a range is also copied to the range before it, where it follows the last one.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 100 * ranges)).first()[0] or []
    bounds = F.split(F.lit(",".join(map(str, sorted(set(bounds))))), ",").try_cast("array<long>")
    # Binary search for the number of bounds up to the id.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(ranges.bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(below).cast("long")
    down = Window.orderBy(F.desc("_part"))  # as many rows as there are ranges
    firsts = docs.groupBy(part.alias("_part")).agg(F.max("doc_id").alias("_first"))
    firsts = firsts.select("_first", F.coalesce(F.lag("_part").over(down), F.min("_part").over(Window.partitionBy())).alias("_before"))
    places = F.array(F.struct(part.alias("_part"), F.lit(False).alias("_copy")), F.struct(F.col("_before").alias("_part"), F.lit(True).alias("_copy")))
    dealt = docs.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("_first")), "left").select(
        *docs.columns, F.inline(F.filter(places, lambda p: p["_part"].isNotNull()))
    )
    order = Window.partitionBy("_part").orderBy("_copy", F.desc_nulls_last("doc_id"), *(F.xxhash64(c) for c in columns))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).filter(~F.col("_copy")).drop("_part", "_copy")


def _entry(table: int, digest: Column, n: Column) -> Column:
    """What a digest adds to its cell in one of the tables."""
    place = _cell(digest, table, F.col("cells"))
    return F.struct(F.lit(table).alias("table"), place.alias("cell"), n.alias("n"), digest.alias("digest"), F.xxhash64(digest).alias("check"))


def _summed(entries: DataFrame) -> DataFrame:
    sums = F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")
    return entries.groupBy("pair", "cells", "table", "cell").agg(*sums).filter("n != 0 or digest != 0")


def _peeled(entries: DataFrame, named: bool) -> DataFrame:
    """(pair, differing, hidden) of the sum of rows (pair, cells, table, cell, n, digest, check).

    ``named`` adds the recovered digests, ``only_ours`` and ``only_theirs``.
    """
    zero = F.lit(0).cast("long")
    # Recovered digests form a table of their own: one cell for each, or one that counts them all.
    kept = (F.col("digest"), F.col("n"), F.col("digest")) if named else (zero, F.lit(1).cast("long"), zero)
    found = F.struct(F.lit(TABLES).alias("table"), *(c.alias(name) for c, name in zip(kept, ("cell", "n", "digest"))), zero.alias("check"))

    def recovered(sketch: DataFrame, table: int) -> DataFrame:
        """Take digests that are alone in a cell of ``table`` out of the other tables, and keep them."""
        alone = (F.col("table") == table) & (F.abs("n") == 1) & (F.xxhash64("digest") == F.col("check"))
        others = [_entry(t, F.col("digest"), -F.col("n")) for t in range(TABLES) if t != table]
        same = F.struct("table", "cell", "n", "digest", "check")
        return _summed(sketch.select("pair", "cells", F.inline(F.when(alone, F.array(found, *others)).otherwise(F.array(same)))))

    sketch = reduce(recovered, [step % TABLES for step in range(STEPS)], _summed(entries))
    counted = F.col("table") == TABLES
    digests = [
        F.collect_list(F.when(counted & (F.col("n") == sign), F.col("digest"))).alias(name) for sign, name in ((1, "only_ours"), (-1, "only_theirs"))
    ]
    differing = F.sum(F.when(counted, F.abs("n")).otherwise(0)).alias("differing")
    return sketch.groupBy("pair").agg(differing, F.count_if(~counted).alias("hidden"), *digests * named)


def differences(pairs: DataFrame, growth: int = 1, named: bool = False) -> DataFrame:
    """(pair, differing, hidden) of rows (pair, ours, theirs): digests recovered, and cells that still hide some.

    ``pairs`` should be partitioned by ``pair``; no step then shuffles.
    """
    both = F.size("ours") + F.size("theirs")
    cells = (F.pow(F.lit(2), F.ceil(F.log2(both * 0.6))).cast("long") * growth).alias("cells")
    signed = lambda side, sign: F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(sign).cast("long").alias("n")))
    digests = pairs.select("pair", cells, F.inline(F.concat(signed("ours", 1), signed("theirs", -1))))
    entries = F.array(*(_entry(t, F.col("digest"), F.col("n")) for t in range(TABLES)))
    return _peeled(digests.select("pair", "cells", F.inline(entries)), named)


def fingerprint_differences(pairs: DataFrame, cells: int = SMALLEST) -> DataFrame:
    """Subtract stored fingerprints (pair, ours, theirs): (pair, differing, hidden, only_ours, only_theirs).

    The digests are complete where ``hidden`` is 0; pairs with equal fingerprints give no row.
    """

    def read(side: str, sign: int) -> Column:
        def number(cell: Column, start: int, size: int) -> Column:
            return F.conv(F.hex(F.substring(F.col(side), cell * 20 + start, F.lit(size))), 16, -10).cast("long")

        return F.transform(
            F.sequence(F.lit(0), F.lit(TABLES * cells - 1)),
            lambda i: F.struct(
                F.floor(i / cells).cast("int").alias("table"), (i % cells).cast("long").alias("cell"),
                (number(i, 1, 4) * sign).alias("n"), number(i, 5, 8).alias("digest"), number(i, 13, 8).alias("check"),
            ),
        )

    return _peeled(pairs.select("pair", F.lit(cells).cast("long").alias("cells"), F.inline(F.concat(read("ours", 1), read("theirs", -1)))), named=True)


def all_differences(pairs: DataFrame, named: bool = False) -> DataFrame:
    """(pair, differing) of all pairs that differ; those whose digests stay hidden get larger sketches.

    ``named`` adds the digests, ``only_ours`` and ``only_theirs``.
    """
    growth, done = 1, []
    while True:
        tried = stored(differences(pairs.repartition("pair"), growth, named), "fingerprint-differences")
        done.append(tried.filter("hidden = 0").drop("hidden"))
        failed = tried.filter("hidden > 0").select("pair")
        if failed.isEmpty():
            return reduce(DataFrame.union, done)
        pairs, growth = pairs.join(failed, "pair", "left_semi"), growth * 2


def edited_documents(docs: DataFrame) -> DataFrame:
    """Each document's text and an edited one, whose last third is the start of the next document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digests", paragraph_digests(F.col("text")))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next_text", third))
    return with_next(texts, ["text", "digests"]).select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "digests", "next_digests")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited text, and likeness to that text and to the next document."""
    rows = edited_documents(docs).withColumn("edited_digests", paragraph_digests(F.col("edited")))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_chars",
        F.unhex(F.sha2("edited", 256)).alias("edited_sha256"),
        fingerprint(F.col("digests")).alias("fingerprint"),
        fingerprint(F.col("edited_digests")).alias("edited_fingerprint"),
        "digests",
        "edited_digests",
        "next_digests",
        F.size("digests").alias("size"),
        F.size("edited_digests").alias("edited_size"),
        F.size("next_digests").alias("next_size"),
    )
    rows = stored(rows, "fingerprints")
    versions = F.array(*(F.struct(F.lit(i).alias("other"), F.col(c).alias("theirs")) for i, c in enumerate(("edited_digests", "next_digests"))))
    pairs = rows.select("row", F.col("digests").alias("ours"), F.inline(versions))
    pairs = pairs.select((F.col("row") * 2 + F.col("other")).alias("pair"), "ours", "theirs")
    found = all_differences(pairs).groupBy(F.floor(F.col("pair") / 2).alias("row")).agg(
        *(F.sum(F.when(F.col("pair") % 2 == i, F.col("differing"))).alias(name) for i, name in enumerate(("_edited", "_next")))
    )
    near = lambda differing, size: 1 - F.coalesce(differing, F.lit(0)) / (F.col("size") + F.col(size))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_chars",
        *(F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
        near("_edited", "edited_size").alias("near_edited"),
        near("_next", "next_size").alias("near_next"),
    )
