"""Find personal data: identifiers of known forms, and others that stand where such identifiers do.

Emails, IP addresses, payment cards and phone numbers are found by their forms.  They
are also the seeds of a bootstrap that finds identifiers of other forms, such as a
phone number written without its country code.  Every seed, and every other token with
a digit, stands in lexical patterns: the two words before it, and the word before with
the word after it.  Patterns and instances form a graph that Spark scores in rounds.  A
pattern's confidence in a kind is the share of its different instances that are of that
kind.  An instance gets the confidence of its best trusted pattern, and so helps to
find further patterns.  Tokens in trusted patterns are reported like the seeds.

A pattern is trusted from ``CONFIDENCE`` on, if at least ``SUPPORT`` different
instances vouch for it, so copies of a text prove nothing.  Texts are read once.  The
graph holds two hashes for each token with a digit, and is dealt by them.

Defined cases: a null text is empty; spans count code points, their end is exclusive;
spans found by form always stay, and others do not overlap them; rows that repeat a
doc_id are searched on their own; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored

KINDS = ["email", "ip", "card", "phone"]
CONFIDENCE = 0.6
SUPPORT = 3
ROUNDS = 3

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole, which keeps long ones from being searched again and again.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A token that holds a digit.
NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
AROUND = ".,;:!?\"'()[]{}<>|*"
# Context is looked for this many characters before and after a token.
REACH = 80

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Emails from left to right: each @ with what may stand before and after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def known_forms(text: str) -> list[Span]:
    """(kind, start, end) of identifiers that their form gives away, by kind and place."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]


def _key(*words: str) -> int:
    return int.from_bytes(blake2b("\n".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _patterns(text: str, start: int, end: int) -> list[int]:
    """Hashes of the contexts of a token; a text's edge is a word of its own."""
    before = ["", "", *text[max(0, start - REACH) : start].lower().split()]
    after = [*text[end : end + REACH].lower().split(), ""]
    return [_key("before", *before[-2:]), _key("around", before[-1], after[0])]


def _candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of the known spans, and of other tokens with a digit, whose kind is -1."""
    yield from known
    taken = sorted((start, end) for _, start, end in known)
    at = 0
    for m in NUMBERED.finditer(text):
        start, end = m.span()
        # What precedes the last = or : of a token, as in id=17, belongs to its context.
        core = re.split("[=:]", m.group().rstrip(AROUND))[-1]
        start += m.group().rindex(core)
        end = start + len(core)
        start += len(core) - len(core.lstrip(AROUND))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and _digits(text[start:end]) and not (at < len(taken) and taken[at][0] < end):
            yield -1, start, end


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, row, tokens): identifiers of known forms and other numbered tokens with the hashes of their contexts."""
    token = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.int64()), ("patterns", pa.list_(pa.int64()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                found.append([
                    {"kind": kind, "start": start, "end": end, "instance": _key(text[start:end].lower()), "patterns": _patterns(text, start, end)}
                    for kind, start, end in _candidates(text, known_forms(text))
                ])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(token))], ["doc_id", "tokens"])

    schema = "doc_id long, tokens array<struct<kind int, start int, end int, instance long, patterns array<long>>>"
    return docs.select("doc_id", "text").mapInArrow(search, schema).withColumn("row", F.monotonically_increasing_id())


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE, support: int = SUPPORT) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that point to personal data."""
    token = found.select(F.explode("tokens").alias("t")).select("t.*")
    seeds = token.filter("kind >= 0").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    graph = token.select("instance", F.explode("patterns").alias("pattern")).distinct()
    graph, seeds = stored(graph, "identifiers-graph"), stored(seeds, "identifiers-seeds")
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("instances")).filter(F.col("instances") >= support)
    scores = seeds
    for _ in range(rounds):
        vouched = graph.join(scores, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("n"))
        patterns = vouched.filter(F.col("n") >= support).join(sizes, "pattern")
        patterns = patterns.select("pattern", "kind", (F.col("sum") / F.col("instances")).alias("confidence"))
        patterns = stored(patterns.filter(F.col("confidence") >= confidence), "identifiers-patterns")
        inferred = graph.join(patterns, "pattern").groupBy("instance", "kind").agg(F.max("confidence").alias("score"))
        scores = seeds.union(inferred).groupBy("instance", "kind").agg(F.max("score").alias("score"))
    return patterns


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, spans): spans (kind, start, end) found by form, and all, in order of kind and start."""
    found = stored(find_identifiers(docs), "identifiers-found")
    patterns = trusted_patterns(found)
    other = found.select("row", F.explode(F.filter("tokens", lambda t: t["kind"] < 0)).alias("t"))
    other = other.select("row", "t.start", "t.end", F.explode("t.patterns").alias("pattern")).join(patterns, "pattern")
    # A token gets the kind its best pattern speaks for.
    best = other.groupBy("row", "start", "end").agg(F.max(F.struct("confidence", (-F.col("kind")).alias("k"))).alias("b"))
    more = best.groupBy("row").agg(F.collect_list(F.struct((-F.col("b.k")).alias("kind"), "start", "end")).alias("more"))
    bare = lambda t: F.struct(t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"))
    known = found.select("doc_id", "row", F.transform(F.filter("tokens", lambda t: t["kind"] >= 0), bare).alias("known"))
    every = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.sort_array(F.concat("known", "more")))
    return known.join(more, "row", "left").select("doc_id", "known", every.alias("spans"))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: identifiers of each known form, a digest of their places, and all spans as kind:start:end."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_joined("known"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
