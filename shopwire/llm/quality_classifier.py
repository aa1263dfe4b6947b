"""Quality classifier: document evidence combined with what is known of its site.

A document classifier, trained on labelled documents, gives each text its
evidence of being unfit (low quality or toxic).  The site a document comes from
gives the expectation before reading it.  Sites and their sections have few
labels or none, so their rates are shrunk: a section towards its site, a site
towards the whole corpus, by strengths estimated from how much the rates of
sites really differ (empirical Bayes).  Both are added as log-odds.

The classifier is a sparse logistic model.  Its features are word beginnings,
each counted once per document, and ranges of a few text statistics.

Defined cases: a null text counts as empty, and no words give no evidence; null
sites and sections are sites and sections of their own; without labels of both
kinds the classifier has no evidence; labels that are null on either side count
only if the other one rejects; repeated labels of a document count once, with
the worst value.  Columns named like the added ones are replaced.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored

FEATURES = 1 << 20
BEGINNINGS = (3, 4, 5, 6, 8)
# Levels of text statistics; their features come first and are never shrunk to zero.
LEVELS = (0.02, 0.06, 0.15, 0.3, 0.5, 0.7, 0.85)
STATISTICS = 64
TELLING = 3.0
# Words whose features are remembered per worker.
REMEMBERED = 1_000_000


@dataclass
class DocumentModel:
    weights: np.ndarray
    bias: float
    log_odds: float  # of unfit documents in the training sample


def word_features(word: str) -> tuple[int, ...]:
    """Hashed beginnings of a word in lower case, punctuation around it left out."""
    word = word.strip(string.punctuation).lower()
    found = {zlib.crc32(word[:n].encode("utf-8", "surrogatepass")) for n in BEGINNINGS if word[: n - 1]}
    return tuple(STATISTICS + i % (FEATURES - STATISTICS) for i in found)


def statistic_features(text: str, words: list[str], different: int) -> list[int]:
    """The levels that text statistics reach: sameness, repetition, capitals and kinds of symbols."""
    n = len(words)
    shares = (
        1 - different / n if n < 200 else 0,
        1 - different / n if n >= 200 else 0,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(text.count, "#*$%&")) / n,
        sum(map(text.count, "|<>")) / n,
        text.count("!") / n,
    )
    return [i * len(LEVELS) + k for i, share in enumerate(shares) for k, level in enumerate(LEVELS) if share >= level]


class _Remembered(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) > REMEMBERED:
            self.clear()
        self[key] = value = self.make(key)
        return value


def _features(texts: pd.Series, of_word: _Remembered) -> Iterator[tuple[list, list[int]]]:
    """Per text what ``of_word`` gives for each different word, and its statistics' features."""
    for text in texts.where(texts.notna(), ""):
        words = text.split()
        different = set(words)
        yield [of_word[w] for w in different], statistic_features(text, words, len(different)) if words else []


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, unfit) of the labelled documents."""
    bad = (F.min("quality") == 0) | (F.max("toxic") == 1)
    return labels.groupBy("doc_id").agg(bad.alias("unfit")).filter("unfit is not null")


def fit_documents(docs: DataFrame, marks: DataFrame, sample: int = 8000, passes: int = 20) -> DocumentModel:
    """Fit the document model on at most ``sample`` labelled documents, chosen by a hash of their id."""
    chosen = stored(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality-sample")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = _Remembered(word_features)
        for batch in batches:
            rows = [np.array([*{i for f in words for i in f}, *stats], np.int32).tobytes() for words, stats in _features(batch["text"], of_word)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "unfit": batch["unfit"], "features": rows})

    known = docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(read, "doc_id long, unfit boolean, features binary")
    rows = known.toPandas().sort_values("doc_id", kind="stable")
    features = [np.frombuffer(f, np.int32) for f in rows.pop("features")]
    return train(features, rows["unfit"].to_numpy(np.float64), passes)


def train(features: list[np.ndarray], unfit: np.ndarray, passes: int = 20, rate: float = 0.5, sparsity: float = 3e-4) -> DocumentModel:
    """Sparse logistic regression by adaptive gradient steps that shrink small weights to zero.

    Word beginnings whose documents are unfit about as often as all are, within
    ``TELLING`` standard deviations, are left out before.
    """
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-4)
    if not 0 < unfit.sum() < len(unfit):
        return DocumentModel(weights.astype(np.float32), 0.0, 0.0)
    share = unfit.mean()
    every, owner = np.concatenate(features), np.repeat(unfit, [len(f) for f in features])
    times = np.bincount(every, minlength=FEATURES)
    chance = np.sqrt(np.maximum(times, 1) * share * (1 - share))
    telling = np.abs(np.bincount(every, owner, FEATURES) - times * share) > TELLING * chance
    telling[:STATISTICS] = True
    features = [f[telling[f]] for f in features]
    log_odds = bias = float(np.log(share / (1 - share)))
    random = np.random.default_rng(7)
    for _ in range(passes):
        order = random.permutation(len(unfit))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            lengths = np.array([len(features[i]) for i in batch])
            columns = np.concatenate([features[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), lengths)
            logit = bias + np.bincount(owner, weights[columns], len(batch))
            wrong = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - unfit[batch]
            used, place = np.unique(columns, return_inverse=True)
            slope = np.bincount(place, wrong[owner]) / len(batch)
            seen[used] += slope**2
            step = rate / np.sqrt(seen[used])
            moved = weights[used] - step * slope
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity * (used >= STATISTICS), 0)
            bias -= 0.05 * wrong.mean()
    return DocumentModel(weights.astype(np.float32), float(bias), log_odds)


def with_evidence(docs: DataFrame, model: DocumentModel) -> DataFrame:
    """Add ``evidence``: the log-odds that the text alone speaks for an unfit document."""
    docs = docs.drop("evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        weights = found.weights
        of_word = _Remembered(lambda w: tuple(i for i in word_features(w) if weights[i]))
        for batch in batches:
            scores = [float(weights[[*set().union(*words), *stats]].sum()) + found.bias - found.log_odds if words else 0.0 for words, stats in _features(batch["text"], of_word)]
            yield batch.assign(evidence=np.array(scores, np.float64))

    return docs.mapInPandas(score, f"{fields}, evidence double")


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def site_rates(docs: DataFrame, marks: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """(site, section, rate): the shrunk share of unfit documents of every section."""
    places = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"))
    sections = places.join(marks, "doc_id", "left").groupBy("site", "section").agg(
        F.count("unfit").alias("n"), F.coalesce(F.sum(F.col("unfit").cast("int")), F.lit(0)).alias("bad")
    )
    sections = stored(sections, "quality-sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_bad").alias("bad"), F.count("*").alias("sites")).first()
    # One document in twenty is expected to be unfit before any label is seen.
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 10)
    # Moments: what sites' rates vary beyond chance, and the strength that implies.
    spread = sites.filter("site_n > 0").agg(
        F.sum(F.col("site_n") * (F.col("site_bad") / F.col("site_n") - F.lit(overall)) ** 2).alias("seen"), F.count("*").alias("sites")
    ).first()
    noise = overall * (1 - overall)
    extra = max(0.0, (spread["seen"] or 0.0) - noise * spread["sites"]) / max(1, total["n"] or 0)
    strength = min(1e4, max(2.0, noise / extra - 1)) if extra else 1e4
    rate = lambda bad, n, prior: (F.col(bad) + F.lit(strength) * prior) / (F.col(n) + F.lit(strength))
    return (
        sections.join(sites.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
        .withColumn("_site_rate", rate("site_bad", "site_n", F.lit(overall)))
        .select("site", "section", rate("bad", "n", F.col("_site_rate")).alias("rate"))
    )


def classify(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", sample: int = 8000) -> DataFrame:
    """Add ``unfit``, the probability that a document is unfit, and ``kept`` (it is below one half)."""
    marks = stored(labelled(docs, labels), "quality-labels")
    model = fit_documents(docs, marks, sample)
    rates = stored(site_rates(docs, marks, site, section), "quality-rates").withColumnsRenamed({"site": "_site", "section": "_section", "rate": "_rate"})
    same = F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section"))
    log_odds = F.col("evidence") + _log_odds(F.col("_rate"))
    return (
        with_evidence(docs.drop("unfit", "kept"), model)
        .join(rates, same)
        .withColumn("unfit", 1 / (1 + F.exp(-log_odds)))
        .withColumn("kept", F.col("unfit") < 0.5)
        .drop("_site", "_section", "_rate")
    )
