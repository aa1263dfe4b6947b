"""Quality rules: hard limits on document statistics, then boosted trees.

The trees are fitted on labelled documents and flattened into numpy arrays, one
row per tree, so a batch is scored by a few array lookups per level.  The score
may only fall as symbols, repetition or capitals rise (monotonic constraints).

Defined cases: a null text counts as empty; a document without words fails the
hard limits; without labels of both kinds the trees keep everything; null labels
are ignored; repeated rows get equal results; columns other than doc_id and text
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_lines", "n_capitals", "n_marks", "n_different"]
# Direction in which the score may move as each feature of ``tree_features`` rises.
DIRECTIONS = np.array([0, 0, -1, -1, -1, -1, -1, 0])
SPACES = " \t\n\x0b\x0c\r"


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The numbers named by COUNTS and MORE_COUNTS."""
    if not isinstance(text, str) or not text:
        return (0,) * (len(COUNTS) + len(MORE_COUNTS))
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    repeated = 0
    if n > 3:
        pairs = np.unique(word[:-2] * len(ids) + word[1:-1], return_inverse=True)[1]
        _, window, times = np.unique(pairs * len(ids) + word[2:], return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[window] > 1)
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[found + shift] = True
        repeated = int(covered.sum())
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count("!"),
        len(ids),
    )


def document_statistics(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row of statistics per document; ``extra`` columns are kept."""
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*extra).schema]
    names = [*COUNTS, *MORE_COUNTS]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = np.array([text_statistics(t) for t in batch["text"]], np.int64).reshape(-1, len(names))
            yield pd.concat([batch.drop(columns="text"), pd.DataFrame(numbers, columns=names, index=batch.index)], axis=1)

    schema = ", ".join(["doc_id long", *kinds, *(f"{n} long" for n in names)])
    return docs.select("doc_id", *extra, "text").mapInPandas(read, schema)


def tree_features(rows: pd.DataFrame) -> np.ndarray:
    words = np.maximum(rows["n_words"], 1)
    return np.stack(
        [
            np.log2(words),
            rows["word_chars"] / words,
            rows["n_symbols"] / words,
            rows["n_dup_lines"] / np.maximum(rows["n_lines"], 1),
            rows["n_repeat_words"] / words,
            rows["n_capitals"] / words,
            rows["n_marks"] / words,
            rows["n_different"] / words,
        ],
        axis=1,
    ).astype(np.float64)


@dataclass
class Trees:
    """Full binary trees: inner nodes in level order, then the leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of being kept, for rows of features."""
        total, inner = np.full(len(x), self.start), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(x: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Gradient boosting on binned features, with second-order leaf values."""
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not 0 < good.sum() < len(good):
        return Trees(feature[:0], threshold[:0], value[:0], 4.0)
    share = good.mean()
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    logit = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, bend = good - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(x), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = limits[i]
            here = np.flatnonzero(node == i)
            best, middle, side = 1e-9, None, 0
            fit = lambda g, h: np.clip(g / (h + 1.0), low, high)
            gain = lambda g, h, v: 2 * g * v - (h + 1.0) * v * v
            for j, cuts in enumerate(edges):
                if not len(cuts) or not len(here):
                    continue
                g = np.bincount(binned[here, j], slope[here], len(cuts) + 1).cumsum()
                h = np.bincount(binned[here, j], bend[here], len(cuts) + 1).cumsum()
                left, right = fit(g[:-1], h[:-1]), fit(g[-1] - g[:-1], h[-1] - h[:-1])
                won = gain(g[:-1], h[:-1], left) + gain(g[-1] - g[:-1], h[-1] - h[:-1], right) - gain(g[-1], h[-1], fit(g[-1], h[-1]))
                won[(right - left) * DIRECTIONS[j] < 0] = -1
                k = int(won.argmax())
                if won[k] > best:
                    best, middle, side = won[k], (left[k] + right[k]) / 2, DIRECTIONS[j]
                    feature[t, i], threshold[t, i] = j, cuts[k]
            node[here] = 2 * i + 1 + (x[here, feature[t, i]] > threshold[t, i])
            limits[2 * i + 1] = (low if side >= 0 else middle, high if side <= 0 else middle)
            limits[2 * i + 2] = (low if side <= 0 else middle, high if side >= 0 else middle)
        for leaf in range(inner + 1):
            here = node == inner + leaf
            value[t, leaf] = rate * np.clip(slope[here].sum() / (bend[here].sum() + 1.0), *limits[inner + leaf])
        logit += value[t][node - inner]
    return Trees(feature, threshold, value, start)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Fit on at most ``sample`` documents with a quality label, chosen by a hash of their id."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "rules-sample")
    rows = document_statistics(docs.select("doc_id", "text").join(chosen, "doc_id"), ("quality",)).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_trees(tree_features(rows), rows["quality"].to_numpy(np.float64))


def apply_rules(docs: DataFrame, trees: Trees, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Statistics, base_failed, score and kept of every document.

    The hard limits fail documents with fewer than ``least_words`` words or with
    over ``most_repeated`` percent of words in repeated three-word windows.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            failed = (rows["n_words"] < least_words) | (100 * rows["n_repeat_words"] > most_repeated * rows["n_words"])
            score = trees.score(tree_features(rows))
            yield rows[["doc_id", *COUNTS]].assign(base_failed=failed, score=score, kept=~failed & (score >= 0))

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in COUNTS), "base_failed boolean, score double, kept boolean"])
    return document_statistics(docs).mapInPandas(judge, schema)
