"""Mine hard negatives: rows of another label that score just below an anchor's positives.

A score is the inner product of two vectors of whole numbers.  An anchor's positives
are its best rows of the same label.  The negatives of a positive are the best rows of
other labels whose score lies between two shares of the positive's score.

Anchors meet all rows in blocks of bounded size, each pair of blocks in one task.
Every vector's angles to a few reference directions are stored.  By the triangle
inequality for angles, they confine the angle between two vectors, and with their
norms the score, to an interval.  Only rows whose interval overlaps a window that an
anchor still looks for get an exact score.  Intervals are widened by more than
rounding can cost, so that no row is lost.

Defined cases: rows whose label or vector is null, or whose vector has a null or
non-finite component, take no part; the higher score comes first, then the smaller
id; repeated rows are rows of their own, and a row is never its own positive; too few
rows give fewer results; no anchors give none; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwire.llm.common import stored
from shopwire.llm.vectors import matrix, whole_vectors

POSITIVES = 5
NEGATIVES = 3
# Shares of the positive's score, in percent, between which a negative must score.
WINDOW = (50, 95)
REFERENCES = 8
# Reference directions are picked from this many rows.
SAMPLE = 4096
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8_192
# Anchors of a block that are compared with its rows at a time.
TOGETHER = 64
ANGLE_ERROR = 1e-5


def reference_directions(vectors: DataFrame, references: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other, from a sample of the rows with the smallest hashes."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    if not sample:
        return np.zeros((0, 0))
    rows = np.array([r["embedding"] for r in sample], float)
    norms = np.linalg.norm(rows, axis=1)
    rows = rows[norms > 0] / norms[norms > 0, None]
    picked, closest = rows[:1], np.full(len(rows), -2.0)
    while 0 < len(picked) < min(references, len(rows)):
        closest = np.maximum(closest, rows @ picked[-1])
        picked = np.vstack([picked, rows[closest.argmin()]])
    return picked


def with_angles(vectors: DataFrame, references: np.ndarray) -> DataFrame:
    """(vec_id, label, vector, norm, angles); ``vector`` holds doubles as bytes."""
    label = vectors.schema["label"].dataType.simpleString()

    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch.column(2)).astype(float)
            norms = np.linalg.norm(rows, axis=1)
            angles = np.arccos(np.clip(rows @ references.T / np.maximum(norms, 1)[:, None], -1, 1))
            packed = (pa.array([x.tobytes() for x in part], pa.binary()) for part in (rows, angles.astype(np.float32)))
            vector, angle = packed
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), vector, pa.array(norms), angle], ["vec_id", "label", "vector", "norm", "angles"])

    plain = vectors.select("vec_id", "label", "embedding")
    return plain.mapInArrow(measure, f"vec_id long, label {label}, vector binary, norm double, angles binary")


class _Block:
    """Vectors of one block in order of their ids, with norms and angles."""

    def __init__(self, rows: pd.DataFrame, order: list[str]):
        self.rows = rows = rows.sort_values(order, ignore_index=True)
        self.vectors = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
        self.angles = np.frombuffer(b"".join(rows["angles"]), np.float32).reshape(len(rows), -1)
        self.norms = rows["norm"].to_numpy()
        self.labels = rows["label"].to_numpy()


def score_bounds(anchors: _Block, some: slice, rows: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible scores of some anchors with all rows, from angles and norms alone."""
    apart = np.zeros((len(anchors.norms[some]), len(rows.norms)), np.float32)
    together = np.full_like(apart, np.pi)
    for a, b in zip(anchors.angles[some].T, rows.angles.T):
        np.maximum(apart, np.abs(a[:, None] - b), out=apart)
        both = a[:, None] + b
        np.minimum(together, np.minimum(both, 2 * np.pi - both), out=together)
    norms = anchors.norms[some, None] * rows.norms
    slack = 1 + ANGLE_ERROR * norms
    least = norms * np.cos(np.minimum(together + ANGLE_ERROR, np.pi)) - slack
    return least, norms * np.cos(np.maximum(apart - ANGLE_ERROR, 0)) + slack


def _exact_scores(anchors: _Block, some: slice, rows: _Block, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, its wanted rows, their scores): products of whole numbers below 2**53, so exact."""
    if anchors.norms[some].max() * rows.norms.max(initial=0) >= 2**53:
        raise ValueError("scores must lie below 2**53")
    used = np.flatnonzero(wanted.any(0))
    scores = anchors.vectors[some] @ rows.vectors[used].T
    for i in range(len(scores)):
        mine = np.flatnonzero(wanted[i, used])
        yield some.start + i, used[mine], scores[i, mine].astype(np.int64)


def _chunks(anchors: _Block) -> Iterator[slice]:
    for start in range(0, len(anchors.rows), TOGETHER):
        yield slice(start, min(start + TOGETHER, len(anchors.rows)))


def _meet(vectors: DataFrame, anchors: DataFrame, found, schema: str) -> DataFrame:
    """Apply ``found`` to every pair of a block of anchors and a block of rows.

    Blocks have a bounded size, and rows are dealt to them by hash, so none is hot.
    """
    row_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns of their own
    a = anchors.withColumn("_a", deal(anchor_blocks)).withColumn("_r", every(row_blocks))
    r = vectors.withColumn("_r", deal(row_blocks)).withColumn("_a", every(anchor_blocks))

    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = found(_Block(left, ["norm", "row"]), _Block(right, ["vec_id", "row"])) if len(left) and len(right) else []
        return pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])

    return a.groupBy("_a", "_r").cogroup(r.groupBy("_a", "_r")).applyInPandas(both, schema)


def _best(rows: DataFrame, group: list[str], score: str, vec_id: str, many: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= many)


def best_positives(vectors: DataFrame, anchors: DataFrame, many: int = POSITIVES) -> DataFrame:
    """(anchor, positive_id, positive_score): each anchor's best other rows of its label."""

    def found(a: _Block, r: _Block) -> list[tuple]:
        out = []
        ids, numbers = r.rows["vec_id"].to_numpy(), r.rows["row"].to_numpy()
        anchor_rows = a.rows["row"].to_numpy()
        for some in _chunks(a):
            same = (a.labels[some, None] == r.labels) & (anchor_rows[some, None] != numbers)
            least, most = score_bounds(a, some, r)
            if same.shape[1] > many:
                # As many rows score at least this, so rows that can't reach it are out.
                sure = np.partition(np.where(same, least, -np.inf), -many, axis=1)[:, -many]
                same &= most >= sure[:, None]
            for i, at, scores in _exact_scores(a, some, r, same):
                for j in np.lexsort((at, -scores))[:many]:
                    out.append((anchor_rows[i], ids[at[j]], scores[j]))
        return out

    met = _meet(vectors, anchors, found, "anchor long, positive_id long, positive_score long")
    return _best(met, ["anchor"], "positive_score", "positive_id", many)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Ranked negatives of each anchor and positive in ``rows`` (vec_id, label, embedding)."""
    whole = stored(whole_vectors(rows.filter("label is not null").select("vec_id", "label", "embedding")), "negatives-rows")
    measured = with_angles(whole, reference_directions(whole))
    vectors = stored(measured.withColumn("row", F.monotonically_increasing_id()), "negatives-vectors")
    anchors = vectors.filter(is_anchor)
    found = stored(best_positives(vectors, anchors, positives), "negatives-positives")
    # One row per anchor, with its positives: bounded by their number.
    each = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    wanted = anchors.join(each, anchors["row"] == each["anchor"])
    wanted = wanted.select(*anchors.columns, F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    low, high = window

    def find(a: _Block, r: _Block) -> list[tuple]:
        out = []
        ids = r.rows["vec_id"].to_numpy()
        anchor_ids, rows_of = a.rows["vec_id"].to_numpy(), a.rows["row"].to_numpy()
        windows = [[(p, s, -(-low * int(s) // 100), high * int(s) // 100) for p, s in zip(*x)] for x in zip(a.rows["positive_ids"], a.rows["positive_scores"])]
        floor = np.array([min(w[2] for w in x) for x in windows], float)
        ceiling = np.array([max(w[3] for w in x) for x in windows], float)
        for some in _chunks(a):
            least, most = score_bounds(a, some, r)
            open_rows = (most >= floor[some, None]) & (least <= ceiling[some, None]) & (a.labels[some, None] != r.labels)
            for i, at, scores in _exact_scores(a, some, r, open_rows):
                inside = np.flatnonzero((scores >= floor[i]) & (scores <= ceiling[i]))
                inside = inside[np.lexsort((at[inside], -scores[inside]))]
                falling = -scores[inside]
                for place, (positive, score, lowest, highest) in enumerate(windows[i]):
                    start = np.searchsorted(falling, -highest)
                    for j in inside[start : start + negatives]:
                        if scores[j] >= lowest:
                            out.append((rows_of[i], place, anchor_ids[i], positive, ids[at[j]], score, scores[j]))
        return out

    schema = "anchor long, place int, anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    best = _best(_meet(vectors, wanted, find, schema), ["anchor", "place"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
