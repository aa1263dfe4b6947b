"""Hard negatives and vector codes against brute force on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwire.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, code string, error string"


def made_up(seed, n=300, width=32):
    """Random vectors with ties, equal vectors, a zero vector, and rows that take no part."""
    rng = np.random.default_rng(seed)
    vectors = np.round(rng.normal(0, 0.1, (n, width)), 2).astype(np.float32).tolist()
    labels = [None if i % 41 == 40 else int(x) for i, x in enumerate(rng.integers(0, 4, n) * rng.integers(0, 2, n))]
    vectors[7], vectors[50], vectors[51] = vectors[3], vectors[3], [0.0] * width
    vectors[10], vectors[11], vectors[12] = None, [None] + vectors[1][1:], [math.nan] + vectors[1][1:]
    vectors[13] = [math.inf] + vectors[1][1:]
    return [(5 * i, label, v, "x", "y") for i, (label, v) in enumerate(zip(labels, vectors))]


def whole(rows):
    kept = [r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    return kept, np.floor(256 * np.array([r[2] for r in kept], np.float32).astype(float)).astype(int)


def negatives_one_by_one(rows):
    rows, vectors = whole([r for r in rows if r[1] is not None])
    out = []
    for a, (anchor, label, *_) in enumerate(rows):
        if anchor % 50:
            continue
        scored = sorted((-int(vectors[a] @ v), r[0], r[1], b) for b, (r, v) in enumerate(zip(rows, vectors)))
        for p, positive, *_ in [s for s in scored if s[2] == label and s[3] != a][:5]:
            fit = [(n, other) for n, other, of, _ in scored if of != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, k + 1, other, -p, -n) for k, (n, other) in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (64, 3)])
def test_hard_negatives(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    rows = made_up(1)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    want = negatives_one_by_one(rows)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_few_rows(spark):
    for n in (0, 1, 2):
        rows = made_up(2)[:n]
        got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True))
        assert got.count() == 0


def test_score_bounds_hold_every_score(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 30, (80, 6)))
    vectors[1], vectors[2], vectors[3] = vectors[0], -vectors[0], 0
    rows = spark.createDataFrame([(i, 0, [int(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<long>")
    table = hard_negatives.with_angles(rows, hard_negatives.reference_directions(rows)).toPandas()
    block = hard_negatives._Block(table, ["vec_id"])
    least, most = hard_negatives.score_bounds(block, slice(0, 80), block)
    scores = vectors @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()


def codes_one_by_one(rows, parts=16, entries=64, rounds=2):
    rows, vectors = whole(rows)
    pieces = vectors.reshape(len(rows), parts, -1)
    books = pieces[np.argsort([r[0] for r in rows])[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((pieces.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        nearest = distance.argmin(2)
        for p in range(parts if turn < rounds else 0):
            for e in range(books.shape[1]):
                mine = pieces[nearest[p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    errors = distance.min(2).sum(0)
    digest = hashlib.sha256(",".join(str(x) for x in books.reshape(-1)).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r[1]] = by_label.get(r[1], 0) + int(e)
    return sorted((r[0], "".join(f"{c:02x}" for c in nearest[:, i]), int(errors[i]), by_label[r[1]], digest) for i, r in enumerate(rows))


@pytest.mark.parametrize("n", [300, 30, 1])
def test_vector_codes(spark, n):
    rows = made_up(4, 300, 64)[:n]
    got = vector_codes.compression_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == codes_one_by_one(rows)


def test_no_vectors_give_no_codes(spark):
    assert vector_codes.compression_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 4), (5, 64, 4), (2000, 64, 4), (777, 7, 3), (40, 1, 2)])
def test_trees_assign_like_brute_force(shape):
    n, entries, width = shape
    rng = np.random.default_rng(n)
    points, books = rng.integers(-9, 9, (3, n, width)), rng.integers(-9, 9, (3, entries, width))
    codes, sums, counts = vector_codes.assign(points, books)
    want = ((points[:, :, None] - books[:, None]) ** 2).sum(3).argmin(2)
    assert (codes == want).all()
    for p in range(3):
        assert (counts[p] == np.bincount(want[p], minlength=entries)).all()
        assert all((sums[p, e] == points[p, want[p] == e].sum(0)).all() for e in range(entries))
