"""Compress vectors to short codes: product quantization with exact whole-number k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks start as the parts of
the first vectors and move to the means of their parts for a few rounds.

Each task works through its vectors in batches.  It builds a tree over a batch's
parts (nodes with bounding boxes, counts and sums) and one over the codebook's
entries, and walks down both together.  Entries that are farther from a node's box
than another entry can be are dropped; a node with one entry left is assigned as a
whole, by its cached sum.  Leaves that stay uncertain compare whole numbers, so
results are exact and ties go to the lower entry.  Only sums per entry leave a task.

Defined cases: rows whose vector is null or has null or non-finite components are
left out; fewer vectors than entries give smaller codebooks; equal vectors get
equal codes; no vectors give no codes and empty codebooks; other columns pass
through, apart from those named like a result, which are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored
from shopwire.llm.vectors import matrix, whole_vectors

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Parts per leaf, where exact comparison is cheaper than more boxes.
LEAF = 32


class _Tree:
    """Balanced trees, one per position, over points (positions, n, width).

    Level ``l`` has 2**l nodes per position, each a run of points in ``order``.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        positions, n, width = points.shape
        self.depth = max(0, int(np.ceil(np.log2(max(1, n) / leaf))))
        self.size = -(-n // 2**self.depth)
        total = self.size * 2**self.depth
        # Copies of the last point fill the leaves and weigh nothing.
        order = np.broadcast_to(np.minimum(np.arange(total), n - 1), (positions, total)).copy()
        real = np.broadcast_to(np.arange(total) < n, order.shape).copy()
        for level in range(self.depth):
            runs = order.reshape(positions, 2**level, -1)
            here = np.take_along_axis(points, order[:, :, None], 1).reshape(*runs.shape, width)
            widest = (here.max(2) - here.min(2)).argmax(2)
            key = np.take_along_axis(here, widest[:, :, None, None], 3)[..., 0]
            at = key.argpartition(key.shape[2] // 2, axis=2)
            order = np.take_along_axis(runs, at, 2).reshape(positions, total)
            real = np.take_along_axis(real.reshape(runs.shape), at, 2).reshape(positions, total)
        self.order, self.real = order, real
        self.points = np.take_along_axis(points, order[:, :, None], 1)
        leaves = self.points.reshape(positions, 2**self.depth, self.size, width)
        weight = real.reshape(*leaves.shape[:3], 1)
        levels = [(leaves.min(2), leaves.max(2), (leaves * weight).sum(2), weight.sum((2, 3)))]
        for _ in range(self.depth):
            low, high, total_sum, count = (x.reshape(positions, -1, 2, *x.shape[2:]) for x in levels[-1])
            levels.append((low.min(2), high.max(2), total_sum.sum(2), count.sum(2)))
        # Nodes of all positions lie in one row: position * 2**level + node.
        self.levels = [tuple(x.reshape(-1, *x.shape[2:]) for x in level) for level in reversed(levels)]


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", x, x)


def assign(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries of parts (positions, n, width) in codebooks (positions, entries, width).

    Returns the codes (positions, n) and per position and entry the sums and counts of its parts.
    """
    positions, n, width = points.shape
    entries = codebooks.shape[1]
    codes = np.zeros((positions, n), np.int64)
    sums, counts = np.zeros((positions * entries, width), np.int64), np.zeros(positions * entries, np.int64)
    parts, books = _Tree(points, LEAF), _Tree(codebooks, 1)
    node = group = np.arange(positions)
    for level in range(max(parts.depth, books.depth) + 1):
        if level:  # each pair goes on to the children of both of its nodes
            split_part, split_group = level <= parts.depth, level <= books.depth
            pairs = [(2 * node + i if split_part else node, 2 * group + j if split_group else group) for i in range(1 + split_part) for j in range(1 + split_group)]
            node, group = (np.concatenate(x) for x in zip(*pairs))
        low, high, total, count = parts.levels[min(level, parts.depth)]
        entry_low, entry_high, _, _ = books.levels[min(level, books.depth)]
        by_node = np.argsort(node, kind="stable")
        node, group = node[by_node], group[by_node]
        below, above = entry_low[group] - high[node], low[node] - entry_high[group]
        nearest = _squares(np.maximum(np.maximum(below, above), 0))
        farthest = _squares(np.maximum(entry_high[group] - low[node], high[node] - entry_low[group]))
        first = np.flatnonzero(np.diff(node, prepend=-1))
        reach = np.repeat(np.minimum.reduceat(farthest, first), np.diff(first, append=len(node)))
        near = nearest <= reach
        node, group = node[near], group[near]
        if level >= books.depth:  # groups are single entries now
            first = np.flatnonzero(np.diff(node, prepend=-1))
            alone = np.zeros(len(node), bool)
            alone[first[np.diff(first, append=len(node)) == 1]] = True
            sure, only = node[alone], group[alone]
            each = 2 ** min(level, parts.depth)
            entry = books.order.reshape(-1)[only * books.size]
            slot = sure // each * entries + entry
            np.add.at(sums, slot, total[sure])
            np.add.at(counts, slot, count[sure])
            run = parts.order.shape[1] // each
            codes[(sure // each)[:, None], parts.order.reshape(-1, run)[sure]] = entry[:, None]
            node, group = node[~alone], group[~alone]
        if not len(node):
            return codes, sums.reshape(positions, entries, width), counts.reshape(positions, entries)
    each = 2**parts.depth
    position, entry = node // each, books.order.reshape(-1)[group * books.size]
    leaf = parts.points.reshape(-1, parts.size, width)[node]
    distance = _squares(leaf - codebooks[position, entry][:, None])
    first = np.flatnonzero(np.diff(node, prepend=-1))
    best = np.minimum.reduceat(distance * entries + entry[:, None], first) % entries
    position, leaves = position[first], node[first]
    codes[position[:, None], parts.order.reshape(-1, parts.size)[leaves]] = best
    real = parts.real.reshape(-1, parts.size)[leaves]
    slot = (position[:, None] * entries + best)[real]
    np.add.at(sums, slot, parts.points.reshape(-1, parts.size, width)[leaves][real])
    np.add.at(counts, slot, 1)
    return codes, sums.reshape(positions, entries, width), counts.reshape(positions, entries)


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    whole = matrix(column)
    if whole.shape[1] % parts:
        raise ValueError(f"vectors must divide into {parts} equal parts")
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, order: str = "vec_id") -> np.ndarray:
    """Codebooks (parts, entries, width) of stored whole-number vectors; the first ``entries`` by ``order`` start them."""
    start = [r["embedding"] for r in vectors.orderBy(order).limit(entries).select("embedding").collect()]
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = _parts(pa.array(start, pa.list_(pa.int64())), parts)
    for _ in range(rounds):
        sums = _sums(vectors, codebooks)
        total, count = sums[..., :-1], sums[..., -1:]
        codebooks = np.where(count > 0, total // np.maximum(count, 1), codebooks)
    return codebooks


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per position and entry: sums of the components of its parts, then their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                _, sums, counts = assign(_parts(batch.column(0), len(codebooks)), codebooks)
                total = total + np.concatenate([sums, counts[..., None]], axis=2).reshape(-1)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part_sum"])

    found = vectors.select("embedding").mapInArrow(add, "place long, part_sum long").groupBy("place").agg(F.sum("part_sum"))
    positions, entries, width = codebooks.shape
    sums = np.zeros(positions * entries * (width + 1), np.int64)
    for place, total in found.collect():  # one number per component of the codebooks
        sums[place] = total
    return sums.reshape(positions, entries, width + 1)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hex digits per part, and ``error``, its squared distance, instead of the vector."""
    kept = vectors.drop("code", "error")
    fields = [f for f in kept.schema.fields if f.name != "embedding"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "code string", "error long"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _parts(batch.column(batch.schema.get_field_index("embedding")), len(codebooks))
            codes, _, _ = assign(points, codebooks)
            error = _squares(points - np.take_along_axis(codebooks, codes[:, :, None], 1)).sum(0)
            raw = codes.T.astype(np.uint8).tobytes().hex()
            width = 2 * len(codes)
            text = pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.string())
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, text, pa.array(error)], [*(f.name for f in fields), "code", "error"])

    return kept.mapInArrow(look_up, schema)


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all vectors in ``rows`` (vec_id, embedding), and the codebooks."""
    if entries > 256:
        raise ValueError("a code has two hex digits per part, so codebooks hold at most 256 entries")
    vectors = stored(whole_vectors(rows), "codes-vectors")
    codebooks = fit_codebooks(vectors, parts, entries, rounds)
    return encode(vectors, codebooks), codebooks


def compression_report(rows: DataFrame) -> DataFrame:
    """Each vector's code and error, the error of its label, and the digest of the codebooks."""
    codes, codebooks = compress(rows.select("vec_id", "label", "embedding"))
    codes = stored(codes, "codes-found")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    found = codes.join(labels, codes["label"].eqNullSafe(labels["_label"]))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
