"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Pieces above one third of the capacity are matched greedily, the longest with
the longest that still fits, at most two in a sequence.  Shorter pieces then go,
longest first, into the smallest gap that holds them, and open new sequences
only when no gap does.

Pieces of one length are alike, so the plan is made on the number of pieces per
length.  Its input and output are bounded by the capacity, never by the data.
Each piece finds its place from its length and its rank among pieces of that
length.

Defined cases: a null or empty text is the end token alone; repeated rows are
packed as often as they occur; an empty table gives no sequence; columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwire.llm.common import stored, with_rank
from shopwire.llm.token_ids import encoder

CAPACITY = 4096
END_TOKEN = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as token ids followed by the end token, cut into pieces of at most ``capacity``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json)
        end, size = np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            texts = batch["text"].where(batch["text"].notna(), "").tolist()
            for doc_id, ids in zip(batch["doc_id"], encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where pieces go, given the number of pieces of each length.

    Each row (length, first, base, each, offset) places the pieces of ``length``
    ranked from ``first`` on: ``each`` of them side by side from ``offset`` in
    sequence ``base``, as many in the next one, and so on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    groups: list[tuple[int, tuple]] = []  # (number of like sequences, contents)
    gaps: dict[int, list[tuple[int, tuple]]] = {}
    open_gaps: list[int] = []

    def put(gap: int, many: int, contents: tuple) -> None:
        if many and gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((many, contents))
        elif many:
            groups.append((many, contents))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        long = large[-1]
        at = bisect_right(large, capacity - long) - 1
        if at >= 0 and large[at] == long and left[long] == 1:
            at -= 1
        if at < 0:
            put(capacity - long, left[long], ((long, 1),))
            left[long] = 0
        else:
            mate = large[at]
            many = left[long] // 2 if mate == long else min(left[long], left[mate])
            put(capacity - long - mate, many, ((long, 2),) if mate == long else ((long, 1), (mate, 1)))
            left[long] -= many
            left[mate] -= many
            if mate != long and not left[mate]:
                del large[at]
        if not left[long]:
            large.pop()
    for short in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[short]:
            at = bisect_left(open_gaps, short)
            if at < len(open_gaps):
                gap = open_gaps[at]
                many, contents = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, contents = capacity, ()
                many = -(-left[short] // (capacity // short))
            each = gap // short
            full = min(many, left[short] // each)
            rest = left[short] - full * each if full < many else 0
            put(gap - each * short, full, (*contents, (short, each)))
            put(gap - rest * short, int(rest > 0), (*contents, (short, rest)))
            put(gap, many - full - (rest > 0), contents)
            left[short] -= full * each + rest
    groups += [g for gap in gaps.values() for g in gap]

    rows, base, ranked = [], 0, dict.fromkeys(counts, 0)
    for many, contents in groups:
        offset = 0
        for length, each in contents:
            rows.append((length, ranked[length], base, each, offset))
            ranked[length] += many * each
            offset += each * length
        base += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, order=("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``."""
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)
    keys = plan[:, 0] << 40 | plan[:, 1]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = (batch.pop(c).to_numpy(np.int64) for c in ("_length", "_rank"))
            _, first, base, each, offset = plan[np.searchsorted(keys, length << 40 | rank, "right") - 1].T
            turn = rank - first
            yield batch.assign(sequence_id=base + turn // each, offset=offset + turn % each * length)

    ranked = with_rank(pieces, "length", list(order), "_rank").withColumn("_length", F.col("length"))
    return ranked.mapInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its sequence and offset."""
    return pack(stored(tokenized_pieces(docs, tokenizer_path, capacity), "pack-pieces"), capacity)
