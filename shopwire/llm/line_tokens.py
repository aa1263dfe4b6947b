"""Hashes of the word runs of many lines at once.

All texts of a chunk lie behind each other in one array of bytes.  A prefix sum of a
polynomial gives every word's hash, and words that follow each other in a line are
combined to runs.  Each step works on whole arrays, about 50 bytes of them per byte
of text, so texts are taken in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHUNK_BYTES each; a longer text is a chunk of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def line_tokens(texts: list[bytes], run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line_no, first, tokens) of all lines that have words.

    A line's tokens, different and in ascending order, start at its ``first``.  They are the hashes of its runs
    of ``run`` words, or of all its words if they are fewer.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edge[::2], edge[1::2]
    none = np.zeros(0, np.int64)
    if not len(begin):
        return none, none, none, none
    size = 1 << int(len(raw)).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: len(raw)])])
    words = _mixed((sums[end] - sums[begin]) * _powers(INVERSE, size)[begin] + (end - begin).astype(np.uint64))

    # Number lines through the whole chunk, then within their texts.
    breaks = np.flatnonzero(raw == 10)
    line = np.searchsorted(breaks, begin)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]])
    text = np.searchsorted(starts, begin, "right") - 1
    first_line = np.searchsorted(breaks, starts)

    first_word = np.flatnonzero(np.diff(line, prepend=-1))
    many = np.diff(first_word, append=len(line))
    left = np.repeat(first_word + many, many) - np.arange(len(line))  # words from here to the end of the line
    heads = (left >= run) | (np.repeat(many, many) == left)
    at, left = np.flatnonzero(heads), left[heads]
    tokens = np.zeros(len(at), np.uint64)
    for k in range(run):
        inside = left > k
        tokens[inside] = tokens[inside] * np.uint64(BASE) + words[at[inside] + k]
    tokens = _mixed(tokens).view(np.int64)

    line_of = line[at]
    order = np.lexsort((tokens, line_of))
    tokens, line_of = tokens[order], line_of[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line_of[1:] != line_of[:-1])
    tokens, line_of = tokens[new], line_of[new]
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    return text[first_word], line[first_word] - first_line[text[first_word]], first, tokens
