"""Token ids of texts, the same as the tokenizers library gives, for less time.

A vocabulary that marks word ends works on one word at a time, on bytes.  tiktoken
merges bytes too, several times faster, once the mark is a byte of its own: each word
is followed by a zero byte, which joins the last byte of the word before any other
merge.  Its ranks are then those of the vocabulary.

This holds for one way of parting texts into words, that of ``WORDS`` after
``NORMALIZERS``.  Other tokenizers, and the few texts that the short way could read
differently, go through the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

END = "</w>"
# How the tokenizer file describes the words that this module can part itself.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# A piece that is not made of letters: a short ending, one digit, or a run of symbols.
ENDING = "(?<=')(?:s|t|re|ve|m|ll|d)"
ASCII_SYMBOLS = re.compile(rf"([^\sa-z](?:{ENDING}|(?<![0-9])[^\sa-z0-9]+|))")
SYMBOLS = rf"([^\s\p{{L}}](?:{ENDING}|(?<!\p{{N}})[^\s\p{{L}}\p{{N}}]+|))"
# Zero bytes, separators that only Python takes for blanks, a letter whose lower case
# depends on its place, and the start of special tokens.
ODD = ("\0", "\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")


def _marks_word_ends(tokenizer: dict) -> bool:
    """Whether the tokenizer parts and merges words in the way that this module repeats."""
    model = tokenizer["model"]
    normalizers = (tokenizer.get("normalizer") or {}).get("normalizers", [])
    steps = (tokenizer.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        model.get("end_of_word_suffix") == END
        and not model.get("dropout")
        and [n["type"] for n in normalizers] == NORMALIZERS
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"].get("Regex") == WORDS
        and not steps[1]["add_prefix_space"]
        and all(t["content"].startswith("<|") for t in tokenizer["added_tokens"])
    )


def _merger(tokenizer: dict):
    """tiktoken's encoder for words that end in a zero byte, and the vocabulary's ids of its ranks."""
    import tiktoken

    # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    tokens = []
    for token, number in tokenizer["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix(END)
            raw = bytes(byte_of[c] for c in body) + b"\0" * (body != token)
            tokens.append((len(body) > 1 or body == token, number, raw))
    tokens.sort()
    ranks = {raw: rank for rank, (_, _, raw) in enumerate(tokens)}
    encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_to_numpy, np.array([number for _, number, _ in tokens], "<u4")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str):
    """A function from a list of texts to their token ids, each as little-endian 32-bit bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def plain(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    described = json.loads(tokenizer_json)
    if not _marks_word_ends(described):
        return plain
    merged, ids = _merger(described)
    symbols = regex.compile(SYMBOLS)

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if any(c in text for c in ODD) or not unicodedata.is_normalized("NFC", text):
                yield from plain([text])
                continue
            text = text.lower()
            parts = (ASCII_SYMBOLS if text.isascii() else symbols).split(text)
            words = " ".join(parts).split()
            yield ids[merged("\0".join([*words, ""]))].tobytes() if words else b""

    return encode
