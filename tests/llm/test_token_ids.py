"""Token ids against the tokenizers library."""

import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopwire.llm.token_ids import encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as f:
    DESCRIBED = f.read()

# Made-up texts around the places where words part.
TEXTS = [
    "", " \n\t ", "Hello, world!", "don't 'tis we'LL it's's '' 's", "a1b22 3.14 ½ Ⅷ x² 10%", "...!? --'re", "snake_case __x__",
    "Été été İstanbul Σοφός ΟΣ", "日本語 一二 \U0001f600‍\U0001f525", "a\0b", "x\x1cy \x85 z w",
    "<|endoftext|> text", "aaaaaaaaaaaaaaaaaaaaaaaa" * 20, "straße STRASSE ﬁne", "नमस्ते",
]


def expected(text: str) -> bytes:
    return np.array(TOKENIZER.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_tokenizers_own(text):
    assert list(encoder(DESCRIBED)([text])) == [expected(text)]


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abesthrlmdv'.,- 019_\n"), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"])), max_size=40))
def test_ids_of_any_text_equal_the_tokenizers_own(text):
    assert list(encoder(DESCRIBED)([text])) == [expected(text)]


def test_another_way_of_parting_words_is_left_to_the_tokenizer():
    other = json.loads(DESCRIBED)
    other["normalizer"] = None
    other = json.dumps(other)
    ids = Tokenizer.from_str(other).encode("Upper Case", add_special_tokens=False).ids
    assert list(encoder(other)(["Upper Case"])) == [np.array(ids, "<u4").tobytes()]
