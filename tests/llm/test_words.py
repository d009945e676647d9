from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.arrays import iter_chunks
from shelfcast.llm.words import TokenizedTexts
from tests.llm.corpus import whitespace_tokenize

TEXTS = st.lists(st.text("abA \t\n\x0b\x00é\u00a0.", max_size=40), max_size=6)


def decode_words(words: TokenizedTexts) -> list[list[str]]:
    return [
        [words.spelling(i) for i in range(start, end)]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedTexts.between_spaces(pa.array(texts, pa.string()))
    assert decode_words(words) == [whitespace_tokenize(text) for text in texts]
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    words = TokenizedTexts.between_spaces(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa"])
    )
    assert len(np.unique(words.hashes())) == 3


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    words = TokenizedTexts.alphanumeric(
        pa.array(["“ÉTÉ”—it's\u00a042!", "", "漢字abc"])
    )
    assert decode_words(words) == [["été", "it", "s", "42"], [], ["漢", "字", "abc"]]


def test_iter_chunks_does_not_split_or_drop_texts():
    texts = ["a" * length for length in (5, 0, 30, 2, 2, 9)]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert sum(chunks, []) == texts and len(chunks) > 1
