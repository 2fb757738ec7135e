from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import words as word_arrays
from starsift.llm.tasks import blocks
from starsift.llm.words import NOT_BLANK, NOT_PUNCTUATION, StringIndex, Words, factorize
from tests.llm.corpus import ascii_lower, blank_words, plain_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB1é😀\0 \n.", max_size=40), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for alphabet, tokenize in (
        (NOT_BLANK, blank_words),
        (NOT_PUNCTUATION, plain_words),
    ):
        words = Words.of(sliced, alphabet)
        tokens = [word.decode() for word in words.strings().to_pylist()]
        tokens_by_text = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert tokens_by_text == [tokenize(ascii_lower(text)) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    _, hashes = Words.of(pa.array(texts, pa.string()), NOT_BLANK).windows(ngram_size)
    tokens_by_text = [blank_words(ascii_lower(text)) for text in texts]
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in tokens_by_text
        for i in range(len(words) - ngram_size + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 9) | st.integers(0, 62).map(lambda power: 2**power)))
@settings(deadline=None, database=None)
def test_factorize_assigns_codes_in_ascending_order(values):
    uniques, codes = factorize(np.array(values, np.int64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


def test_string_index_resolves_hash_collisions():
    with mock.patch.object(
        word_arrays, "string_hashes", lambda strings: np.zeros(len(strings), np.uint64)
    ):
        assert StringIndex(pa.array(["a", "", "bc"])).find(
            pa.array(["bc", "x", "", "a"])
        ).tolist() == [2, -1, 1, 0]


def test_blocks_preserve_row_order_and_stay_near_target_size():
    texts = [None if i % 7 == 0 else "x" * (i % 300) for i in range(5000)]
    output_blocks = list(blocks(pa.table({"text": texts}).to_batches(700), 20_000))
    assert [
        text for block in output_blocks for text in block["text"].to_pylist()
    ] == texts
    assert all(18_000 < block.nbytes < 24_000 for block in output_blocks[:-1])
