import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from flatlens.llm.arrays import RollingHash, iter_chunk_slices, mix64, sizes_to_offsets
from flatlens.llm.words import (
    SubwordHasher,
    to_code_points,
    dictionary_encode_words,
    tokenize_lowercase,
    from_code_points,
    split_on_whitespace,
)

BLOCKS = st.lists(st.text("aB1 \t\n\x0b\x00.éЖ\xa0́家🏠", max_size=12), max_size=6)


def make_sliced_array(texts):
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


def to_word_lists(words):
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(BLOCKS)
def test_tokenization_matches_python_reference(texts):
    text_array = make_sliced_array(texts)
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert (
        to_word_lists(dictionary_encode_words(split_on_whitespace(text_array)))
        == expected
    )
    assert from_code_points(*to_code_points(text_array)).to_pylist() == texts
    assert to_word_lists(tokenize_lowercase(text_array, "LN")) == [
        [
            "".join(run)
            for is_word, run in groupby(
                text, lambda char: unicodedata.category(char)[0] in "LN"
            )
            if is_word
        ]
        for text in pc.utf8_lower(text_array).to_pylist()
    ]


def test_rolling_hash_is_position_independent():
    starts = np.arange(6)
    hashes = RollingHash(mix64(np.array([1, 2, 3, 1, 2, 3, 2, 1]))).of(
        starts, starts + 3
    )
    assert hashes[0] == hashes[3]
    assert len(set(hashes)) == 5


def test_subword_hashes_include_word_boundaries():
    hasher = SubwordHasher(pa.array(["abc", "abd", "cab", "ab"]))
    assert len(set(hasher.whole())) == 4
    assert len(set(hasher.prefixes(2))) == 2
    assert not set(hasher.prefixes(2)) & set(hasher.suffixes(2))
    assert np.bincount(hasher.ngrams(4)[0]).tolist() == [2, 2, 2, 1]


def test_chunking_does_not_split_sequences():
    assert [
        (chunk.start, chunk.stop)
        for chunk in iter_chunk_slices(sizes_to_offsets([2, 3, 9, 0, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5)]
