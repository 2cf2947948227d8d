"""Tokenize a batch of texts without creating a Python object per word. Texts must be valid UTF-8 and non-null."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatlens.llm.arrays import (
    RollingHash,
    list_array,
    list_offsets,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

ASCII_SPACE = b" \t\n\v\f\r"
_IS_NOT_SPACE = bytes(byte not in ASCII_SPACE for byte in range(256))


class Spans(NamedTuple):
    """Byte ranges of words in ``data``. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class EncodedWords(NamedTuple):
    """Texts encoded as vocabulary indices, so each distinct word is processed once per batch."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``to_utf8_bytes``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    return _decode_utf8(to_utf8_bytes(texts)[0]), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and offsets. Inverse of ``to_code_points``."""
    data = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    return from_utf8_bytes(data, sizes_to_offsets(_utf8_sizes(code_points))[offsets])


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace and return the word spans."""
    data, offsets = to_utf8_bytes(texts)
    return _mask_to_spans(
        data, np.frombuffer(data.tobytes().translate(_IS_NOT_SPACE), bool), offsets
    )


def tokenize_lowercase(texts: pa.Array, categories: str) -> EncodedWords:
    """Extract lowercased runs of characters in the given Unicode categories, e.g. ``LN`` for letters and numbers."""

    def is_token_char(code_point: int) -> bool:
        return unicodedata.category(chr(code_point))[0] in categories

    data, offsets = to_utf8_bytes(texts)
    lookup_table = bytes(is_token_char(byte) for byte in range(256))
    token_mask = np.frombuffer(bytearray(data).translate(lookup_table), bool)
    non_ascii_indices = np.flatnonzero(data >= 128)
    code_points = _decode_utf8(data[non_ascii_indices])
    token_code_points = [
        code_point
        for code_point in np.unique(code_points).tolist()
        if is_token_char(code_point)
    ]
    token_mask[non_ascii_indices] = np.repeat(
        np.isin(code_points, token_code_points), _utf8_sizes(code_points)
    )
    words = dictionary_encode_words(_mask_to_spans(data, token_mask, offsets))
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return EncodedWords(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.ids], words.offsets
    )


def dictionary_encode_words(spans: Spans) -> EncodedWords:
    """Dictionary-encode the words. Spans must be sorted and non-overlapping."""
    boundaries = np.append(
        np.column_stack([spans.starts, spans.stops]).ravel(), len(spans.data)
    )
    encoded = (
        from_utf8_bytes(spans.data, boundaries)
        .take(np.arange(0, len(boundaries) - 1, 2))
        .dictionary_encode()
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), spans.offsets)


def concat_lists_per_text(
    vocabulary_lists: pa.ListArray, words: EncodedWords
) -> pa.ListArray:
    """Given one list per vocabulary entry, concatenate the lists for the words of each text."""
    word_lists = vocabulary_lists.take(words.ids)
    return list_array(word_lists.flatten(), list_offsets(word_lists)[words.offsets])


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return the 128-bit XXH3 hash of each word, split across two rows of 64-bit integers."""
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(vocabulary)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to Python ``bytes``, whose ``lower`` and ``split`` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


class SubwordHasher:
    """Computes subword hashes. Words are padded with boundary markers to distinguish prefixes from inner substrings."""

    def __init__(self, vocabulary: pa.Array):
        code_points, offsets = to_code_points(vocabulary)
        self._hash = RollingHash(mix64(np.insert(code_points, offsets, ord(" "))))
        boundaries = offsets + np.arange(len(offsets))
        self._starts = boundaries[:-1]
        self._stops = boundaries[1:] + 1

    def whole(self) -> np.ndarray:
        """Hash each whole word."""
        return self._hash.of(self._starts, self._stops)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._hash.of(
            self._starts, np.minimum(self._starts + length + 1, self._stops)
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` characters of each word."""
        return self._hash.of(
            np.maximum(self._stops - length - 1, self._starts), self._stops
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every n-gram of ``length`` characters, including boundary markers."""
        counts = np.maximum(self._stops - self._starts - length + 1, 0)
        starts = concat_ranges(self._starts, counts)
        return offsets_to_segment_ids(sizes_to_offsets(counts)), self._hash.of(
            starts, starts + length
        )


def _mask_to_spans(
    data: np.ndarray, token_mask: np.ndarray, text_offsets: np.ndarray
) -> Spans:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[text_offsets] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    stops = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
    return Spans(data, starts, stops, np.searchsorted(starts, text_offsets))


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return (
        np.uint8(1)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )
