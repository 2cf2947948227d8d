"""SentencePiece BPE encoding and decoding that matches the output of the sentencepiece library.

Pieces never cross word boundaries, so BPE merges are vectorized over a flat symbol array of a block's distinct words.
No shuffle is needed, and the fixed-size model is serialized in the task closure.
"""

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from flatlens.llm.arrays import (
    iter_chunk_slices,
    lookup_sorted,
    list_array,
    list_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    struct_array,
)
from flatlens.llm.columns import map_texts, with_struct_fields
from flatlens.llm.piece_model import NO_MERGE, SPACE_MARK, PieceModel
from flatlens.llm.words import (
    Spans,
    to_code_points,
    dictionary_encode_words,
    from_code_points,
    concat_lists_per_text,
    to_utf8_bytes,
)

# The vectorized path applies one merge per word per pass, which is quadratic in word length. Longer words use an
# equivalent heap-based implementation.
_LONG_WORD_THRESHOLD = 1024
_IDS_PER_BATCH = 1 << 20
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row independently into ``ids``, without BOS or EOS tokens. Null or empty text yields no ids."""
    return documents.withColumn(
        "ids", map_texts(lambda texts: encode_texts(model, texts), "array<int>")
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null lists and null ids produce no text; an out-of-range id raises an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in iter_chunk_slices(list_offsets(id_lists), _IDS_PER_BATCH):
                yield decode_ids(model, id_lists[block])

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batches, "string")(array_compact("ids"))
    )


def encode_and_decode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF to avoid sending the ids back to Python."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model, texts)
        return struct_array(ids=ids, decoded=decode_ids(model, ids))

    return with_struct_fields(
        documents, map_texts(round_trip, "ids array<int>, decoded string")
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text in a block as a list of piece ids."""
    data, offsets = to_utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    if model.dummy_prefix:
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[offsets[:-1][non_empty]] = True
    boundaries = np.append(np.flatnonzero(is_word_start), len(data))
    words = dictionary_encode_words(
        Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )
    )
    return concat_lists_per_text(_encode_words(model, words.vocabulary), words)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids in a block to text."""
    ids = id_lists.flatten().to_numpy().copy()
    offsets = list_offsets(id_lists)
    vocab_size = len(model.surfaces)
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"Piece ids must lie between 0 and {vocab_size - 1}.")
    # Strip the dummy prefix space added during encoding from each text's first non-control piece.
    non_control_positions = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
    first_positions = non_control_positions[
        np.searchsorted(non_control_positions, offsets[:-1])
    ]
    ids[first_positions[first_positions < offsets[1:]]] += vocab_size
    surfaces = list_array(
        pa.concat_arrays([model.surfaces, model.opening_surfaces]).take(ids), offsets
    )
    if len(non_control_positions) > len(ids):
        try:
            return pc.binary_join(surfaces, b"").cast(pa.string())
        except pa.ArrowInvalid:
            pass
    return pa.array(
        [_decode_with_replacement(pieces) for pieces in surfaces.to_pylist()],
        pa.string(),
    )


def _decode_with_replacement(surfaces: list[bytes]) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD. A multi-byte sequence cannot span a control piece."""
    runs = (
        b"".join(run).decode(errors="surrogateescape")
        for _, run in groupby(surfaces, bool)
    )
    return "".join(runs).translate(_ESCAPED_BYTES)


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    code_points, offsets = to_code_points(words)
    symbols = model.character_ids.take(code_points, mode="clip")
    sizes = np.diff(offsets)
    word_ids = offsets_to_segment_ids(offsets).astype(np.int32)
    keep_mask = np.ones(len(symbols), bool)
    _merge_vectorized(
        model,
        symbols,
        keep_mask,
        word_ids,
        np.flatnonzero((sizes <= _LONG_WORD_THRESHOLD)[word_ids]).astype(np.int32),
    )
    for long_word_id in np.flatnonzero(sizes > _LONG_WORD_THRESHOLD):
        word_slice = slice(offsets[long_word_id], offsets[long_word_id + 1])
        _merge_with_heap(model, symbols[word_slice], keep_mask[word_slice])

    symbols = symbols[keep_mask]
    offsets = sizes_to_offsets(keep_mask)[offsets]
    oov_positions = np.flatnonzero(symbols < 0)
    fallback_bytes, fallback_offsets = to_utf8_bytes(
        from_code_points(
            code_points[keep_mask][oov_positions], np.arange(len(oov_positions) + 1)
        )
    )
    ids_per_symbol = np.ones(len(symbols), np.int64)
    ids_per_symbol[oov_positions] = np.diff(fallback_offsets)
    ids = np.repeat(symbols, ids_per_symbol)
    id_offsets = sizes_to_offsets(ids_per_symbol)
    ids[concat_ranges(id_offsets[oov_positions], ids_per_symbol[oov_positions])] = (
        model.byte_ids[fallback_bytes]
    )
    return list_array(ids, id_offsets[offsets])


def _lookup_merge_indices(
    model: PieceModel, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of each symbol pair in the model's merge table, or -1 if it is not found."""
    return lookup_sorted(
        model.pairs,
        np.where(right < 0, -1, left.astype(np.int64) * len(model.surfaces) + right),
    )


def _merge_vectorized(
    model: PieceModel,
    symbols: np.ndarray,
    keep_mask: np.ndarray,
    word_ids: np.ndarray,
    active: np.ndarray,
) -> None:
    """Apply BPE merges in place. Each pass merges the leftmost lowest-rank pair of every word, until none remain.

    ``active`` holds the symbol positions of unfinished words, and ``merge_indices`` holds the merge table index for
    each symbol and its right neighbor. Both are compacted after every pass, and only the two pairs adjacent to a merge
    are looked up again.
    """

    def lookup_merges(positions: np.ndarray) -> np.ndarray:
        left = active[positions]
        right = active.take(positions + 1, mode="clip")
        is_valid_pair = (word_ids[left] == word_ids[right]) & (left < right)
        return _lookup_merge_indices(
            model, symbols[left], np.where(is_valid_pair, symbols[right], -1)
        ).astype(np.int32)

    merge_indices = lookup_merges(np.arange(len(active)))
    sizes = np.bincount(word_ids[active])
    sizes = sizes[sizes > 0]
    while len(active):
        sort_keys = model.ranks[merge_indices].astype(np.int64) << 32 | np.arange(
            len(active)
        )
        min_keys = np.minimum.reduceat(sort_keys, sizes_to_offsets(sizes)[:-1])
        has_merge = min_keys >> 32 != NO_MERGE
        merge_positions = min_keys[has_merge] & 0xFFFFFFFF
        symbols[active[merge_positions]] = model.merged[merge_indices[merge_positions]]
        keep_mask[active[merge_positions + 1]] = False

        active_mask = np.repeat(has_merge, sizes)
        active_mask[merge_positions + 1] = False
        offsets_in_word = merge_positions - sizes_to_offsets(sizes)[:-1][has_merge]
        active, merge_indices, sizes = (
            active[active_mask],
            merge_indices[active_mask],
            sizes[has_merge] - 1,
        )
        merge_positions = sizes_to_offsets(sizes)[:-1] + offsets_in_word
        stale_positions = np.concatenate(
            [merge_positions[offsets_in_word > 0] - 1, merge_positions]
        )
        merge_indices[stale_positions] = lookup_merges(stale_positions)


def _merge_with_heap(
    model: PieceModel, symbols: np.ndarray, keep_mask: np.ndarray
) -> None:
    merges = dict(
        zip(model.pairs.tolist(), zip(model.ranks.tolist(), model.merged.tolist()))
    )
    ids = [*symbols.tolist(), -1]
    vocab_size = len(model.surfaces)
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(ids) + 1))
    heap = []

    def lookup_merge(pos: int) -> tuple[int, int] | None:
        is_valid_pair = ids[pos] >= 0 and ids[next_pos[pos]] >= 0
        return (
            merges.get(ids[pos] * vocab_size + ids[next_pos[pos]])
            if is_valid_pair
            else None
        )

    def push_candidate(pos: int) -> None:
        if merge := lookup_merge(pos):
            heapq.heappush(heap, merge[0] << 32 | pos)

    for pos in range(len(symbols)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if (merge := lookup_merge(pos)) and merge[0] == rank:
            right = next_pos[pos]
            ids[pos], ids[right], keep_mask[right] = merge[1], -1, False
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    symbols[:] = ids[:-1]
