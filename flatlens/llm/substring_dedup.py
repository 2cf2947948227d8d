"""Substring deduplication: remove repeated passages of a minimum length, using difference-cover anchors.

Every residue modulo a period is the difference of two members of its difference cover. Any two equal windows therefore
both reach a cover position at the same offset, less than one period from their start. A short *anchor* is hashed only
at those positions (5 of every 21 by default). Each repeated anchor is extended to the full windows around it, and only
those are compared, by 128-bit hash. Neither step generates pairs, so a passage shared by a third of the corpus costs
no more than any other.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from flatlens.frames import temp_column_name
from flatlens.llm.arrays import (
    RollingHash,
    coverage_mask,
    list_array,
    list_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    struct_array,
)
from flatlens.llm.columns import (
    document_key,
    map_texts,
    iter_text_blocks,
    text_digest,
    sanitized_text,
    with_struct_fields,
)
from flatlens.llm.words import (
    EncodedWords,
    dictionary_encode_words,
    from_utf8_bytes,
    split_on_whitespace,
    to_utf8_bytes,
    hash_words,
)
from flatlens.sources.scratch import staged

# Periods with a perfect difference cover: each difference occurs once, so no sparser cover exists for that period.
_PERIODS = (1, 3, 7, 13, 21, 31)
_MIN_ANCHOR_WORDS = 8
# Size limit of each task's cache of emitted hashes, enough for about 100 MB of text.
_MAX_CACHED_ANCHORS = 1 << 22
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"
_ANCHORS_SCHEMA = "hash long, text_no long, start int"
_WINDOWS_SCHEMA = "high long, low long, text_no long, start int"


class _WindowLayout(NamedTuple):
    window_words: int
    anchor_words: int
    period: int
    cover: tuple[int, ...]


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences cover all residues modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every word in a window that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, each word with
    its trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed_spans``. All rows are preserved: a null text
    stays null and has no words, a text shorter than a window is unchanged, and repeated rows count as duplicates of
    each other. Ids may be null or duplicated. All three passes reuse one shuffle of the texts; extra columns require a
    second shuffle.
    """
    period = max(
        size
        for size in _PERIODS
        if size == 1 or window_words - size + 1 >= _MIN_ANCHOR_WORDS
    )
    layout = _WindowLayout(
        window_words, window_words - period + 1, period, difference_cover(period)
    )
    key_col = temp_column_name()
    metadata_col = temp_column_name()
    keyed = documents.withColumn(key_col, document_key())

    # Exact duplicate texts have all their windows removed, so only one representative needs to be searched.
    digests = staged(keyed.select(key_col, text_digest().alias("digest")))
    distinct_texts = digests.groupBy("digest").agg(
        F.min(key_col).alias(key_col), count("*").alias("copies")
    )
    distinct_texts = staged(
        distinct_texts.withColumn("text_no", monotonically_increasing_id())
    )
    text_nos = distinct_texts.select(key_col, "text_no")
    duplicates = (
        digests.join(distinct_texts.filter("copies > 1"), "digest", "semi")
        .selectExpr(key_col, "true AS is_copy")
        .distinct()
    )

    def hash_texts(metadata: DataFrame, hash_fn: Callable, schema: str) -> DataFrame:
        # Select ``doc_id`` so that the rows match those of the final pass and Spark can reuse the shuffle.
        texts = keyed.join(metadata, key_col).select(
            "doc_id", sanitized_text().alias("text"), metadata_col, key_col
        )
        # Text order determines which anchors keep their hash, so it must be deterministic across task retries.
        sorted_texts = texts.sortWithinPartitions(key_col).drop(key_col)
        return sorted_texts.mapInArrow(
            partial(_map_blocks, partial(hash_fn, layout)), schema
        )

    def collect_starts_by_text(positions: DataFrame, output_col: str) -> DataFrame:
        # A text's positions are spread across all partitions, so map-side aggregation would not shrink the shuffle.
        repartitioned = positions.select("text_no", "start").repartition("text_no")
        return repartitioned.groupBy("text_no").agg(
            collect_list("start").alias(output_col)
        )

    def pack_metadata(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(key_col, struct(*columns).alias(metadata_col))

    anchor_hashes = hash_texts(
        pack_metadata(text_nos, "text_no"), _hash_anchors, _ANCHORS_SCHEMA
    )
    anchor_hashes = anchor_hashes.withColumn(
        "equals", count("*").over(Window.partitionBy("hash"))
    )
    repeated_anchors = collect_starts_by_text(
        anchor_hashes.filter("hash = text_no OR equals > 1"), "anchors"
    ).join(text_nos, "text_no")

    windows = hash_texts(
        pack_metadata(repeated_anchors, "text_no", "anchors"),
        _hash_windows,
        _WINDOWS_SCHEMA,
    ).groupBy("high", "low")
    window_counts = windows.agg(
        count("*").alias("equals"),
        *(F.max(name).alias(name) for name in ("text_no", "start"))
    )
    # Most windows around a repeated anchor are also repeated, so join only the unique ones back to their texts.
    candidates = repeated_anchors.join(
        collect_starts_by_text(window_counts.filter("equals = 1"), "unique"),
        "text_no",
        "left",
    )
    removal_metadata = pack_metadata(
        candidates.join(duplicates, key_col, "full"), "anchors", "unique", "is_copy"
    )
    result_struct = map_texts(
        partial(_remove_windows, layout),
        _RESULT_SCHEMA,
        col(metadata_col),
        isnull("text"),
    )
    return with_struct_fields(
        keyed.join(removal_metadata.hint("shuffle_hash"), key_col, "left"),
        result_struct,
    ).drop(key_col, metadata_col)


def flag_seen_twice(
    hashes: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag hashes with at least two earlier occurrences across ``hashes`` and the sorted array ``seen``.

    Returns the flags and a copy of ``seen`` with the unflagged hashes inserted.
    """
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    is_redundant = np.zeros(len(hashes), bool)
    positions = np.searchsorted(seen, sorted_hashes)
    seen_counts = np.searchsorted(seen, sorted_hashes, "right") - positions
    is_needed = (
        seen_counts
        + np.arange(len(sorted_hashes))
        - np.searchsorted(sorted_hashes, sorted_hashes)
        < 2
    )
    is_redundant[order] = ~is_needed
    return is_redundant, np.insert(seen, positions[is_needed], sorted_hashes[is_needed])


def _map_blocks(
    hash_fn: Callable[..., Iterator[dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[block].columns
        for batch in batches
        for block in iter_text_blocks(batch["text"])
    )
    encoded_blocks = (
        (dictionary_encode_words(split_on_whitespace(texts)), *metadata.flatten())
        for _, texts, metadata in blocks
    )
    return map(pa.record_batch, hash_fn(encoded_blocks))


def _hash_anchors(
    layout: _WindowLayout, blocks: Iterable[tuple[EncodedWords, pa.Array]]
) -> Iterator[dict]:
    """Hash the anchors at the difference-cover positions.

    Two equal hashes are enough to identify a repeated anchor. Later occurrences in the same task emit their
    ``text_no`` instead of the hash, which avoids skew when most texts share a passage.
    """
    seen = np.zeros(0, np.uint64)
    for words, text_nos in blocks:
        text_idx = offsets_to_segment_ids(words.offsets)
        start = np.arange(len(text_idx)) - words.offsets[text_idx]
        n_words = np.diff(words.offsets)[text_idx]
        in_cover = np.isin(np.arange(layout.period), layout.cover)[
            start % layout.period
        ]
        positions = np.flatnonzero(
            in_cover
            & (n_words >= layout.window_words)
            & (start + layout.anchor_words <= n_words)
        )
        hashes = RollingHash(hash_words(words.vocabulary)[0][words.ids]).of(
            positions, positions + layout.anchor_words
        )
        is_redundant, seen = flag_seen_twice(
            hashes, seen if len(seen) < _MAX_CACHED_ANCHORS else seen[:0]
        )
        text_no = text_nos.to_numpy()[text_idx[positions]]
        start = start[positions].astype(np.int32)
        yield {
            "hash": np.where(is_redundant, text_no, hashes.view(np.int64)),
            "text_no": text_no,
            "start": start,
        }


def _hash_windows(
    layout: _WindowLayout, blocks: Iterable[tuple[EncodedWords, pa.Array, pa.Array]]
) -> Iterator[dict]:
    for words, text_nos, anchors in blocks:
        positions = np.flatnonzero(
            _mark_anchored_windows(layout, anchors, words.offsets)
        )
        text_idx, stops = (
            offsets_to_segment_ids(words.offsets)[positions],
            positions + layout.window_words,
        )
        hash_lanes = hash_words(words.vocabulary)
        high, low = (
            RollingHash(lane[words.ids]).of(positions, stops).view(np.int64)
            for lane in hash_lanes
        )
        start = (positions - words.offsets[text_idx]).astype(np.int32)
        yield {
            "high": high,
            "low": low,
            "text_no": text_nos.to_numpy()[text_idx],
            "start": start,
        }


def _to_block_positions(
    starts: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text lists of word positions to text indexes and block-relative positions."""
    text_idx = offsets_to_segment_ids(list_offsets(starts))
    return text_idx, offsets[text_idx] + starts.flatten().to_numpy()


def _mark_anchored_windows(
    layout: _WindowLayout, anchors: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that start a window containing an anchor."""
    text_idx, positions = _to_block_positions(anchors, offsets)
    first_start = np.maximum(positions - layout.period + 1, offsets[text_idx])
    last_start = np.minimum(positions, offsets[text_idx + 1] - layout.window_words)
    return coverage_mask(first_start, last_start + 1, offsets[-1])


def _remove_windows(
    layout: _WindowLayout,
    texts: pa.Array,
    removal_metadata: pa.Array,
    is_null: pa.Array,
) -> pa.Array:
    spans, text_stops, (anchors, unique_starts, is_copy) = (
        split_on_whitespace(texts),
        to_utf8_bytes(texts)[1][1:],
        removal_metadata.flatten(),
    )
    text_idx = offsets_to_segment_ids(spans.offsets)
    is_window_start = _mark_anchored_windows(layout, anchors, spans.offsets)
    is_window_start[_to_block_positions(unique_starts, spans.offsets)[1]] = False
    starts = np.flatnonzero(is_window_start)
    n_words = np.diff(spans.offsets)
    remove_whole_text = is_copy.is_valid().to_numpy(zero_copy_only=False) & (
        n_words >= layout.window_words
    )
    is_removed = (
        coverage_mask(starts, starts + layout.window_words, len(text_idx))
        | remove_whole_text[text_idx]
    )

    boundaries = np.flatnonzero(
        np.diff(is_removed * (text_idx + 1), prepend=0, append=0)
    )
    run_starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    run_stops = boundaries[1:][is_removed[boundaries[:-1]]]
    byte_starts = spans.starts[run_starts]
    byte_stops = np.minimum(
        np.append(spans.starts, len(spans.data))[run_stops],
        text_stops[text_idx[run_starts]],
    )
    run_offsets = np.searchsorted(run_starts, spans.offsets)
    retained_ranges = zip(
        [0, *byte_stops.tolist()], [*byte_starts.tolist(), len(spans.data)]
    )
    retained_bytes = np.concatenate(
        [spans.data[start:end] for start, end in retained_ranges]
    )
    cleaned = from_utf8_bytes(
        retained_bytes,
        np.append(0, text_stops)
        - sizes_to_offsets(byte_stops - byte_starts)[run_offsets],
    )
    removed_spans = struct_array(
        first_word=run_starts - spans.offsets[text_idx[run_starts]],
        n_words=run_stops - run_starts,
    )
    return struct_array(
        text=pc.if_else(is_null, None, cleaned.cast(pa.string())),
        n_words=n_words,
        n_removed=np.bincount(text_idx[is_removed], minlength=len(texts)),
        removed_spans=list_array(removed_spans, run_offsets),
    )
