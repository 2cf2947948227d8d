"""Detect benchmark items in a corpus, allowing for word substitutions, insertions and deletions.

Items and same-sized corpus windows are embedded with CGK random walks, then sampled repeatedly to produce LSH keys.
Each key collision is verified by exact edit distance, so there are no false positives. The walks are expensive, so a
trigram count filter first prunes windows that cannot match: one edit changes at most three of an item's trigrams.

Walks rarely stay aligned across many edits, so long items are indexed in segments. Any match within the item's edit
rate has a segment within that rate too. A window that collides with a segment is verified against the whole item.

The benchmark is indexed in shards of bounded size, each of which takes one pass over the corpus and no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from flatlens.frames import temp_column_name, union_all
from flatlens.llm.arrays import (
    RollingHash,
    iter_chunk_slices,
    list_array,
    list_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from flatlens.llm.columns import document_key, map_texts, sanitized_text
from flatlens.llm.edit_distance import (
    END,
    find_closest_match,
    generate_random_walks,
    estimate_repetitions,
    compute_lsh_keys,
)
from flatlens.llm.words import tokenize_lowercase, hash_words
from flatlens.operators.joins import Lookup
from flatlens.sources.scratch import staged

_NGRAM_SIZE = 3
_EDITS_PER_SEGMENT = 12
_WALK_STEPS_PER_BATCH = 1 << 21
_MATCH_FIELDS = ("item_id", "item_words", "matched_words", "edit_distance", "last_word")
_MATCHES_SCHEMA = f"array<struct<{', '.join(f'{field}: long' for field in _MATCH_FIELDS)}, shared_excerpts: array<long>>>"
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(_MATCH_FIELDS, pa.int64()) | {"shared_excerpts": pa.list_(pa.int64())}
)


class MatchConfig(NamedTuple):
    """Settings for matching benchmark items against documents.

    An item of ``n`` words matches within ``floor(edit_rate * n)`` word edits, regardless of its length. Exact copies
    are always found, and copies with the maximum number of edits are found with probability at least ``recall``.
    An exact copy of any ``excerpt_words`` consecutive words also matches, so truncated copies are still detected.
    An excerpt shared by several items, such as a prompt template, is reported for its representative, the item with
    the smallest id. Use ``trace_contamination`` and ``find_shared_excerpts`` to look up the other items.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    excerpt_words: int | None = 13
    shard_bytes: int = 2 << 20


class _WindowSpec(NamedTuple):
    """Search parameters for one window size."""

    words: int
    edits: int
    repetitions: int


class _BenchmarkIndex(NamedTuple):
    """LSH index for one benchmark shard. Each of the sorted ``keys`` maps to a pattern (an item or an excerpt).

    Each row of ``patterns`` holds the item index, start in ``symbols``, word count and maximum edits. ``key_shifts``
    holds the word offset of each key's segment within its pattern. ``shared_hashes`` holds the hash of each pattern
    that is an excerpt shared by several items, and 0 for all other patterns.
    """

    item_ids: list[int | None]
    item_words: np.ndarray
    symbols: np.ndarray
    patterns: np.ndarray
    shared_hashes: np.ndarray
    sizes: list[_WindowSpec]
    grams: np.ndarray
    keys: np.ndarray
    key_patterns: np.ndarray
    key_shifts: np.ndarray
    key_filter: np.ndarray


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``item_words``, ``matched_words`` (smaller if only an excerpt matches), the
    minimum ``edit_distance``, and the zero-based ``last_word`` of that match. Words are lowercased runs of letters and
    numbers. Null texts and texts without words never match, on either side. Duplicate documents each produce rows,
    duplicate items count once, and null ids are preserved. A shared excerpt is reported for its representative item.
    """
    return trace_contamination(documents, benchmark, config).drop("shared_excerpts")


def trace_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``find_contamination`` rows with all matched ``shared_excerpts`` that each row's item represents.

    The document also matches every item that ``find_shared_excerpts`` lists for these excerpts. Together, the two
    tables describe all document-item matches without materializing every pair produced by a common template.
    """
    return _find_matches(documents, col("doc_id"), benchmark, config)


def find_shared_excerpts(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per shared ``excerpt`` hash and ``item_id`` containing it, with its ``representative_id``."""
    occurrences = staged(
        _explode_excerpts(_deduplicate_items(benchmark), config.excerpt_words)
    )
    representatives = (
        _get_first_occurrences(occurrences)
        .filter("shared")
        .select("excerpt", col("item_id").alias("representative_id"))
    )
    return (
        occurrences.join(staged(representatives), "excerpt")
        .select("excerpt", "representative_id", "item_id")
        .distinct()
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches, leaving the remaining rows unchanged."""
    # It does not matter which item matches, so null out the ids to deduplicate items by text alone.
    join_key = temp_column_name()
    benchmark_without_ids = benchmark.withColumn("item_id", lit(None))
    contaminated_keys = (
        _find_matches(
            documents, document_key().alias(join_key), benchmark_without_ids, config
        )
        .select(join_key)
        .distinct()
    )
    return (
        Lookup(contaminated_keys, [join_key])
        .attach(documents.withColumn(join_key, document_key()), "anti")
        .drop(join_key)
    )


def _find_matches(
    documents: DataFrame, id_column: Column, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    if not (0 <= config.edit_rate <= 0.5 and 0 < config.recall < 1):
        raise ValueError(
            "The edit rate must lie between 0 and 0.5, and the recall strictly between 0 and 1."
        )
    items = staged(_items_with_excerpts(benchmark, config.excerpt_words))
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1)
        / config.shard_bytes
    )
    shard_matches = []
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = _build_index(
            *(column.combine_chunks() for column in shard_items.columns), config
        )
        matches_df = documents.select(
            id_column,
            map_texts(partial(_search, index), _MATCHES_SCHEMA).alias("matches"),
        )
        shard_matches.append(
            staged(matches_df.select(matches_df.columns[0], inline("matches")))
        )
    return union_all(shard_matches)


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    ).distinct()
    return items.select(
        document_key().alias("key"), col("doc_id").alias("item_id"), "text"
    )


def _explode_excerpts(items: DataFrame, excerpt_words: int | None) -> DataFrame:
    hashes = array().cast("array<long>")
    if excerpt_words:
        hashes = map_texts(partial(_hash_excerpts, excerpt_words), "array<long>")
    hashed_items = items.select("key", "item_id", hashes.alias("hashes"))
    return hashed_items.select(
        "key", "item_id", posexplode("hashes").alias("start", "excerpt")
    )


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each excerpt's first occurrence and whether it is ``shared`` with a later item."""
    first_occurrence = F.min(struct("key", "start", "item_id")).alias("first")
    bounds_df = occurrences.groupBy("excerpt").agg(
        first_occurrence, F.max("key").alias("last")
    )
    return bounds_df.select(
        "excerpt", "first.*", (col("first.key") != col("last")).alias("shared")
    )


def _items_with_excerpts(benchmark: DataFrame, excerpt_words: int | None) -> DataFrame:
    """Return distinct items with the starts of the ``excerpts`` first seen in each, and the ``shared`` subset."""
    items = _deduplicate_items(benchmark)
    empty_array = array().cast("array<int>")
    start_columns = {
        "excerpts": col("start"),
        "shared": when(col("shared"), col("start")),
    }
    excerpts_by_item = _get_first_occurrences(
        _explode_excerpts(items, excerpt_words)
    ).groupBy("key")
    items = items.join(
        excerpts_by_item.agg(
            *(
                collect_list(column).alias(name)
                for name, column in start_columns.items()
            )
        ),
        "key",
        "left",
    )
    return items.select(
        "item_id",
        "text",
        *(coalesce(name, empty_array).alias(name) for name in start_columns),
    )


def _hash_excerpts(excerpt_words: int, texts: pa.Array) -> pa.Array:
    """Hash every sliding window of ``excerpt_words`` words in each text that is longer than one window."""
    symbols, offsets = _texts_to_symbols(texts)
    lengths = np.diff(offsets) - 1
    counts = (lengths - excerpt_words + 1) * (lengths > excerpt_words)
    starts = concat_ranges(offsets[:-1], counts)
    return list_array(
        RollingHash(symbols).of(starts, starts + excerpt_words).view(np.int64),
        sizes_to_offsets(counts),
    )


def _texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with ``END`` after each text, and the offset of each text."""
    words = tokenize_lowercase(texts, "LMN")
    symbols = hash_words(words.vocabulary)[0][words.ids]
    return np.insert(symbols, words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


def _hash_ngrams(symbols: np.ndarray) -> np.ndarray:
    starts = np.arange(len(symbols) - _NGRAM_SIZE + 1)
    return RollingHash(symbols).of(starts, starts + _NGRAM_SIZE)


def _build_bloom_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a Bloom filter for ``_might_contain`` with a false positive rate of at most 1/16."""
    bloom_filter = np.zeros(16 << len(hashes).bit_length(), bool)
    bloom_filter[_slots(bloom_filter, hashes)] = True
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bloom_filter.take(_slots(bloom_filter, hashes))


def _slots(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)


def _allowed_edits(num_words: np.ndarray | int, edit_rate: float) -> np.ndarray:
    return np.floor(num_words * edit_rate + 1e-9).astype(np.int64)


def _split_into_segments(
    starts: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of each item's near-equal segments. Items that allow few edits are not split."""
    segment_counts = np.maximum(-(-max_edits // _EDITS_PER_SEGMENT), lengths > 0)
    item_idx = offsets_to_segment_ids(sizes_to_offsets(segment_counts))
    segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
    segment_starts, segment_stops = (
        lengths[item_idx] * boundary // segment_counts[item_idx]
        for boundary in (segment_idx, segment_idx + 1)
    )
    return starts[item_idx] + segment_starts, segment_stops - segment_starts


def _build_index(
    item_ids: pa.Array,
    texts: pa.Array,
    excerpts: pa.Array,
    shared_excerpts: pa.Array,
    config: MatchConfig,
) -> _BenchmarkIndex:
    symbols, offsets = _texts_to_symbols(texts)
    lengths, windows, repetitions_by_edits = np.diff(offsets) - 1, defaultdict(list), {}
    item_max_edits = _allowed_edits(lengths, config.edit_rate)
    segment_starts, segment_lengths = _split_into_segments(
        offsets[:-1], lengths, item_max_edits
    )
    for num_words in np.unique(segment_lengths).tolist():
        max_edits = int(_allowed_edits(num_words, config.edit_rate))
        # Calibrate on the worst case: edits are densest in the shortest item that allows this many.
        if max_edits not in repetitions_by_edits:
            repetitions_by_edits[max_edits] = estimate_repetitions(
                min(num_words, 20 * max_edits), max_edits, config.recall
            )
        windows[
            _WindowSpec(num_words, max_edits, repetitions_by_edits[max_edits])
        ].append(segment_starts[segment_lengths == num_words])
    if config.excerpt_words:
        starts = (
            offsets[offsets_to_segment_ids(list_offsets(excerpts))]
            + excerpts.flatten().to_numpy()
        )
        windows[_WindowSpec(config.excerpt_words, 0, 1)].append(starts)
    windows = {spec: np.concatenate(windows[spec]) for spec in sorted(windows)}

    keys = [np.zeros(0, np.uint64)]
    segments = [np.zeros((0, 6), np.int32)]
    for spec, starts, batch_keys in _keys(symbols, windows):
        item_idx = np.searchsorted(offsets, starts, "right") - 1
        pattern_starts, num_words, max_edits = (
            (offsets[item_idx], lengths[item_idx], item_max_edits[item_idx])
            if spec.edits
            else (starts, spec.words, 0)
        )
        keys.append(batch_keys.T.ravel())
        segments.append(
            np.transpose(
                np.broadcast_arrays(
                    item_idx,
                    pattern_starts,
                    num_words,
                    max_edits,
                    starts - pattern_starts,
                    spec.repetitions,
                )
            )
        )
    keys = np.concatenate(keys)
    segments = np.concatenate(segments, dtype=np.int32)
    patterns, segment_patterns = np.unique(segments[:, :4], axis=0, return_inverse=True)
    order = np.argsort(keys)
    key_segments = offsets_to_segment_ids(sizes_to_offsets(segments[:, 5]))[order]
    key_fields = (
        keys[order],
        segment_patterns.ravel()[key_segments],
        segments[key_segments, 4],
        _build_bloom_filter(keys),
    )
    ngram_filter = _build_bloom_filter(_hash_ngrams(symbols))

    _, starts, num_words, _ = patterns.T
    shared_starts = (
        offsets[offsets_to_segment_ids(list_offsets(shared_excerpts))]
        + shared_excerpts.flatten().to_numpy()
    )
    is_shared = (num_words == config.excerpt_words) & np.isin(starts, shared_starts)
    shared_hashes = np.where(
        is_shared, RollingHash(symbols).of(starts, starts + num_words).view(np.int64), 0
    )
    return _BenchmarkIndex(
        item_ids.to_pylist(),
        lengths,
        symbols,
        patterns,
        shared_hashes,
        list(windows),
        ngram_filter,
        *key_fields,
    )


def _keys(
    symbols: np.ndarray, windows: dict[_WindowSpec, np.ndarray]
) -> Iterator[tuple[_WindowSpec, np.ndarray, np.ndarray]]:
    """Yield (spec, starts, LSH keys) batches for windows in ascending size order, computing walks once per start."""
    starts = np.unique(np.concatenate([np.zeros(0, np.int64), *windows.values()]))
    indices_by_spec = {
        spec: np.searchsorted(starts, spec_starts)
        for spec, spec_starts in windows.items()
    }
    max_words, repetitions = np.zeros((2, len(starts)), np.int64)
    for spec, indices in indices_by_spec.items():
        max_words[indices], repetitions[indices] = spec.words, np.maximum(
            repetitions[indices], spec.repetitions
        )
    order = np.argsort(max_words, kind="stable")
    ranks = np.argsort(order)
    ranks_by_spec = {
        spec: np.sort(ranks[indices]) for spec, indices in indices_by_spec.items()
    }
    for batch_slice in iter_chunk_slices(
        sizes_to_offsets(2 * (max_words * repetitions)[order]), _WALK_STEPS_PER_BATCH
    ):
        batch_indices = order[batch_slice]
        walks = generate_random_walks(
            symbols,
            starts[batch_indices],
            int(max_words[batch_indices].max()),
            int(repetitions[batch_indices].max()),
        )
        for spec, spec_ranks in ranks_by_spec.items():
            walk_indices = (
                spec_ranks[
                    slice(
                        *np.searchsorted(
                            spec_ranks, [batch_slice.start, batch_slice.stop]
                        )
                    )
                ]
                - batch_slice.start
            )
            if len(walk_indices):
                yield spec, starts[batch_indices[walk_indices]], compute_lsh_keys(
                    symbols, walks, walk_indices, spec.words, spec.repetitions
                )


def _count_known_ngrams(index: _BenchmarkIndex, symbols: np.ndarray) -> np.ndarray:
    """Return prefix counts of trigrams that pass the index's Bloom filter, padded by the longest window size."""
    max_words = max((spec.words for spec in index.sizes), default=0)
    return sizes_to_offsets(
        np.pad(
            _might_contain(index.grams, _hash_ngrams(symbols)),
            (0, max_words + _NGRAM_SIZE),
        )
    )


def _min_required_ngrams(
    num_words: np.ndarray | int, max_edits: np.ndarray | int
) -> np.ndarray | int:
    return num_words - _NGRAM_SIZE + 1 - _NGRAM_SIZE * max_edits


def _find_candidate_windows(
    index: _BenchmarkIndex, symbols: np.ndarray, prefix_counts: np.ndarray
) -> dict[_WindowSpec, np.ndarray]:
    """Return, for each window spec, the starts of windows with enough benchmark trigrams to be a match."""
    min_ngrams = {
        spec: _min_required_ngrams(spec.words, spec.edits) for spec in index.sizes
    }
    windows = {}
    starts = np.flatnonzero(symbols != END)
    # A shorter window has no more trigrams than a longer one, so each size prunes the candidate starts for the next.
    for spec in reversed(index.sizes):
        ngram_counts = (
            prefix_counts[starts + max(spec.words - _NGRAM_SIZE + 1, 0)]
            - prefix_counts[starts]
        )
        windows[spec] = starts[ngram_counts >= min_ngrams.pop(spec)]
        starts = starts[ngram_counts >= min(min_ngrams.values(), default=0)]
    return dict(reversed(windows.items()))


def _search(index: _BenchmarkIndex, texts: pa.Array) -> pa.Array:
    symbols, offsets = _texts_to_symbols(texts)
    collisions = [np.zeros(0, np.int64)]
    prefix_counts = _count_known_ngrams(index, symbols)
    for _, starts, keys in _keys(
        symbols, _find_candidate_windows(index, symbols, prefix_counts)
    ):
        repetition_idx, window_idx = np.nonzero(_might_contain(index.key_filter, keys))
        left, right = (
            np.searchsorted(index.keys, keys[repetition_idx, window_idx], side)
            for side in ("left", "right")
        )
        hits = concat_ranges(left, right - left)
        positions = np.repeat(starts[window_idx], right - left)
        # Shift from the segment start back to the pattern start, clamped to the start of the text.
        positions = np.maximum(
            positions - index.key_shifts[hits],
            offsets[np.searchsorted(offsets, positions, "right") - 1],
        )
        collisions.append(np.unique(index.key_patterns[hits] << 32 | positions))
    pattern_ids, starts = np.divmod(np.unique(np.concatenate(collisions)), 1 << 32)

    # Adjacent windows collide with the same pattern, so merge overlapping ranges and verify each span once.
    text_idx, (_, _, num_words, max_edits) = (
        np.searchsorted(offsets, starts, "right") - 1,
        index.patterns[pattern_ids].T,
    )
    low = np.maximum(starts - 2 * max_edits, offsets[text_idx])
    high = np.minimum(starts + num_words + 2 * max_edits, offsets[text_idx + 1])
    is_span_start = (np.diff(pattern_ids, prepend=-1) != 0) | (low >= np.roll(high, 1))
    text_idx = text_idx[is_span_start]
    low = low[is_span_start]
    high = high[np.roll(is_span_start, -1)]
    pattern_ids = pattern_ids[is_span_start]
    spans = np.column_stack(
        [
            text_idx,
            low,
            high,
            index.patterns[pattern_ids],
            index.shared_hashes[pattern_ids],
        ]
    )
    has_enough_ngrams = prefix_counts[high] - prefix_counts[
        low
    ] >= _min_required_ngrams(num_words[is_span_start], max_edits[is_span_start])
    order = np.lexsort((low, -num_words[is_span_start]))

    best_matches = {}
    shared_excerpts = defaultdict(set)
    for (
        text_idx,
        low,
        high,
        item_idx,
        start,
        num_words,
        max_edits,
        shared_hash,
    ) in spans[order[has_enough_ngrams[order]]].tolist():
        best_length, best_distance, _ = best_matches.get(
            (text_idx, item_idx), (num_words, max_edits + 1, None)
        )
        if shared_hash or (num_words == best_length and best_distance):
            distance, end = find_closest_match(
                index.symbols[start : start + num_words].tolist(),
                symbols[low:high].tolist(),
            )
            if num_words == best_length and distance < best_distance:
                best_matches[text_idx, item_idx] = (
                    num_words,
                    distance,
                    low + end - offsets[text_idx],
                )
            if shared_hash and not distance:
                shared_excerpts[text_idx, item_idx].add(shared_hash)
    matches = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), match in best_matches.items():
        matches[text_idx].append(
            (
                index.item_ids[item_idx],
                index.item_words[item_idx],
                *match,
                sorted(shared_excerpts[text_idx, item_idx]),
            )
        )
    return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))
