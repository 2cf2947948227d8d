"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated first, so exact duplicates add no cost. The trie is then partitioned into sub-tries that
fit in one task: two fingerprints within Hamming distance ``k`` match in at least one of any ``k + 1`` parts, so each
part is used in turn as the trie prefix. Oversized sub-tries are split again on their remaining bits, losing no edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
)

from flatlens.frames import create_small_dataframe, temp_column_name, union_all
from flatlens.llm.arrays import iter_chunk_slices, list_offsets, offsets_to_segment_ids
from flatlens.llm.columns import document_key, map_texts
from flatlens.llm.components import connected_components
from flatlens.llm.words import as_bytes
from flatlens.sources.scratch import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_LEAVES = 2000
_HASH_SEED = 42
_LEAVES_PER_BATCH = 20_000
_NODE_PAIRS_AT_ONCE = 200_000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms a single shingle.
    A null text or one without words has fingerprint zero.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    return map_texts(
        lambda texts: pa.array(
            np.frombuffer(b"".join(map(compute_simhash, as_bytes(texts))), np.int64)
        ),
        "long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts are matched like
    any others. Duplicate rows are preserved. A row with a null id still connects others, but never supplies the
    component id.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    with_roots = staged(_with_component_roots(fingerprints, max_distance))
    component_ids = staged(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id, nulls last."""
    key_col = temp_column_name()
    fingerprints = documents.select(
        document_key().alias(key_col), fingerprint(shingle_words).alias("fingerprint")
    )
    representatives = (
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min(key_col).alias(key_col))
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(representatives.select(key_col), key_col, "semi").drop(
        key_col
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    Each sub-trie emits one edge per non-root leaf of a component, however densely its leaves are connected.
    """
    subtries = _partition_into_subtries(
        fingerprints.select("fingerprint").distinct(),
        max_distance,
        max(max_leaves, 2**max_distance),
    )
    return subtries.mapInArrow(partial(_link_leaves, max_distance), "a long, b long")


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = staged(fingerprints)
    roots = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return the ``leaves`` of each sub-trie of size 2 to ``max_leaves``. They match on the bits of its ``mask``."""
    spark = fingerprints.sparkSession
    subtrie_keys = ["mask", "path"]
    parts = max_distance + 1
    within_limit = []
    members = fingerprints.withColumn(
        "mask", explode(lit(_extend_mask(0, parts)).cast("array<long>"))
    )
    while True:
        members = members.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS path"
        )
        oversized = staged(
            members.groupBy(*subtrie_keys).count().filter(col("count") > max_leaves)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        within_limit.append(
            members.join(oversized, subtrie_keys, "anti") if masks else members
        )
        if not masks:
            break
        mask_splits = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, parts)
        ]
        pending = staged(
            members.join(oversized, subtrie_keys, "semi").selectExpr(
                "fingerprint", "mask AS parent"
            )
        )
        members = pending.join(
            broadcast(
                create_small_dataframe(spark, mask_splits, "parent long, mask long")
            ),
            "parent",
        )
    subtries = (
        union_all(within_limit)
        .groupBy(*subtrie_keys)
        .agg(collect_set("fingerprint").alias("leaves"))
    )
    return subtries.filter(size("leaves") > 1).select("leaves")


def _extend_mask(mask: int, parts: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``parts`` groups and return the mask extended by each, as signed longs."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask | sum(unset_bits[part::parts]) for part in range(parts)]


def _link_leaves(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            list_offsets(batch["leaves"]), _LEAVES_PER_BATCH
        ):
            subtries = batch["leaves"][chunk]
            leaves = subtries.flatten().to_numpy()
            offsets = list_offsets(subtries)
            leaves = leaves[np.lexsort((leaves, offsets_to_segment_ids(offsets)))]
            roots = np.arange(len(leaves))
            # Flip the sign bit so that the signed sort order matches the bit-string order.
            for left, right in trie_self_join(
                leaves ^ np.int64(-(2**63)), offsets, max_distance
            ):
                roots = _union_components(roots, left, right)
            is_non_root = roots != np.arange(len(leaves))
            yield pa.record_batch(
                {"a": leaves[roots[is_non_root]], "b": leaves[is_non_root]}
            )


def trie_self_join(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for leaves of the same trie that differ in at most ``max_distance`` bits.

    Each trie's leaves must be distinct and sorted as bit strings, so that a node is a range of leaves. Node pairs are
    traversed from (root, root). Their distance grows by one whenever they take different branches, and they are pruned
    once it exceeds ``max_distance``.
    """
    cumulative_ones = np.zeros((64, len(leaves) + 1), np.int32)
    for depth in range(64):
        np.cumsum((leaves >> (63 - depth)) & 1, out=cumulative_ones[depth, 1:])
    starts, stops = offsets[:-1], offsets[1:]
    stack = [
        (0, np.array([starts, stops, starts, stops, np.zeros_like(starts)], np.int32))
    ]
    while stack:
        depth, (a_start, a_stop, b_start, b_stop, distances) = stack.pop()
        if depth == 64:
            yield a_start, b_start
            continue
        a_split = (
            a_stop - cumulative_ones[depth, a_stop] + cumulative_ones[depth, a_start]
        )
        b_split = (
            b_stop - cumulative_ones[depth, b_stop] + cumulative_ones[depth, b_start]
        )
        pairs = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distances],
                [a_split, a_stop, b_split, b_stop, distances],
                [a_start, a_split, b_split, b_stop, distances + 1],
                [a_split, a_stop, b_start, b_split, distances + 1],
            ]
        )
        a_start, a_stop, b_start, b_stop, distances = pairs
        # The last condition drops leaf self-pairs and symmetric duplicates.
        pairs = pairs[
            :,
            (distances <= max_distance)
            & (a_start < a_stop)
            & (b_start < b_stop)
            & (a_start + 1 < b_stop),
        ]
        for batch_start in range(0, pairs.shape[1], _NODE_PAIRS_AT_ONCE):
            stack.append(
                (depth + 1, pairs[:, batch_start : batch_start + _NODE_PAIRS_AT_ONCE])
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs and return each leaf's root, the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
