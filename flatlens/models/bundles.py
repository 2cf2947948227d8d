"""Feature bundling for tasks that aggregate the same binned rows hundreds of times.

Correlated columns, such as district, okrug and station, have few distinct combinations. They are dictionary-encoded
into a single bundle key, so each row is aggregated once per bundle rather than once per column. Bundling is lossless:
columns whose combined cardinality is too high stay separate.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import iadd, iand, itemgetter

import numpy as np
from pyspark import cloudpickle

from flatlens.models.trees import LEAF, FeatureBins, BinCodes, Tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of blocks that share bundles as one row group, and the minimum ratio of rows to combinations in a bundle.
_BLOCKS_PER_RUN, _ROWS_PER_COMBINATION = 10, 128
# Chunks are sized to fit in the CPU cache.
_ROWS_PER_CHUNK = 2**15
# Bits per bitmask word (one bit per node), and words fetched per row in a single lookup.
_BITS, _WORDS = 16, 8
# De Bruijn multiplier: for a word with at most one bit set, the product's top five bits identify that bit, if any.
_SEQUENCE, _PLACE_BITS = 0x0F65, 5
# Maximum number of words, across all bins, in a model's lookup tables.
_MAX_BITMASK_WORDS = 4_000_000

# Identifies a node by the splits leading to it, each a (column, bin, goes right) tuple.
Path = tuple[tuple[int, int, int], ...]
# Maps each column in a bundle to its bin code for every bundle key.
Bundle = dict[int, np.ndarray]
# Per-column bitmasks of the nodes reachable from each bin, paired with the node values for each word.
NodeValues = list[tuple[dict[int, np.ndarray], list[np.ndarray]]]


def bundle_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each row group's bundles followed by its (keys, labels) chunks, all keyed by group ID."""
    while batch := list(islice(blocks, _BLOCKS_PER_RUN)):
        block_ids, codes, labels = zip(*batch)
        bundles, keys = _bundle_features(
            [np.concatenate(parts) for parts in zip(*codes)]
        )
        labels = np.concatenate(labels)
        yield block_ids[0], bundles
        for start in range(0, len(labels), _ROWS_PER_CHUNK):
            rows = slice(start, start + _ROWS_PER_CHUNK)
            yield block_ids[0], (keys[:, rows].copy(), labels[rows])


def _bundle_features(codes: BinCodes) -> tuple[list[Bundle], np.ndarray]:
    """Seed each bundle with the highest-cardinality remaining column, then greedily add the most dependent columns."""
    bin_counts = [int(column.max()) + 1 for column in codes]
    max_cardinality = len(codes[0]) // _ROWS_PER_COMBINATION
    remaining = sorted(range(len(codes)), key=bin_counts.__getitem__)
    bundles = []
    all_keys = []
    while remaining:
        seed_column = remaining.pop()
        bundle, keys, candidates = (
            {seed_column: np.arange(bin_counts[seed_column])},
            codes[seed_column].astype(np.intp),
            remaining,
        )
        while (cardinality := len(bundle[seed_column])) <= max_cardinality:
            distinct_keys = {
                column: np.flatnonzero(
                    np.bincount(keys * bin_counts[column] + codes[column])
                )
                for column in candidates
            }
            if not (
                candidates := [
                    column
                    for column in candidates
                    if len(distinct_keys[column]) <= max_cardinality
                ]
            ):
                break
            best = min(
                candidates,
                key=lambda column: math.log(
                    len(distinct_keys[column]) / cardinality, bin_counts[column] + 0.01
                ),
            )
            previous_keys, best_codes = np.divmod(distinct_keys[best], bin_counts[best])
            bundle = {
                column: values.take(previous_keys) for column, values in bundle.items()
            } | {best: best_codes}
            key_mapping = np.zeros(cardinality * bin_counts[best], np.intp)
            key_mapping[distinct_keys[best]] = np.arange(len(best_codes))
            keys = key_mapping.take(keys * bin_counts[best] + codes[best])
            remaining.remove(best)
            candidates.remove(best)
        bundles.append(
            {
                column: values.astype(codes[column].dtype)
                for column, values in bundle.items()
            }
        )
        all_keys.append(keys.astype(np.min_scalar_type(cardinality)))
    return bundles, np.stack(all_keys)


def _iter_row_groups(records: Iterable[tuple]) -> Iterator[tuple]:
    for group_id, group in groupby(records, itemgetter(0)):
        payloads = map(itemgetter(1), group)
        yield group_id, next(payloads), payloads


def prepare_node_values(
    bins: FeatureBins, trees: Iterable[Mapping[Path, float]]
) -> NodeValues:
    """Build bitmask tables for evaluating trees on bundled rows. Each tree maps disjoint nodes to their values."""
    words = [
        nodes
        for tree in trees
        for nodes in _split_into_batches(list(tree.items()), _BITS)
    ]
    # The extra trailing bin is for categories not seen in training.
    node_values = []
    all_bin_codes = [np.arange(size + 1) for size in bins.sizes]
    for batch in _split_into_batches(words, _WORDS):
        # Pad table rows to a power-of-two length, which is the fastest to copy.
        reachable = np.zeros(2 ** (len(batch) - 1).bit_length(), np.uint16)
        reachable[: len(batch)] = [2 ** len(nodes) - 1 for nodes in batch]
        split_columns = {
            column for nodes in batch for path, _ in nodes for column, _, _ in path
        } or {0}
        masks = {
            column: np.tile(reachable, (len(all_bin_codes[column]), 1))
            for column in split_columns
        }
        for word, nodes in enumerate(batch):
            for bit, (path, _) in enumerate(nodes):
                for column, code, side in path:
                    masks[column][
                        bins.goes_right(all_bin_codes[column], column, code) != side,
                        word,
                    ] &= ~np.uint16(2**bit)
        node_values.append(
            (masks, [np.array([value for _, value in nodes]) for nodes in batch])
        )
    return node_values


def leaf_values(bins: FeatureBins, trees: Iterable[Tree]) -> NodeValues:
    """Apply ``prepare_node_values`` to the leaves of complete trees."""
    return prepare_node_values(bins, (dict(_iter_leaves(tree)) for tree in trees))


def _iter_leaves(
    tree: Tree, node: int = 0, path: Path = ()
) -> Iterator[tuple[Path, float]]:
    column, code, left, value = (values[node].item() for values in tree)
    if code == LEAF:
        yield path, value
    else:
        for side in (0, 1):
            yield from _iter_leaves(tree, left + side, (*path, (column, code, side)))


def fits_in_bitmasks(bins: FeatureBins, trees: Sequence[Tree]) -> bool:
    """Return whether each tree's leaves fit in one bitmask word and the lookup tables stay within the size limit."""
    return len(trees) * sum(bins.sizes) <= _MAX_BITMASK_WORDS and all(
        len(tree.left) < 2 * _BITS for tree in trees
    )


def predict_per_tree(
    bins: FeatureBins, trees: NodeValues, codes: BinCodes
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for unbundled rows. The trees must satisfy ``fits_in_bitmasks``."""
    singleton_bundles = [
        {column: np.arange(size + 1)} for column, size in enumerate(bins.sizes)
    ]
    return _make_term_lookup(singleton_bundles, trees)(np.array(codes, np.intp))


def _split_into_batches(items: Sequence, batch_size: int) -> list[Sequence]:
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def _make_sum_lookup(
    bundles: Sequence[Bundle], trees: NodeValues
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps bundle keys to the summed values of the nodes each row reaches."""
    lookup_terms = _make_term_lookup(bundles, trees)
    return lambda keys: reduce(iadd, lookup_terms(keys)) if trees else 0


def _bit_positions(words: np.ndarray) -> np.ndarray:
    return words * np.uint16(_SEQUENCE) >> np.uint16(_BITS - _PLACE_BITS)


def _make_term_lookup(
    bundles: Sequence[Bundle], trees: NodeValues
) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    """Build a function that maps bundle keys to the value of the node each row reaches, one array per bitmask word."""
    # Indexing directly by bitmask is fastest, but those tables are too large when there are many trees.
    lookups = []
    to_index = _bit_positions if len(trees) > 1 else np.asarray
    bit_indices = to_index(2 ** np.arange(_BITS, dtype=np.uint16)).astype(np.intp)
    for masks, words in trees:
        mask_tables, value_tables = {}, [
            np.zeros(bit_indices[: len(values)].max() + 1, values.dtype)
            for values in words
        ]
        for bundle_index, bundle in enumerate(bundles):
            if split_columns := bundle.keys() & masks.keys():
                mask_tables[bundle_index] = reduce(
                    iand,
                    (masks[column].take(bundle[column], 0) for column in split_columns),
                )
        for value_table, values in zip(value_tables, words):
            value_table[bit_indices[: len(values)]] = values
        lookups.append((mask_tables, value_tables))

    def lookup_terms(keys: np.ndarray) -> Iterator[np.ndarray]:
        for mask_tables, value_tables in lookups:
            node_masks = reduce(
                iand,
                (
                    table.take(keys[bundle_index], 0)
                    for bundle_index, table in mask_tables.items()
                ),
            )
            yield from map(np.ndarray.take, value_tables, to_index(node_masks).T)

    return lookup_terms


def subtract_predictions(
    records: Iterable[tuple], trees: NodeValues
) -> Iterator[tuple]:
    """Yield bundled rows with the trees' predictions subtracted from their labels."""
    for group_id, bundles, chunks in _iter_row_groups(records):
        predict = _make_sum_lookup(bundles, trees)
        yield group_id, bundles
        for keys, labels in chunks:
            yield group_id, (keys, labels - predict(keys.astype(np.intp)))


def compute_histograms(
    records: Iterable[tuple],
    bin_counts: Sequence[int],
    trees: NodeValues,
    nodes: NodeValues,
    num_nodes: int,
) -> np.ndarray:
    """Compute per-bin row counts and residual sums after applying ``trees``, for nodes valued 1 to ``num_nodes``."""
    bin_offsets = np.cumsum([0, *bin_counts])
    # Complex numbers accumulate the count (real part) and residual (imaginary part) in a single addition.
    histograms = np.zeros(num_nodes * bin_offsets[-1], complex)
    for _, bundles, chunks in _iter_row_groups(records):
        predict = _make_sum_lookup(bundles, trees)
        assign_nodes = _make_sum_lookup(bundles, nodes)
        # A node's sums for all bundles are contiguous, so the base offset is computed only once per row.
        *bundle_offsets, stride = accumulate(
            (len(next(iter(bundle.values()))) for bundle in bundles), initial=0
        )
        sums = np.zeros(num_nodes * stride, complex)
        for keys, labels in chunks:
            node_ids = assign_nodes(keys)
            if not node_ids.all():
                rows = np.flatnonzero(node_ids > 0)
                keys = keys.take(rows, 1)
                labels = labels.take(rows)
                node_ids = node_ids.take(rows)
            keys = keys.astype(np.intp)
            stats = np.ones(len(labels), complex)
            np.subtract(labels, predict(keys), out=stats.imag)
            keys += (node_ids - 1) * stride
            for offset, indices in zip(bundle_offsets, keys):
                np.add.at(sums[offset:], indices, stats)
        for bundle, bundle_sums in zip(
            bundles, np.split(sums.reshape(num_nodes, stride), bundle_offsets[1:], 1)
        ):
            node_ids, keys = np.nonzero(bundle_sums.real > 0)
            node_offsets = node_ids * bin_offsets[-1]
            stats = bundle_sums[node_ids, keys]
            for column, codes in bundle.items():
                np.add.at(
                    histograms[bin_offsets[column] :],
                    node_offsets + codes.take(keys),
                    stats,
                )
    return np.stack(
        [
            histograms.real.reshape(num_nodes, -1),
            histograms.imag.reshape(num_nodes, -1),
        ],
        1,
    )
