"""Executor-side tree routines for blocks of binned rows: node histograms, subtree growth and prediction.

A row goes right at a numeric split if its bin is at least the split bin, and at a categorical split if it matches.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors need only third-party dependencies, not flatlens itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel bin code for leaves, higher than any row's bin. A leaf is also its own left child.
LEAF = 2**31 - 1
# Gains within this ratio are ties and the earlier feature wins, so rounding error never decides a split.
GAIN_TIE_FACTOR = 1 - 1e-9
# A gain below this fraction of a node's squared labels is treated as rounding error.
NOISE_TOLERANCE = 1e-24
# Adjacent columns are aggregated in one pass as a joint histogram of at most this many bins.
_MAX_JOINT_BINS = 2048
# Up to this cardinality, evaluating every category in every node is faster than tracking the non-empty ones.
_LOW_CARDINALITY_THRESHOLD = 16

BinCodes = Sequence[np.ndarray]
Splits = Mapping[int, tuple[int, int]]


class FeatureBins(NamedTuple):
    """Upper bin edges for each numeric feature and the cardinality of each categorical feature."""

    edges: list[list[float]]
    categories: list[int]

    @property
    def sizes(self) -> list[int]:
        """The number of bins in each column."""
        return [*(len(edges) + 1 for edges in self.edges), *self.categories]

    @property
    def width(self) -> int:
        """The length of the one-hot feature vector."""
        return len(self.edges) + sum(self.categories)

    def codes(self, compact_features) -> BinCodes:
        """Convert an Arrow array of compact feature vectors to per-column bin codes."""
        values = compact_features.flatten().to_numpy().reshape(-1, len(self.sizes)).T
        column_codes = [
            *map(_count_edges_below, self.edges, values),
            *values[len(self.edges) :],
        ]
        return [
            codes.astype(np.min_scalar_type(size))
            for codes, size in zip(column_codes, self.sizes)
        ]

    def position(self, column, code):
        """Return the index in the one-hot feature vector that each split tests."""
        offsets = np.cumsum([0, *[1] * len(self.edges), *self.categories])
        return offsets[column] + code * (column >= len(self.edges))

    def goes_right(self, codes: np.ndarray, column, code) -> np.ndarray:
        """Return a mask of the rows that go right, given either a single split or one split per row."""
        if np.isscalar(column):
            return codes >= code if column < len(self.edges) else codes == code
        return (codes == code) | ((codes > code) & (column < len(self.edges)))


def _count_edges_below(edges: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Count the edges below each value. For a few dozen edges, vectorized comparison is faster than searching."""
    at_or_below = np.ascontiguousarray(values) <= np.array(edges, float)[:, None]
    return len(edges) - at_or_below.view(np.uint8).sum(
        0, dtype=np.min_scalar_type(len(edges))
    )


class Tree(NamedTuple):
    """A regression tree stored as parallel node arrays. The root is at index 0 and a right child at ``left + 1``."""

    column: np.ndarray
    code: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, bins: FeatureBins, codes: BinCodes) -> np.ndarray:
        """Return the leaf value for each row."""
        num_rows = len(codes[0])
        if len(self.left) < 256:
            return self.value.take(
                np.broadcast_to(_find_leaves(self, 0, bins, codes), num_rows)
            )
        flat_codes = np.ravel(codes)
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        while ((code := self.code.take(nodes)) != LEAF).any():
            column = self.column.take(nodes)
            right_mask = bins.goes_right(
                flat_codes.take(column.astype(np.intp) * num_rows + rows), column, code
            )
            nodes = (self.left.take(nodes) + right_mask).astype(np.intp)
        return self.value.take(nodes)

    @property
    def toDebugString(self) -> str:
        """A text dump with a header and one line per node. Named to match MLlib's tree models."""
        lines = [
            (
                f"{node}: predict {value}"
                if code == LEAF
                else f"{node}: column {column}, bin {code}, left {left}"
            )
            for node, (column, code, left, value) in enumerate(zip(*self))
        ]
        return "\n".join([f"Tree of {len(lines)} nodes", *lines])


NODE_DTYPES = ("<i2", "<i4", "<i4", "<f8")


def concat_tree_chunks(pieces: Sequence[Sequence]) -> Tree:
    """Build a tree by concatenating consecutive chunks of its node arrays."""
    return Tree(
        *(
            np.concatenate(chunks).astype(dtype)
            for chunks, dtype in zip(zip(*pieces), NODE_DTYPES)
        )
    )


def _find_leaves(
    tree: Tree, node: int, bins: FeatureBins, codes: BinCodes
) -> np.ndarray:
    """Return each row's leaf index. For small trees, testing whole columns is faster than per-row traversal."""
    column = int(tree.column[node])
    code = int(tree.code[node])
    child = int(tree.left[node])
    if code == LEAF:
        return np.array([node], np.uint8)
    left = _find_leaves(tree, child, bins, codes)
    right = _find_leaves(tree, child + 1, bins, codes)
    return left + bins.goes_right(codes[column], column, code).view(np.uint8) * (
        right - left
    )


def make_row_router(
    bins: FeatureBins, codes: BinCodes, splits: Splits, rows: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Return a function mapping a node to its rows. The root is 1; node ``n`` has children ``2n`` and ``2n + 1``."""
    node_rows, right_masks = {1: rows}, {}

    def get_node_rows(target_node: int) -> np.ndarray:
        for node in (
            target_node >> shift for shift in reversed(range(target_node.bit_length()))
        ):
            if node not in node_rows:
                parent = node // 2
                if parent not in right_masks:
                    right_masks[parent] = bins.goes_right(
                        codes[splits[parent][0]].take(node_rows[parent]),
                        *splits[parent],
                    )
                node_rows[node] = node_rows[parent].compress(
                    right_masks[parent] if node % 2 else ~right_masks[parent]
                )
        return node_rows[target_node]

    return get_node_rows


def compute_histogram(
    bins: FeatureBins,
    codes: BinCodes,
    labels: np.ndarray,
    weights: np.ndarray | None,
    rows: np.ndarray,
) -> np.ndarray:
    """Compute the total weight and weighted label sum of ``rows`` for every bin of every column."""
    if len(rows) < len(labels):
        codes, labels = [column.take(rows) for column in codes], labels.take(rows)
    if weights is not None:
        weights = weights.take(rows).astype(float)
        labels = labels * weights
    histograms = []
    columns = list(zip(codes, bins.sizes))
    while columns:
        keys, *shape = columns.pop(0)
        while columns and math.prod(shape) * columns[0][1] <= min(
            _MAX_JOINT_BINS, len(rows) // 20
        ):
            column, size = columns.pop(0)
            keys = keys.astype(np.uint16) * size + column
            shape.append(size)
        keys = keys.astype(np.intp)
        joint_hist = np.array(
            [
                np.bincount(keys, values, math.prod(shape))
                for values in (weights, labels)
            ],
            float,
        )
        for size in shape[:-1]:
            joint_hist = joint_hist.reshape(2, size, -1)
            histograms.append(joint_hist.sum(2))
            joint_hist = joint_hist.sum(1)
        histograms.append(joint_hist)
    return np.hstack(histograms)


def gains(
    side: np.ndarray, excess: np.ndarray, whole, rows_per_leaf: int
) -> np.ndarray:
    """Compute the reduction in squared error for each candidate split.

    ``side`` is one child's weight, ``excess`` its sum of residuals from the parent mean, and ``whole`` the parent's
    weight.
    """
    weight_product = side * (whole - side)
    is_valid = weight_product >= np.where(
        whole < 2 * rows_per_leaf, np.inf, rows_per_leaf * (whole - rows_per_leaf)
    )
    gain = excess * excess
    gain *= whole
    gain /= np.maximum(weight_product, 1, out=weight_product)
    gain *= is_valid
    return gain


def _sums(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, keys, values)
    return sums


def _find_best_numeric_splits(
    keys: np.ndarray,
    size: int,
    row_stats: np.ndarray,
    whole: np.ndarray,
    best_gain: np.ndarray,
    rows_per_leaf: int,
):
    """Return the nodes where a numeric feature improves on ``best_gain``, with their gains and split bins."""
    left_stats = _sums(keys, row_stats, size * len(whole)).reshape(size, -1)[:-1]
    for previous, current in zip(left_stats, left_stats[1:]):
        current += previous
    split_gains = gains(left_stats.real, left_stats.imag, whole, rows_per_leaf)
    gain = split_gains.max(0)
    improved = np.flatnonzero(gain * GAIN_TIE_FACTOR > best_gain)
    return (
        improved,
        gain[improved],
        (split_gains[:, improved] >= gain[improved] * GAIN_TIE_FACTOR).argmax(0) + 1,
    )


def _find_best_categorical_splits(
    cells: tuple,
    row_stats: np.ndarray,
    whole: np.ndarray,
    best_gain: np.ndarray,
    rows_per_leaf: int,
):
    """Return the nodes where a categorical feature improves on ``best_gain``, with their gains and categories."""
    keys, category, cell_nodes = cells
    cell_stats = _sums(keys, row_stats, len(cell_nodes))
    gain = np.zeros(len(whole))
    best_category = np.full(len(whole), LEAF)
    split_gains = gains(
        cell_stats.real, cell_stats.imag, whole.take(cell_nodes), rows_per_leaf
    )
    np.maximum.at(gain, cell_nodes, split_gains)
    threshold = np.where(
        gain * GAIN_TIE_FACTOR > best_gain, gain * GAIN_TIE_FACTOR, np.inf
    )
    improved = np.flatnonzero(threshold < np.inf)
    best_cells = np.flatnonzero(split_gains >= threshold.take(cell_nodes))
    np.minimum.at(best_category, cell_nodes[best_cells], category[best_cells])
    return improved, gain[improved], best_category[improved]


def grow_subtree(
    bins: FeatureBins,
    codes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    depth: int,
    rows_per_leaf: int,
) -> tuple[Tree, np.ndarray]:
    """Grow the subtree of a node whose rows are all in memory, and return it with the total gain per feature."""
    sizes = bins.sizes
    feature_gains = np.zeros(bins.width)
    levels = []
    nodes, level_offset, num_nodes = np.zeros(len(labels), np.intp), 0, 1
    varying_features = np.flatnonzero(codes.min(1) < codes.max(1)).tolist()
    # A cell is a (node, category) pair. High-cardinality features track only non-empty cells, so the cost does not
    # grow with vocabulary size.
    cells = {
        feature: (
            codes[feature].astype(np.intp),
            np.arange(sizes[feature]),
            np.zeros(sizes[feature], np.intp),
        )
        for feature in varying_features
        if feature >= len(bins.edges) and sizes[feature] > _LOW_CARDINALITY_THRESHOLD
    }
    while True:
        node_weights = _sums(nodes, weights, num_nodes)
        means = _sums(nodes, weights * labels, num_nodes) / node_weights
        column = np.zeros(num_nodes, np.intp)
        code = np.full(num_nodes, LEAF)
        # Many deep nodes have too little weight to split. Their rows share one trailing slot with zero weight.
        is_active = (node_weights >= 2 * rows_per_leaf) & (len(levels) < depth)
        active_nodes = np.flatnonzero(is_active)
        node_slots = np.where(is_active, is_active.cumsum() - 1, len(active_nodes))
        node_weights = np.append(node_weights[active_nodes], 0)
        row_slots = node_slots.take(nodes)
        best_gain = (
            NOISE_TOLERANCE * node_weights * np.append(means[active_nodes], 0) ** 2
        )
        # Pack each row's weight and weighted residual into a complex number so one addition accumulates both.
        row_stats = weights.astype(complex)
        np.multiply(weights, labels - means.take(nodes), out=row_stats.imag)
        for feature in varying_features if len(active_nodes) else ():
            if feature in cells:
                keys, category, cell_nodes = cells[feature]
                best_splits = _find_best_categorical_splits(
                    (keys, category, node_slots.take(cell_nodes)),
                    row_stats,
                    node_weights,
                    best_gain,
                    rows_per_leaf,
                )
            else:
                keys = codes[feature].astype(np.intp)
                keys *= len(node_weights)
                keys += row_slots
                if feature < len(bins.edges):
                    best_splits = _find_best_numeric_splits(
                        keys,
                        sizes[feature],
                        row_stats,
                        node_weights,
                        best_gain,
                        rows_per_leaf,
                    )
                else:
                    all_cells = np.indices((sizes[feature], len(node_weights))).reshape(
                        2, -1
                    )
                    best_splits = _find_best_categorical_splits(
                        (keys, *all_cells),
                        row_stats,
                        node_weights,
                        best_gain,
                        rows_per_leaf,
                    )
            improved, gain, split_code = best_splits
            (
                best_gain[improved],
                column[active_nodes[improved]],
                code[active_nodes[improved]],
            ) = (gain, feature, split_code)
        is_split = code != LEAF
        child_offsets = 2 * (is_split.cumsum() - 1)
        left = level_offset + np.where(
            is_split, num_nodes + child_offsets, np.arange(num_nodes)
        )
        levels.append((column, code, left, np.where(is_split, 0, means)))
        if not is_split.any():
            return concat_tree_chunks(levels), feature_gains
        np.add.at(
            feature_gains,
            bins.position(column[is_split], code[is_split]),
            best_gain[node_slots[is_split]],
        )

        if not is_split.all():
            rows = np.flatnonzero(is_split.take(nodes))
            codes, labels, weights, nodes = (
                values.take(rows, -1) for values in (codes, labels, weights, nodes)
            )
            cells = {
                feature: (keys.take(rows), *rest)
                for feature, (keys, *rest) in cells.items()
            }
        split_columns = column.take(nodes)
        right_mask = bins.goes_right(
            codes.take(split_columns * len(nodes) + np.arange(len(nodes))),
            split_columns,
            code.take(nodes),
        )
        for feature, (keys, category, cell_nodes) in cells.items():
            child_keys = keys + keys + right_mask
            is_used = np.zeros(2 * len(cell_nodes), bool)
            is_used[child_keys] = True
            used_keys = np.flatnonzero(is_used)
            key_map = np.zeros(len(is_used), np.intp)
            key_map[used_keys], parent_cells = np.arange(len(used_keys)), used_keys >> 1
            cells[feature] = (
                key_map.take(child_keys),
                category.take(parent_cells),
                child_offsets.take(cell_nodes.take(parent_cells)) + (used_keys & 1),
            )
        nodes, level_offset, num_nodes = (
            child_offsets.take(nodes) + right_mask,
            level_offset + num_nodes,
            2 * int(is_split.sum()),
        )
