"""Train regression trees on Spark, using examples that are binned once to about one byte per feature.

The upper levels of a tree take one pass each, in which tasks aggregate their rows by node and bin. Once a node is
small enough, its rows are shuffled to a single task, which builds its subtree. Splits are chosen as in MLlib, but a
categorical feature is stored as one column, whereas MLlib would scan each of its categories for every row.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN
from flatlens.models.trees import (
    LEAF,
    NOISE_TOLERANCE,
    GAIN_TIE_FACTOR,
    FeatureBins,
    BinCodes,
    Tree,
    gains,
    grow_subtree,
    compute_histogram,
    concat_tree_chunks,
    make_row_router,
)
from flatlens.models.workers import freeze_gc_after_imports
from flatlens.sources.scratch import checkpoint_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, a numeric feature has up to 32 bins, with edges estimated from about 10,000 rows. Training uses all rows.
_MAX_BINS, _EDGE_ROWS = 32, 10_000
_MAX_ROWS_PER_BLOCK = 200_000
_MOST_ROWS_PER_BRANCH = 200_000
# Small subtrees are packed into one task up to about this many rows, summed across trees.
_BRANCH_ROWS_PER_TASK = 1_000_000
_BATCHES_PER_BLOCK = 25
# Maximum number of histogram bins, across all nodes, that a task aggregates in one pass.
MAX_BINS_PER_PASS = 500_000

# A block is a tuple of (block ID, bin codes per column, labels).
Block = tuple[tuple[int, int], BinCodes, np.ndarray]


class BinnedExamples(NamedTuple):
    """Binned examples stored in blocks. Block membership and row order depend only on the data."""

    bins: FeatureBins
    blocks: RDD
    rows: int


def bin_examples(
    examples: DataFrame, seed: int, rows: int | None = None
) -> BinnedExamples:
    """Bin the examples and partition them by ``content``, so that a seed yields the same samples on any cluster.

    ``rows`` is the row count, if already known. Computing it triggers every category lookup for every row.
    """
    rows = examples.count() if rows is None else rows
    bins = _learn_bins(examples, rows, seed)
    record_dtype = np.dtype(
        [
            (str(index), np.min_scalar_type(size))
            for index, size in enumerate(bins.sizes)
        ]
    )

    def encode_batches(batches):
        for batch in batches:
            records = pa.py_buffer(
                np.rec.fromarrays(
                    bins.codes(batch[COMPACT_FEATURES_COLUMN]), record_dtype
                ).tobytes()
            )
            codes = pa.Array.from_buffers(
                pa.binary(record_dtype.itemsize), len(batch), [None, records]
            ).cast(pa.binary())
            yield pa.record_batch(
                {"content": batch["content"], "codes": codes, "label": batch["label"]}
            )

    def serialize_blocks(batches):
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(block_batches)
            codes = b"".join(table["codes"].to_numpy())
            labels = table["label"].to_numpy().tobytes()
            yield pa.record_batch({"codes": [codes], "labels": [labels]})

    def deserialize_blocks(partition_id, serialized_blocks):
        for block_index, (codes, labels) in enumerate(serialized_blocks):
            records = np.frombuffer(codes, record_dtype)
            yield (partition_id, block_index), [
                records[name].copy() for name in record_dtype.names
            ], np.frombuffer(labels)

    # Each pass has a cost per block and a cost per row within a block; the square root balances the two.
    num_partitions = max(
        math.isqrt(rows // 4000), math.ceil(rows / _MAX_ROWS_PER_BLOCK)
    )
    encoded_df = examples.select(
        "content", COMPACT_FEATURES_COLUMN, "label"
    ).mapInArrow(encode_batches, "content long, codes binary, label double")
    sorted_df = encoded_df.repartition(num_partitions, "content").sortWithinPartitions(
        "content"
    )
    serialized_df = checkpoint_table(
        sorted_df.mapInArrow(serialize_blocks, "codes binary, labels binary")
    )
    blocks = serialized_df.rdd.mapPartitionsWithIndex(deserialize_blocks).coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    return BinnedExamples(bins, blocks, rows)


def _learn_bins(examples: DataFrame, rows: int, seed: int) -> FeatureBins:
    category_sizes = examples.schema[COMPACT_FEATURES_COLUMN].metadata["categories"]
    columns = np.array(_sample_inputs(examples, seed, 2 * _EDGE_ROWS / rows)).T
    numeric_columns = columns[: len(columns) - len(category_sizes)]
    return FeatureBins(
        [
            _compute_bin_edges(values, min(_MAX_BINS, rows))
            for values in numeric_columns
        ],
        category_sizes,
    )


def _sample_inputs(
    examples: DataFrame, seed: int, fraction: float
) -> list[list[float]]:
    """Return the features of the rows with the lowest hashes.

    Only a ``fraction`` of the rows is encoded and sorted. If that yields too few, retry with a larger fraction.
    """
    row_hash = xxhash64("content", lit(seed))
    candidates_df = (
        examples
        if fraction >= 1
        else examples.filter(row_hash < int(fraction * 2**64) - 2**63)
    )
    sample = [
        row[COMPACT_FEATURES_COLUMN]
        for row in candidates_df.select("content", COMPACT_FEATURES_COLUMN)
        .orderBy(row_hash)
        .limit(_EDGE_ROWS)
        .collect()
    ]
    return (
        sample
        if fraction >= 1 or len(sample) == _EDGE_ROWS
        else _sample_inputs(examples, seed, 8 * fraction)
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values: all if they fit, else those closest to equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    cumulative_counts = counts.cumsum().tolist()
    if len(midpoints) < bins:
        return midpoints
    edges: list[float] = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * len(values) / bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return edges


@dataclass
class PartialTree:
    """The upper levels of a tree during training.

    A node with at most its level's ``branch_rows`` rows is added to ``unfinished`` and grown later as a subtree.
    """

    bins: FeatureBins
    depth: int
    rows_per_leaf: int = 1
    branch_rows: Sequence[int] = ()

    def __post_init__(self) -> None:
        self.splits: dict[int, tuple[int, int]] = {}
        self.totals: dict[int, np.ndarray] = {}
        self.unfinished: list[int] = []
        self.removed = np.zeros(self.bins.width)

    def split(self, node: int, histogram: np.ndarray) -> list[int]:
        """Apply the node's best split, if it has any gain, and return the children that need a histogram next."""
        offsets = np.cumsum([0, *self.bins.sizes])
        num_numeric = len(self.bins.edges)
        columns = np.split(histogram, offsets[1:-1], axis=1)
        weight, label_sum = self.totals[node] = columns[0].sum(1)
        right_totals = np.hstack(
            [
                *(
                    column[:, ::-1].cumsum(1)[:, ::-1]
                    for column in columns[:num_numeric]
                ),
                *columns[num_numeric:],
            ]
        )
        split_gains = gains(
            right_totals[0],
            right_totals[1] - right_totals[0] * (label_sum / weight),
            weight,
            self.rows_per_leaf,
        )
        if (
            node >= 2**self.depth
            or split_gains.max() <= NOISE_TOLERANCE * label_sum * label_sum / weight
        ):
            return []
        best_split = (split_gains >= split_gains.max() * GAIN_TIE_FACTOR).argmax()
        column = int(np.searchsorted(offsets, best_split, "right")) - 1
        self.splits[node] = column, int(best_split - offsets[column])
        self.removed[self.bins.position(*self.splits[node])] += split_gains[best_split]
        child_totals = {
            2 * node: self.totals[node] - right_totals[:, best_split],
            2 * node + 1: right_totals[:, best_split].copy(),
        }
        self.totals |= child_totals
        splittable = [child for child in child_totals if child < 2**self.depth]
        max_subtree_rows = (
            self.branch_rows[node.bit_length()] if self.branch_rows else 0
        )
        self.unfinished += [
            child for child in splittable if child_totals[child][0] <= max_subtree_rows
        ]
        return [
            child for child in splittable if child_totals[child][0] > max_subtree_rows
        ]

    def tree(self, subtrees: dict[int, Tree]) -> Tree:
        """Assemble the full tree, given the subtree of each unfinished node."""
        node_indices = {node: index for index, node in enumerate(sorted(self.totals))}
        nodes, chunks, offset = [], [], len(node_indices)
        for node, index in node_indices.items():
            if node in self.splits:
                nodes.append((*self.splits[node], node_indices[2 * node], 0.0))
            elif node in subtrees:
                chunks.append(
                    subtrees[node]._replace(left=subtrees[node].left + offset)
                )
                nodes.append(tuple(values[0] for values in chunks[-1]))
                offset += len(chunks[-1].left)
            else:
                nodes.append(
                    (0, LEAF, index, self.totals[node][1] / self.totals[node][0])
                )
        return concat_tree_chunks([list(zip(*nodes)), *chunks])


def _grow_partial_trees(
    blocks: RDD,
    partial_trees: Sequence[PartialTree],
    sample_fn: Callable[[Block, int], tuple],
) -> None:
    """Grow the trees together, one level at a time.

    ``sample_fn`` returns a block's labels and row weights for a given tree. Weights of None mean all ones.
    """
    level_histograms = _compute_node_histograms(
        blocks,
        partial_trees,
        [(tree, 1) for tree in range(len(partial_trees))],
        sample_fn,
    )
    while level_histograms:
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        pending_splits = {}
        for (tree, node), histogram in level_histograms.items():
            if children := partial_trees[tree].split(node, histogram):
                smaller_child = min(
                    2 * node,
                    2 * node + 1,
                    key=lambda child: partial_trees[tree].totals[child][0],
                )
                pending_splits[tree, smaller_child] = histogram, children
        child_histograms = _compute_node_histograms(
            blocks, partial_trees, list(pending_splits), sample_fn
        )
        level_histograms = {
            (tree, child): (
                child_histograms[tree, smaller_child]
                if child == smaller_child
                else histogram - child_histograms[tree, smaller_child]
            )
            for (tree, smaller_child), (histogram, children) in pending_splits.items()
            for child in children
        }


def _compute_node_histograms(
    blocks: RDD,
    partial_trees: Sequence[PartialTree],
    nodes: list[tuple[int, int]],
    sample_fn: Callable,
) -> dict:
    bins = partial_trees[0].bins
    splits = [partial_tree.splits for partial_tree in partial_trees]
    histograms_by_node = {}
    nodes_per_pass = max(1, MAX_BINS_PER_PASS // sum(bins.sizes))
    for start in range(0, len(nodes), nodes_per_pass):
        node_batch = nodes[start : start + nodes_per_pass]

        def aggregate_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
            freeze_gc_after_imports()
            histograms = np.zeros((len(node_batch), 2, sum(bins.sizes)))
            for block in partition:
                for tree, tree_nodes in groupby(
                    enumerate(node_batch), lambda item: item[1][0]
                ):
                    labels, weights = sample_fn(block, tree)
                    rows = (
                        np.arange(len(labels))
                        if weights is None
                        else np.flatnonzero(weights > 0)
                    )
                    get_node_rows = make_row_router(bins, block[1], splits[tree], rows)
                    for index, (_, node) in tree_nodes:
                        histograms[index] += compute_histogram(
                            bins, block[1], labels, weights, get_node_rows(node)
                        )
            yield histograms

        histograms_by_node.update(
            zip(node_batch, blocks.mapPartitions(aggregate_partition).reduce(np.add))
        )
    return histograms_by_node


def grow_tree_batch(
    examples: BinnedExamples,
    seeds: Sequence[Sequence[int]],
    depth: int,
    rows_per_leaf: int,
) -> list[tuple[Tree, np.ndarray]]:
    """Grow one tree per seed on a bootstrap sample and return each with its squared error reduction per feature."""
    bins, blocks, rows = examples
    # Bootstrap counts follow a Poisson distribution. A lookup table is faster than sampling it directly.
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_table = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)

    def draw_bootstrap_sample(block: Block, tree: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([*seeds[tree], *block[0]])
        weights = poisson_table[:0]
        while not weights.any():
            weights = poisson_table.take(
                rng.integers(2**16, size=len(block[2]), dtype=np.uint16)
            )
        return block[2], weights

    # Small subtrees keep all cores busy, but skewed splits barely shrink a node, so the limit grows with depth.
    rows_per_core = rows // max(2, blocks.context.defaultParallelism)
    subtree_row_limits = [
        min(_MOST_ROWS_PER_BRANCH, rows_per_core << max(0, level - 4))
        for level in range(depth + 1)
    ]
    partial_trees = [
        PartialTree(bins, depth, rows_per_leaf, subtree_row_limits) for _ in seeds
    ]
    _grow_partial_trees(blocks, partial_trees, draw_bootstrap_sample)
    subtrees: list[dict[int, Tree]] = [{} for _ in seeds]
    for tree, node, arrays, feature_indices, feature_gains in _grow_subtrees(
        blocks, partial_trees, draw_bootstrap_sample
    ):
        subtrees[tree][node] = Tree(*arrays)
        partial_trees[tree].removed[feature_indices] += feature_gains
    return [
        (partial_tree.tree(subtrees.pop(0)), partial_tree.removed)
        for partial_tree in partial_trees
    ]


def _grow_subtrees(
    blocks: RDD, partial_trees: Sequence[PartialTree], sample_fn: Callable
) -> list[tuple]:
    """Shuffle each unfinished node's rows to one task and grow its subtree there.

    Trees in a forest have similar upper levels, so nodes with the same ID share a task and each row is shuffled
    only once for all of them.
    """
    bins = partial_trees[0].bins
    depth = partial_trees[0].depth
    rows_per_leaf = partial_trees[0].rows_per_leaf
    splits = [partial_tree.splits for partial_tree in partial_trees]
    trees_by_node = {}
    for tree, partial_tree in enumerate(partial_trees):
        for node in partial_tree.unfinished:
            trees_by_node.setdefault(node, []).append(tree)
    if not trees_by_node:
        return []
    node_sizes = {
        node: sum(partial_trees[tree].totals[node][0] for tree in trees)
        for node, trees in trees_by_node.items()
    }
    task_by_node = _assign_nodes_to_tasks(node_sizes, blocks.context.defaultParallelism)

    def split_block_by_node(block: Block) -> Iterator[tuple]:
        codes = np.stack(block[1])
        labels = block[2]
        weights = [sample_fn(block, tree)[1] for tree in range(len(splits))]
        routers = [
            make_row_router(bins, codes, tree_splits, np.flatnonzero(tree_weights > 0))
            for tree_splits, tree_weights in zip(splits, weights)
        ]
        row_mask = np.zeros(len(labels), bool)
        chunk_indices = np.zeros(len(labels), np.intp)
        for node, task in task_by_node.items():
            rows_by_tree = [routers[tree](node) for tree in trees_by_node[node]]
            row_mask[np.concatenate(rows_by_tree)] = True
            rows = np.flatnonzero(row_mask)
            row_mask[rows], chunk_indices[rows] = False, np.arange(len(rows))
            weight_matrix = np.zeros((len(rows_by_tree), len(rows)), np.uint8)
            for tree_weights, tree, tree_rows in zip(
                weight_matrix, trees_by_node[node], rows_by_tree
            ):
                tree_weights[chunk_indices[tree_rows]] = weights[tree][tree_rows]
            yield task, (
                node,
                block[0],
                codes.take(rows, 1),
                labels.take(rows),
                weight_matrix,
            )

    def grow_partition_subtrees(partition: Iterator[tuple]) -> Iterator[tuple]:
        freeze_gc_after_imports()
        sorted_chunks = sorted(
            (chunk for _, chunk in partition), key=lambda chunk: chunk[:2]
        )
        for node, chunks in groupby(sorted_chunks, lambda chunk: chunk[0]):
            codes, labels, weight_matrix = (
                np.concatenate(arrays, -1)
                for arrays in zip(*(chunk[2:] for chunk in chunks))
            )
            for tree, weights in zip(trees_by_node[node], weight_matrix):
                rows = np.flatnonzero(weights > 0)
                tree_sample = (
                    codes.take(rows, 1),
                    labels.take(rows),
                    weights.take(rows).astype(float),
                )
                subtree, feature_gains = grow_subtree(
                    bins, *tree_sample, depth + 1 - node.bit_length(), rows_per_leaf
                )
                yield tree, node, tuple(subtree), np.flatnonzero(
                    feature_gains
                ), feature_gains[feature_gains != 0]

    subtrees_rdd = (
        blocks.flatMap(split_block_by_node)
        .partitionBy(max(task_by_node.values()) + 1, int)
        .mapPartitions(grow_partition_subtrees)
    )
    try:
        return subtrees_rdd.collect()
    finally:
        subtrees_rdd.cleanShuffleDependencies()


def _assign_nodes_to_tasks(node_sizes: dict[int, float], cores: int) -> dict[int, int]:
    """Greedily assign each node, largest first, to the task with the fewest rows so far."""
    num_waves = math.ceil(sum(node_sizes.values()) / (cores * _BRANCH_ROWS_PER_TASK))
    task_loads = np.zeros(min(len(node_sizes), num_waves * cores))
    task_by_node = {}
    for node in sorted(node_sizes, key=node_sizes.get, reverse=True):
        task_by_node[node] = int(task_loads.argmin())
        task_loads[task_by_node[node]] += node_sizes[node]
    return task_by_node
