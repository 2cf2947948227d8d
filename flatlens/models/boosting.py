"""Train gradient-boosted regression trees on Spark with fewer data passes than tree levels.

All splits and node values come from exact histograms over the full dataset. Each pass speculatively aggregates the
nodes forecast several levels ahead, then sums their histograms to get those of the intermediate nodes. If the exact
histograms select a different split than the forecast, the nodes below it are aggregated again. A poor forecast
therefore costs extra passes (at worst one per level) but never changes the resulting tree.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from flatlens.models.bundles import (
    NodeValues,
    Path,
    bundle_blocks,
    compute_histograms,
    leaf_values,
    prepare_node_values,
    subtract_predictions,
)
from flatlens.models.growing import MAX_BINS_PER_PASS, BinnedExamples, PartialTree
from flatlens.models.trees import FeatureBins, Tree, compute_histogram
from flatlens.models.workers import freeze_gc_after_imports

# Number of trees between residual cache refreshes. In between, each pass subtracts the newer trees' predictions.
_TREES_PER_REFRESH = 8
# Each cache derives from the previous one. Periodically restart the lineage from the examples to keep recovery cheap.
_REFRESHES_PER_CHAIN = 8
_MAX_NODES_PER_PASS = 64
# Forecast limits: sample size, lookahead depth and total histogram bins cached from earlier nodes.
_FORECAST_ROWS = 60_000
_FORECAST_LEVELS = 3
_FORECAST_BINS = 2_000_000

Histograms = dict[Path, np.ndarray]


def fit_boosted_trees(
    examples: BinnedExamples, learning_rates: Sequence[float], max_depth: int
) -> tuple[list[Tree], np.ndarray]:
    """Fit one tree per learning rate to the current residuals. Return the trees and each feature's error reduction."""
    bins = examples.bins
    trees = []
    feature_gains = np.zeros(examples.bins.width)
    forecast = _Forecast(examples)
    cached_rdds = []
    num_applied = 0
    # Bundling costs as much as ten passes, so persist the bundled rows and start each lineage chain from them.
    bundled_rdd = examples.blocks.mapPartitions(bundle_blocks).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )

    def get_leaf_values_from(start: int) -> NodeValues:
        return leaf_values(bins, trees[start:])

    try:
        for tree_index, learning_rate in enumerate(learning_rates):
            if tree_index % _TREES_PER_REFRESH == 0:
                if tree_index % (_TREES_PER_REFRESH * _REFRESHES_PER_CHAIN) == 0:
                    residuals, num_applied = bundled_rdd, 0
                residuals = residuals.mapPartitions(
                    partial(
                        subtract_predictions, trees=get_leaf_values_from(num_applied)
                    )
                )
                cached_rdds.append(
                    residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                num_applied = tree_index
            partial_tree = _grow_tree(
                bins,
                max_depth,
                forecast,
                partial(
                    _aggregate_histograms,
                    cached_rdds[-1],
                    bins,
                    get_leaf_values_from(num_applied),
                ),
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            tree = partial_tree.tree({})
            trees.append(tree._replace(value=learning_rate * tree.value))
            feature_gains += learning_rate * (2 - learning_rate) * partial_tree.removed
            forecast.subtract(trees[-1])
    finally:
        for rdd in (*cached_rdds, bundled_rdd):
            rdd.unpersist()
    return trees, np.maximum(feature_gains, 0)


def _aggregate_histograms(
    residuals: RDD, bins: FeatureBins, recent_trees: NodeValues, paths: Sequence[Path]
) -> Histograms:
    bin_counts, histograms = bins.sizes, {}
    batch_size = max(1, min(_MAX_NODES_PER_PASS, MAX_BINS_PER_PASS // sum(bin_counts)))
    for start in range(0, len(paths), batch_size):
        batch = paths[start : start + batch_size]
        nodes = prepare_node_values(
            bins, [{path: node_id for node_id, path in enumerate(batch, 1)}]
        )

        def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
            freeze_gc_after_imports()
            yield compute_histograms(
                partition, bin_counts, recent_trees, nodes, len(batch)
            )

        histograms.update(
            zip(batch, residuals.mapPartitions(aggregate_partition).reduce(np.add))
        )
    return histograms


def _grow_tree(
    bins: FeatureBins,
    max_depth: int,
    forecast: "_Forecast",
    aggregate: Callable[[Sequence[Path]], Histograms],
) -> PartialTree:
    tree, histograms, pending = PartialTree(bins, max_depth), {}, {1: ()}
    while pending:
        prefetched = _prefetch_histograms(
            pending.values(), max_depth, histograms, forecast, aggregate
        )
        forecast.remember(
            {
                path: histogram
                for path, histogram in prefetched.items()
                if len(path) < max_depth - 1
            }
        )
        histograms, frontier, pending = prefetched, pending, {}
        while frontier:
            node, path = frontier.popitem()
            if path in histograms:
                frontier |= {
                    child: (*path, (*tree.splits[node], child % 2))
                    for child in tree.split(node, histograms[path])
                }
            else:
                pending[node] = path
    return tree


def _prefetch_histograms(
    paths: Iterable[Path],
    max_depth: int,
    cached: Histograms,
    forecast: "_Forecast",
    aggregate: Callable,
) -> Histograms:
    """Compute histograms for the root, or both children of ``cached`` nodes, and for their forecast descendants."""
    leaves_by_parent: dict[Path, list[Path]] = {}
    for path in paths:
        leaves_by_parent.setdefault(path[:-1], []).extend(
            forecast.ends(path, min(_FORECAST_LEVELS, max_depth - 1 - len(path)))
        )
    # Histogram subtraction: skip a cached parent's largest leaf and derive it as the parent minus the other leaves.
    largest_leaves = {
        max(leaves, key=forecast.size)
        for parent, leaves in leaves_by_parent.items()
        if parent in cached
    }
    aggregated = aggregate(
        [
            leaf
            for leaves in leaves_by_parent.values()
            for leaf in leaves
            if leaf not in largest_leaves
        ]
    )
    histograms = {}
    for parent, leaves in leaves_by_parent.items():
        for leaf in leaves:
            histogram = (
                aggregated[leaf]
                if leaf in aggregated
                else cached[parent]
                - sum(aggregated[other] for other in leaves if other != leaf)
            )
            for depth in range(len(parent), len(leaf) + 1):
                histograms[leaf[:depth]] = histograms.get(leaf[:depth], 0) + histogram
    return histograms


class _Forecast:
    """Predicts the next tree's splits from the residuals of a bounded sample of rows.

    Nodes often recur across trees. For those, the sample only estimates the change since the last exact histogram.
    """

    def __init__(self, examples: BinnedExamples):
        sample_fraction = min(1, _FORECAST_ROWS / examples.rows)

        def take_first_rows(block: tuple) -> list[np.ndarray]:
            return [
                values[: math.ceil(sample_fraction * len(values))]
                for values in (*block[1], block[2])
            ]

        *self._codes, self._residuals = map(
            np.concatenate, zip(*examples.blocks.map(take_first_rows).collect())
        )
        self._bins = examples.bins
        self._rows: dict[Path, np.ndarray] = {}
        self._sums: Histograms = {}
        self._met: dict[frozenset, tuple[np.ndarray, np.ndarray]] = {}

    def ends(self, path: Path, levels: int) -> list[Path]:
        """Return the leaves of the forecast subtree rooted at ``path``, at most ``levels`` deep."""
        if levels <= 0 or not self.size(path):
            return [path]
        stump = PartialTree(self._bins, 1)
        histogram = self._histogram(path)
        if frozenset(path) in self._met:
            counts, corrections = self._met[frozenset(path)]
            histogram = np.array([counts, corrections + counts * self._means(path)])
        stump.split(1, histogram)
        if not stump.splits:
            return [path]
        return [
            leaf
            for side in (0, 1)
            for leaf in self.ends((*path, (*stump.splits[1], side)), levels - 1)
        ]

    def size(self, path: Path) -> int:
        """Return the number of sampled rows that reach a node."""
        return len(self._reaching(path))

    def remember(self, exact_histograms: Histograms) -> None:
        """Cache counts and corrections from exact histograms, evicting the oldest entries when over the limit."""
        for path, (counts, sums) in exact_histograms.items():
            if self.size(path):
                self._met.pop(frozenset(path), None)
                self._met[frozenset(path)] = counts.copy(), sums - counts * self._means(
                    path
                )
        while len(self._met) * sum(self._bins.sizes) > _FORECAST_BINS:
            del self._met[next(iter(self._met))]

    def subtract(self, tree: Tree) -> None:
        """Subtract a tree's predictions from the sample residuals and clear the per-tree caches."""
        self._residuals -= tree.predict(self._bins, self._codes)
        self._rows, self._sums = {}, {}

    def _reaching(self, path: Path) -> np.ndarray:
        if not path:
            return np.arange(len(self._residuals))
        if path not in self._rows:
            parent_rows, (column, code, side) = self._reaching(path[:-1]), path[-1]
            right_mask = self._bins.goes_right(
                self._codes[column].take(parent_rows), column, code
            )
            self._rows[path] = parent_rows.compress(right_mask if side else ~right_mask)
        return self._rows[path]

    def _histogram(self, path: Path) -> np.ndarray:
        if path not in self._sums:
            if path and 2 * self.size(path) > self.size(path[:-1]):
                column, code, side = path[-1]
                self._sums[path] = self._histogram(path[:-1]) - self._histogram(
                    (*path[:-1], (column, code, 1 - side))
                )
            else:
                self._sums[path] = compute_histogram(
                    self._bins, self._codes, self._residuals, None, self._reaching(path)
                )
        return self._sums[path]

    def _means(self, path: Path) -> np.ndarray:
        """Return the mean residual per bin, shrunk towards the node mean for bins with few rows."""
        counts, sums = self._histogram(path)
        return (sums + sums.sum() / counts.sum()) / (counts + 1)
