"""Distributed and local tree training both pick the best split at each node, without a data pass per deep level."""

from unittest.mock import Mock

import numpy as np
import pytest

from flatlens.models import growing, trees
from flatlens.models.learners import RandomForest
from flatlens.models.trees import LEAF, FeatureBins, grow_subtree
from tests.examples import make_training_examples


def test_subtree_picks_best_valid_split_at_every_node():
    rng = np.random.default_rng(1)
    bins = FeatureBins([[*range(9)], [0.5]], [40])
    max_depth = 18
    codes = np.stack(
        [rng.integers(size, size=2000, dtype=np.uint8) for size in bins.sizes]
    )
    labels = codes.sum(0) + rng.normal(size=2000)
    weights = rng.integers(1, 3, 2000).astype(float)
    tree, gains = grow_subtree(bins, codes, labels, weights, max_depth, 3)
    predictions = tree.predict(bins, codes)
    right_masks = {
        (feature, code): codes[feature] >= code
        for feature in (0, 1)
        for code in range(10)
    }
    right_masks |= {(2, code): codes[2] == code for code in range(40)}

    def weighted_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    def assert_best_splits(node, mask, depth):
        child_masks = {
            split: (mask & ~right, mask & right)
            for split, right in right_masks.items()
            if depth < max_depth
        }
        errors = {
            split: sum(map(weighted_sse, masks))
            for split, masks in child_masks.items()
            if min(np.dot(masks, weights)) >= 3
        }
        if tree.code[node] == LEAF:
            assert not errors
            assert predictions[mask] == pytest.approx(
                np.average(labels[mask], weights=weights[mask])
            )
        else:
            split = tree.column[node], tree.code[node]
            assert errors[split] == pytest.approx(min(errors.values()))
            for offset, child_mask in enumerate(child_masks[split]):
                assert_best_splits(tree.left[node] + offset, child_mask, depth + 1)

    assert_best_splits(0, np.ones(2000, bool), 0)
    assert len(tree.left) > 256
    assert gains.sum() == pytest.approx(
        weighted_sse(np.ones(2000, bool)) - weights @ (labels - predictions) ** 2
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_training_examples(spark, 20_000, kinds=300)


def test_distributed_and_local_training_produce_same_trees(examples, monkeypatch):
    binned = growing.bin_examples(examples, 42)
    tree_batches = []
    _, codes, _ = binned.blocks.first()
    for limit in (0, 2000):
        monkeypatch.setattr(growing, "_MOST_ROWS_PER_BRANCH", limit)
        tree_batches.append(
            growing.grow_tree_batch(
                binned, [(42, 0), (42, 1)], depth=8, rows_per_leaf=3
            )
        )
    for (distributed_tree, distributed_gains), (local_tree, local_gains) in zip(
        *tree_batches, strict=True
    ):
        assert np.array_equal(
            distributed_tree.predict(binned.bins, codes),
            local_tree.predict(binned.bins, codes),
        )
        assert distributed_gains == pytest.approx(local_gains)


def test_deep_forest_does_not_run_one_job_per_level(spark, examples):
    def count_training_jobs(depth):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"forest-{depth}")
        try:
            RandomForest(trees=1, depth=depth).fit(examples)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{depth}")
        )

    assert count_training_jobs(28) - count_training_jobs(18) < 5


def test_split_search_skips_constant_features_and_low_weight_nodes(monkeypatch):
    monkeypatch.setattr(trees, "gains", Mock(wraps=trees.gains))
    bins = FeatureBins([[0.5], [0.5]], [3])
    codes = np.array([[0, 0, 0, 1, 1, 1], [1] * 6, [2] * 6], np.uint8)
    tree, _ = grow_subtree(bins, codes, np.arange(6.0), np.ones(6), 18, 3)
    assert tree.predict(bins, codes).tolist() == [1, 1, 1, 4, 4, 4]
    assert trees.gains.call_count == 1


@pytest.mark.parametrize(("rows", "tasks"), [(100, 4), (100_000, 20), (3_000_000, 200)])
def test_small_subtrees_share_tasks_evenly_and_large_ones_get_dedicated_tasks(
    rows, tasks
):
    task_by_node = growing._assign_nodes_to_tasks(
        dict.fromkeys(range(200), rows), cores=4
    )
    assert np.bincount(list(task_by_node.values())).tolist() == [200 // tasks] * tasks
