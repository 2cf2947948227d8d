"""Shallow trees are scored with a batched lookup that exactly matches traversing each tree."""

from unittest.mock import Mock

import numpy as np
import pytest

from flatlens.models import ensemble
from flatlens.models.ensemble import Ensemble
from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN
from flatlens.models.trees import FeatureBins, Tree, grow_subtree
from tests.comparing import column

BINS = FeatureBins([[*range(9)], [0.5]], [300])
(UNSEEN,) = BINS.categories


def build_random_trees(num_rows, depths):
    """Return random binned features, their labels, one tree per depth, and each tree's predictions."""
    rng = np.random.default_rng(1)
    codes = np.stack(
        [rng.integers(size, size=num_rows, dtype=np.uint16) for size in BINS.sizes]
    )
    labels = codes[0] * codes[1] + 9.0 * (codes[2] < 3) + rng.normal(size=num_rows)
    trees = [
        grow_subtree(BINS, codes, labels, 1 + rng.random(num_rows), depth, 1)[0]
        for depth in depths
    ]
    codes[2, ::50] = UNSEEN
    return codes, labels, trees, [tree.predict(BINS, codes) for tree in trees]


@pytest.mark.parametrize("deepest", [4, 6])
def test_prediction_traverses_only_deep_trees(spark, monkeypatch, deepest):
    codes, _, trees, predictions = build_random_trees(2000, [*range(deepest + 1)] * 4)
    examples_df = spark.createDataFrame(
        [(row,) for row in codes.T.astype(float).tolist()], [COMPACT_FEATURES_COLUMN]
    )
    assert (
        column(Ensemble(BINS, trees, 3).transform(examples_df), "prediction")
        == (sum(predictions) / 3).tolist()
    )

    monkeypatch.setattr(Tree, "predict", Mock())
    list(Ensemble(BINS, trees)._by_tree(spark.sparkContext)(codes))
    assert Tree.predict.called == (deepest > 4)


def test_staged_errors_are_computed_without_traversing_shallow_trees(
    spark, monkeypatch
):
    codes, labels, trees, predictions = build_random_trees(25_000, [0, 1, 4] * 3)
    expected = np.square(labels - np.cumsum(predictions, 0)).mean(1)
    blocks_rdd = spark.sparkContext.parallelize([((0, 0), list(codes), labels)], 2)
    examples_df = spark.createDataFrame(
        zip(codes.T.astype(float).tolist(), labels.tolist()),
        [COMPACT_FEATURES_COLUMN, "label"],
    )
    monkeypatch.setattr(ensemble, "leaf_values", Mock(wraps=ensemble.leaf_values))
    assert Ensemble(BINS, trees).binned_errors(
        blocks_rdd, len(labels)
    ) == pytest.approx(expected, rel=1e-12)
    assert Ensemble(BINS, trees).squared_errors(examples_df) == pytest.approx(
        expected, rel=1e-12
    )
    assert ensemble.leaf_values.call_count == 2
