"""Learners fitted together share computation and give the same results as when fitted separately."""

from unittest.mock import Mock

import pytest

from flatlens.models import growing
from flatlens.models.learners import GradientBoosting, RandomForest, fit_learners
from tests.examples import make_training_examples


def test_random_forest_and_gradient_boosting_share_feature_binning(spark, monkeypatch):
    examples = make_training_examples(spark, 3000, kinds=30)
    learners = [RandomForest(2, depth=4), GradientBoosting(rounds=2)]
    monkeypatch.setattr(growing, "_learn_bins", Mock(wraps=growing._learn_bins))
    fit_results = fit_learners(learners, examples)
    assert growing._learn_bins.call_count == 1
    for learner in learners:
        assert fit_results[learner].importances == pytest.approx(
            learner.fit(examples).importances
        )
