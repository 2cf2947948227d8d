"""Test that model fitting does not rescan the training data for statistics an earlier pass can provide."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from flatlens.models import preprocessing
from flatlens.models.learners import GradientBoosting
from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN
from flatlens.models.tasks import RENT
from flatlens.models.training import fit_model
from flatlens.operators import distributions
from tests.comparing import physical_plan

TASK = replace(RENT, target="y", numeric=("x",), categorical=("kind",))


@pytest.fixture
def listings(spark):
    return spark.range(100, numPartitions=2).selectExpr(
        "string(id) AS id",
        "id % 7 AS x",
        "string(id % 3) AS kind",
        "nullif(id % 10, 9) AS y",
    )


def test_target_and_feature_statistics_are_computed_in_one_pass(listings, monkeypatch):
    monkeypatch.setattr(distributions, "_count", Mock(wraps=distributions._count))
    model = fit_model(listings, TASK, "linear_regression")
    assert (model.train_rows, model.train_median, list(model.preprocessing.scaled)) == (
        90,
        4,
        ["x"],
    )
    assert distributions._count.call_count == 1


def test_encoded_examples_are_not_counted_again(listings, monkeypatch):
    counted_columns = []
    original_count = type(listings).count

    def count_spy(df):
        counted_columns.extend(df.columns)
        return original_count(df)

    monkeypatch.setattr(type(listings), "count", count_spy)
    model = fit_model(listings, TASK, GradientBoosting(rounds=1))
    assert COMPACT_FEATURES_COLUMN not in counted_columns
    (mse,) = (
        model.predict(listings, "guess").selectExpr("avg(pow(y - guess, 2))").first()
    )
    assert model.fit.squared_errors[-1] == pytest.approx(mse)


def test_category_combinations_are_aggregated_before_explode(listings, monkeypatch):
    monkeypatch.setattr(preprocessing, "_numbered", Mock(wraps=preprocessing._numbered))
    df = listings.selectExpr("*", "if(x = 0, 'left', null) AS side")
    preprocessor = preprocessing.fit_preprocessing(
        df, replace(TASK, categorical=("kind", "side"))
    )
    expected_indices = {
        "kind=0": 0,
        "kind=1": 1,
        "kind=2": 2,
        "side=left": 0,
        "side=unknown": 1,
    }
    assert dict(preprocessor.vocabulary.table.collect()) == expected_indices
    plan = physical_plan(preprocessing._numbered.call_args.args[0])
    assert plan.index(") HashAggregate") < plan.index(") Generate")
