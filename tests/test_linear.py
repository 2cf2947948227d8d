"""Linear model predictions match MLlib without assembling feature vectors."""

from dataclasses import replace

import pytest

from flatlens.models import learners
from flatlens.models.tasks import RENT
from flatlens.models.training import fit_model
from tests.comparing import column, physical_plan


@pytest.mark.parametrize("numeric", [("x",), ()])
def test_predictions_match_mllib_for_missing_values_and_unseen_categories(
    spark, numeric
):
    def make_listings_df(num_categories):
        return spark.range(500, numPartitions=2).selectExpr(
            "string(id) AS id",
            "nullif(id % 7, 3) AS x",
            f"string(nullif(id % {num_categories}, 0)) AS kind",
            "string(id % 3) AS side",
            f"100 + id % 7 * 9 + id % {num_categories} + id % 3 * 1e8 + id % 11 AS y",
        )

    task = replace(RENT, target="y", numeric=numeric, categorical=("kind", "side"))
    model = fit_model(make_listings_df(20), task, "linear_regression")
    test_df = make_listings_df(25)
    expected_df = model.fit.regressor.parts[0].model.transform(
        model.preprocessing.encode(test_df)
    )
    predictions_df = model.predict(test_df, "guess")
    assert column(predictions_df, "guess") == pytest.approx(
        column(expected_df, "prediction"), rel=1e-12
    )
    assert "features" not in physical_plan(predictions_df)


@pytest.mark.parametrize(
    "label", ["1e4 + id % 7 * 90 + id % 20 * 40 + id % 3 * 500 + id % 11", "1234.5d"]
)
def test_large_dataset_is_fitted_without_per_row_feature_vectors(
    spark, monkeypatch, label
):
    listings_df = spark.range(100_000, numPartitions=3).selectExpr(
        "string(id) AS id",
        "nullif(id % 7, 3) AS x",
        "5 AS constant",
        "string(nullif(id % 20, 0)) AS kind",
        "string(id % 3) AS side",
        "'all' AS same",
        f"{label} AS y",
    )
    task = replace(
        RENT,
        target="y",
        numeric=("x", "constant"),
        categorical=("kind", "side", "same"),
    )

    def fit_and_predict():
        return column(
            fit_model(listings_df, task, "linear_regression").predict(
                listings_df.limit(500), "guess"
            ),
            "guess",
        )

    with monkeypatch.context() as patch:
        patch.setattr(learners, "assembled", None)
        actual = fit_and_predict()
    monkeypatch.setattr(learners, "condensed", learners.assembled)
    assert actual == pytest.approx(fit_and_predict(), rel=1e-6)
