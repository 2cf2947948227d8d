import hashlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flatlens import settings
from flatlens.errors import MissingInputError
from flatlens.frames import create_small_dataframe
from flatlens.models import drift, preprocessing, regressor
from flatlens.models.learners import (
    GradientBoosting,
    RandomForest,
    get_candidate_learners,
)
from flatlens.models.tasks import PRICE, RENT, filter_holdout_rows, filter_training_rows
from flatlens.models.training import ListingModel, fit_model, fit_models
from flatlens.plans.inputs import load_task_listings
from flatlens.plans.sql import load_query_definitions
from flatlens.sources.scratch import checkpoint_table
from tests.building import NAN, override_spark_conf
from tests.comparing import assert_same_rows, column, physical_plan, run_sql

TOY_TASK = replace(RENT, target="y", numeric=("x",), categorical=("kind",))
TOY_SCHEMA = "id string, x double, kind string, y double"

# Small ensembles keep these tests fast. They differ from the defaults only in hyperparameter values.
SMALL_FOREST = RandomForest(trees=7, depth=10, grove_size=4)
SHORT_BOOSTING = GradientBoosting(rounds=10)


def digest(listing_id):
    return hashlib.md5(f"42:{listing_id}".encode()).hexdigest()


def clean_frame(task, data_dir):
    pdf = pd.DataFrame(run_sql(load_query_definitions()[task.table], data_dir))
    pdf["share"] = [int(digest(listing_id)[:8], 16) / 2**32 for listing_id in pdf["id"]]
    return pdf.assign(split=np.where(pdf["share"] < 0.2, "holdout", "train"))


def encode_features(pdf, train_pdf, task):
    """Compute the reference feature matrix with pandas."""
    matrix = pdf[["id", "split", task.target]].copy()
    for name in task.numeric:
        median = train_pdf[name].astype(float).median()
        imputed = train_pdf[name].astype(float).fillna(median)
        matrix[name] = (pdf[name].astype(float).fillna(median) - imputed.mean()) / (
            imputed.std(ddof=0) or 1
        )
    for name in task.categorical:
        indices = {
            category: index
            for index, category in enumerate(
                sorted(set(train_pdf[name].fillna("unknown")))
            )
        }
        matrix[name] = pd.Series(
            [indices.get(value) for value in pdf[name].fillna("unknown")],
            pdf.index,
            object,
        )
    return matrix


def predict_least_squares(pdf, train_pdf, task):
    matrix = encode_features(pdf, train_pdf, task)
    design = pd.get_dummies(matrix[[*task.numeric, *task.categorical]]).astype(float)
    design -= design.loc[train_pdf.index].mean()
    weights = np.linalg.lstsq(
        design.loc[train_pdf.index], train_pdf[task.target], rcond=1e-9
    )[0]
    return train_pdf[task.target].mean() + design @ weights


def test_categories_sort_by_code_point_and_unseen_values_encode_as_zeros(spark):
    categories = ["", "B", "a'\\${spark.master}", "unknown", "￮", "🏠"]
    rows = [
        ("1", x, category, 0.0)
        for x, category in zip(
            [1.0, 2.0, 3.0, 4.0, NAN, None, float("inf")], [*categories[::-1], None]
        )
    ]
    preprocessor = preprocessing.fit_preprocessing(
        create_small_dataframe(spark, rows, TOY_SCHEMA), TOY_TASK
    )
    feature_names = column(preprocessor.inputs().orderBy("position"), "feature")
    assert feature_names == [
        "numeric__x",
        *(f"categorical__kind_{category}" for category in categories),
    ]
    test_df = create_small_dataframe(
        spark,
        [("2", None, None, 0.0), ("3", 2.5 + (5 / 7) ** 0.5, "new", 0.0)],
        TOY_SCHEMA,
    )
    vectors = [
        vector.toArray() for vector in column(preprocessor.encode(test_df), "features")
    ]
    assert np.allclose(vectors, [[0, 0, 0, 0, 1, 0, 0], [1, 0, 0, 0, 0, 0, 0]])
    assert column(preprocessor.matrix(test_df), "kind_slot") == [3, None]
    assert column(
        preprocessor.matrix(create_small_dataframe(spark, rows, TOY_SCHEMA)),
        "kind_slot",
    ) == [5, 4, 3, 2, 1, 0, 3]


def test_high_cardinality_feature_indexes_every_category(spark):
    listings_df = spark.range(120_000).selectExpr(
        "id", "1.0 AS x", "format_string('%06d', id) AS kind"
    )
    with override_spark_conf(
        spark, {settings.MAX_TASK_VALUES: 100_000, settings.MAX_BROADCAST_BYTES: 0}
    ):
        features_df = preprocessing.fit_preprocessing(listings_df, TOY_TASK).matrix(
            listings_df, "id"
        )
        assert features_df.where("id = kind_slot").count() == 120_000


def test_least_squares_converges_with_thousands_of_features(spark):
    listings_df = spark.range(15_000, numPartitions=2).selectExpr(
        "string(id) AS id",
        "id % 7 AS x",
        "string(id % 5000) AS kind",
        "id % 7 * 9 + id % 5000 + id % 11 AS y",
    )
    actual_pdf = (
        fit_model(listings_df, TOY_TASK, "linear_regression")
        .predict(listings_df, "guess")
        .toPandas()
    )
    x, y = (
        actual_pdf[name] - actual_pdf.groupby("kind")[name].transform("mean")
        for name in "xy"
    )
    assert ((actual_pdf["y"] - actual_pdf["guess"]) ** 2).sum() == pytest.approx(
        y @ y - (x @ y) ** 2 / (x @ x), rel=1e-3
    )


def test_drift_is_detected_only_in_shifted_feature(spark):
    def make_listings_df(categories):
        return create_small_dataframe(
            spark,
            [
                ("1", x, category, 0.0)
                for x in (1.0, 2.0, NAN, None)
                for category in categories
            ],
            TOY_SCHEMA,
        )

    train_df = make_listings_df(["old", None])
    expected_psi = 2 * (4.5 - 0.5) / 9.5 * np.log(4.5 / 0.5).item()
    assert_same_rows(
        drift.compute_feature_drift(
            train_df, make_listings_df(["new", "unknown"]), TOY_TASK
        ).collect(),
        [("x", 8, 8, 0.0, 0.0, False), ("kind", 8, 8, 50.0, expected_psi, True)],
    )
    assert column(
        drift.compute_feature_drift(make_listings_df([]), train_df, TOY_TASK),
        "stability_index",
    ) == [None, None]


def test_default_hyperparameters():
    assert get_candidate_learners(PRICE)[2:] == [
        RandomForest(120, 18, 3, 42),
        GradientBoosting(250, 0.05, 4, 42),
    ]
    assert get_candidate_learners(RENT)[2].trees == 150


def test_each_boosting_round_shrinks_residual_by_learning_rate(spark):
    # The target sums two independent step functions: the initial stump fits the step of 100, later ones the step of 10.
    rows = [
        (str(n), float(n % 2), "ab"[n // 2 % 2], 100.0 * (n % 2) + 10 * (n // 2 % 2))
        for n in range(40)
    ]
    train_df = create_small_dataframe(spark, rows, TOY_SCHEMA)
    model = fit_model(
        train_df, TOY_TASK, GradientBoosting(rounds=3, rate=0.05, depth=1)
    )
    errors = [
        abs(row.y - row.guess) for row in model.predict(train_df, "guess").collect()
    ]
    assert errors == pytest.approx([5 * 0.95**3] * 40)
    assert model.fit.importances[0] == pytest.approx(2500 / (2500 + 25 * (1 - 0.95**6)))


def test_fit_model_rejects_empty_training_set_and_unknown_learner(spark):
    with pytest.raises(ValueError, match="no training rows"):
        fit_model(
            create_small_dataframe(spark, [], TOY_SCHEMA), TOY_TASK, "linear_regression"
        )
    with pytest.raises(ValueError, match="Unknown learner"):
        fit_model(create_small_dataframe(spark, [], TOY_SCHEMA), TOY_TASK, "tea_leaves")


@pytest.fixture(scope="module")
def rentals(spark, medium_dir):
    return load_task_listings(spark, medium_dir, RENT)


@pytest.fixture(scope="module")
def models(rentals):
    learners = ["baseline_median", "linear_regression", SMALL_FOREST, SHORT_BOOSTING]
    return {
        model.learner: model
        for model in fit_models(filter_training_rows(rentals), RENT, learners)
    }


@pytest.mark.parametrize(
    "learner",
    ["baseline_median", "linear_regression", "random_forest", "gradient_boosting"],
)
def test_save_and_load_preserves_predictions(spark, rentals, models, tmp_path, learner):
    model = models[learner]
    path = str(tmp_path / "model")
    holdout_df = filter_holdout_rows(rentals)
    with pytest.raises(MissingInputError):
        ListingModel.load(spark, path)
    model.save(spark, path)
    loaded = ListingModel.load(spark, path)
    assert loaded == model and np.array_equal(
        loaded.fit.importances, model.fit.importances
    )
    expected = column(model.predict(holdout_df, "guess"), "guess")
    assert column(loaded.predict(holdout_df, "guess"), "guess") == expected


def test_forest_is_deterministic_and_predicts_within_training_range(rentals, models):
    forest = models["random_forest"]
    train_df = filter_training_rows(rentals)
    refitted = fit_model(train_df.repartition(5), RENT, SMALL_FOREST)
    predictions = column(forest.predict(rentals, "guess"), "guess")
    rents = column(train_df, RENT.target)
    assert column(refitted.predict(rentals, "guess"), "guess") == pytest.approx(
        predictions
    )
    assert min(rents) <= min(predictions) <= max(predictions) <= max(rents)
    tree_batches = forest.fit.regressor.parts
    trees = [
        tree.toDebugString.partition("\n")[2]
        for batch in tree_batches
        for tree in batch.model.trees
    ]
    assert len(set(trees)) == SMALL_FOREST.trees


def test_forest_exceeding_memory_limit_is_scored_in_tree_batches(
    spark, rentals, tmp_path, monkeypatch
):
    def predict_holdout(model):
        return model.predict(filter_holdout_rows(rentals), "guess").select(
            "id", "guess"
        )

    with monkeypatch.context() as patch:
        patch.setattr(regressor, "MAX_NODES_IN_MEMORY", 64)
        fitted = fit_model(
            filter_training_rows(rentals), RENT, RandomForest(trees=4, depth=4)
        )
        fitted.save(spark, str(tmp_path / "model"))
        reloaded = ListingModel.load(spark, str(tmp_path / "model"))
        assert [
            batch.model
            for model in (fitted, reloaded)
            for batch in model.fit.regressor.parts
        ] == [None] * 8
        batched_predictions_df = predict_holdout(reloaded)
        assert "UDF" not in physical_plan(batched_predictions_df)
    assert_same_rows(
        batched_predictions_df.collect(), predict_holdout(fitted).collect(), tolerance=0
    )


def assert_trial_metrics(metrics, pdf, is_train, is_test, task):
    train_pdf, test_pdf = pdf[is_train], pdf[is_test]
    assert (metrics.train_rows, metrics.test_rows) == (len(train_pdf), len(test_pdf))
    assert metrics.baseline_mae_rub == pytest.approx(
        (test_pdf[task.target] - train_pdf[task.target].median()).abs().mean()
    )
    errors = (
        test_pdf[task.target] - predict_least_squares(pdf, train_pdf, task)[is_test]
    )
    assert metrics.mae_rub == pytest.approx(errors.abs().mean(), rel=0.05)
    assert metrics.mae_rub < 0.6 * metrics.baseline_mae_rub
