"""Queries for feature preparation, training of individual models and model diagnostics.

Model reports load the model saved in ``warehouse_dir`` or fit a new one. See ``ModelContext`` for the precedence.
"""

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import run_concurrently
from flatlens.markets import RENTALS
from flatlens.models import drift, evaluation, preprocessing, validation
from flatlens.models.learners import (
    GradientBoosting,
    Learner,
    LeastSquares,
    RandomForest,
)
from flatlens.models.store import ModelStore
from flatlens.models.tasks import (
    PRICE,
    RENT,
    Task,
    filter_holdout_rows,
    filter_training_rows,
    with_split_column,
)
from flatlens.models.training import fit_model
from flatlens.operators.cleaning import filter_valid_listings
from flatlens.operators.features import add_features
from flatlens.operators.repeats import deduplicate_rows
from flatlens.plans.inputs import union_task_reports, load_task_listings
from flatlens.plans.workbench import ModelContext
from flatlens.sources.raw import read_source
from flatlens.sources.scratch import staged
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming.feed import is_upsert


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 train/holdout assignment of each clean sale and rental."""

    def assign_splits(task: Task) -> DataFrame:
        listings = with_split_column(load_task_listings(spark, data_dir, task, "id"))
        return listings.selectExpr("id", f"{task.target} AS target_rub", "split")

    return union_task_reports(spark, assign_splits)


def numeric_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, center and scale of each numeric feature."""

    def compute_statistics(task: Task) -> DataFrame:
        train = filter_training_rows(
            load_task_listings(spark, data_dir, task, "id", *task.numeric)
        )
        return preprocessing.compute_numeric_statistics(train, task)

    return union_task_reports(spark, compute_statistics)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each categorical feature, plus categories seen only in the holdout set."""

    def build_vocabulary(task: Task) -> DataFrame:
        return preprocessing.build_category_vocabulary(
            load_task_listings(spark, data_dir, task, "id", *task.categorical), task
        )

    return union_task_reports(spark, build_vocabulary)


def _build_feature_matrix(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    listings = load_task_listings(spark, data_dir, task)
    preprocessor = preprocessing.fit_preprocessing(filter_training_rows(listings), task)
    return preprocessor.matrix(with_split_column(listings), "id", "split", task.target)


def price_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price model's feature matrix for all clean sales."""
    return _build_feature_matrix(spark, data_dir, PRICE)


def rent_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rent model's feature matrix for all clean rentals."""
    return _build_feature_matrix(spark, data_dir, RENT)


def baseline_median_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and rent holdout metrics for a baseline that always predicts the training median."""
    return union_task_reports(
        spark,
        lambda task: evaluation.baseline_metrics(
            load_task_listings(spark, data_dir, task, "id"), task
        ),
    )


def _fit_save_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    task: Task,
    learner: Learner | str,
) -> DataFrame:
    """Fit a model, save it under its learner's name and score all listings. The task's best model is not replaced."""
    listings = load_task_listings(spark, data_dir, task)
    model = fit_model(filter_training_rows(listings), task, learner)
    model.save(
        spark,
        ModelStore(spark, Warehouse(spark, output_dir).folder).path(
            task, model.learner
        ),
    )
    prediction_column = f"predicted_{task.name}_rub"
    id_columns = ["id", "market_type"] if task == PRICE else ["id"]
    return model.predict(with_split_column(listings), prediction_column).select(
        *id_columns, "split", task.target, prediction_column
    )


def price_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a least-squares price model, then score all clean sales."""
    return _fit_save_predict(spark, data_dir, output_dir, PRICE, LeastSquares.name)


def price_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest | None = None,
) -> DataFrame:
    """Fit and save a random forest price model, then score all clean sales."""
    return _fit_save_predict(
        spark, data_dir, output_dir, PRICE, forest or RandomForest.name
    )


def rent_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: GradientBoosting = GradientBoosting(),
) -> DataFrame:
    """Fit and save a gradient-boosted rent model, then score all clean rentals."""
    return _fit_save_predict(spark, data_dir, output_dir, RENT, boosting)


def _residuals(context: ModelContext, task: Task) -> DataFrame:
    return evaluation.residual_report(
        context.model(task), filter_holdout_rows(context.listings(task))
    )


def price_residual_report(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the features, predicted price and residual of each holdout listing."""
    return _residuals(ModelContext(spark, data_dir, learner, warehouse_dir), PRICE)


def rent_residual_report(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the features, predicted rent and residual of each holdout listing."""
    return _residuals(ModelContext(spark, data_dir, learner, warehouse_dir), RENT)


def model_error_histograms(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build histograms of absolute holdout errors for the price and rent models."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir)

    def build_histogram(task: Task) -> DataFrame:
        errors = _residuals(context, task).select(f"abs_error_{task.unit.suffix}")
        return evaluation.error_histogram(staged(errors), task)

    return union_task_reports(spark, build_histogram)


def actual_vs_predicted_sample(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return a deterministic sample of 3,000 holdout listings per model for an actual vs. predicted plot."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir)

    def sample_predictions(task: Task) -> DataFrame:
        return evaluation.actual_vs_predicted(_residuals(context, task), task)

    return union_task_reports(spark, sample_predictions)


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank the features of the price and rent models by descending importance."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir)
    return union_task_reports(
        spark, lambda task: evaluation.feature_importance(spark, context.model(task))
    )


def price_error_by_district(
    spark: SparkSession,
    data_dir: str,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report the price model's bias and error by district. Both affect yields, which divide by predicted prices."""
    context = ModelContext(spark, data_dir, learner, warehouse_dir)
    return evaluation.errors_by_district(
        context.model(PRICE), filter_holdout_rows(context.listings(PRICE))
    )


def price_time_backtest(
    spark: SparkSession, data_dir: str, learner: Learner | str = LeastSquares.name
) -> DataFrame:
    """Backtest the price model on each year, training on the preceding years."""
    return validation.backtest_by_year(
        load_task_listings(spark, data_dir, PRICE), PRICE, learner
    )


def rent_cross_validation(
    spark: SparkSession, data_dir: str, learner: Learner | str = LeastSquares.name
) -> DataFrame:
    """Evaluate the rent model with five-fold cross-validation."""
    return validation.cross_validate(
        load_task_listings(spark, data_dir, RENT), RENT, learner
    )


def rent_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the rent model's training data and the change feed's valid listings."""
    upserts = filter_valid_listings(
        read_source(spark, data_dir, "rental_updates").filter(is_upsert()), RENTALS
    )
    rentals, incoming_listings = run_concurrently(
        spark,
        lambda: load_task_listings(spark, data_dir, RENT),
        lambda: staged(deduplicate_rows(upserts)),
    )
    return drift.compute_feature_drift(
        filter_training_rows(rentals), add_features(incoming_listings, RENTALS), RENT
    )


def rent_boosting_curve(
    spark: SparkSession, data_dir: str, boosting: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Compute the gradient-boosted rent model's training and holdout errors by number of trees."""
    return validation.compute_boosting_curve(
        load_task_listings(spark, data_dir, RENT), RENT, boosting
    )
