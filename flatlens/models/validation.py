"""Error estimates that do not rely on the single holdout set used for model selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit

from flatlens.concurrency import map_concurrently
from flatlens.frames import create_small_dataframe, union_all
from flatlens.functions.hashing import seeded_fraction
from flatlens.models.evaluation import error_measures, median_prediction
from flatlens.models.learners import GradientBoosting, Learner
from flatlens.models.tasks import Task, filter_holdout_rows, filter_training_rows
from flatlens.models.training import to_labeled_examples, fit_model
from flatlens.operators.statistics import summarize

_TRIAL_SCHEMA = """
    model string, train_rows long, test_rows long, baseline_mae_rub double, mae_rub double, rmse_rub double,
    mape_pct double
"""
_CURVE_SCHEMA = """
    round long, train_rows long, holdout_rows long, train_rmse_rub double, holdout_rmse_rub double, is_best boolean
"""


def backtest_by_year(
    listings: DataFrame, task: Task, learner: Learner | str
) -> DataFrame:
    """Run an expanding-window backtest: test on each year after the first, training only on earlier years."""
    year = col("listing_year")
    trials = {
        test_year: (year < test_year, year == test_year)
        for test_year in _collect_distinct_values(listings, year)[1:]
    }
    return _run_trials(listings, task, learner, "test_year", trials)


def cross_validate(
    listings: DataFrame, task: Task, learner: Learner | str, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return metrics per fold. All versions of a listing share a fold."""
    fold = floor(seeded_fraction(col("id")) * num_folds)
    trials = {
        test_fold: (fold != test_fold, fold == test_fold)
        for test_fold in _collect_distinct_values(listings, fold)
    }
    return _run_trials(listings, task, learner, "fold", trials)


def _collect_distinct_values(listings: DataFrame, column: Column) -> list[int]:
    """Collect the distinct values of a year or fold column in ascending order."""
    return sorted(row[0] for row in listings.select(column).distinct().collect())


def _run_trials(
    listings: DataFrame,
    task: Task,
    learner: Learner | str,
    key_col: str,
    trials: dict[int, tuple[Column, Column]],
) -> DataFrame:
    """Refit the preprocessing and model on each trial's training set, and evaluate on its test set."""
    spark = listings.sparkSession
    actual = col(task.target)

    def run_trial(trial_id: int) -> DataFrame:
        train_df, test_df = map(listings.where, trials[trial_id])
        model = fit_model(train_df, task, learner)
        train_rows, train_median = median_prediction(train_df, task)
        metrics = {
            key_col: lit(trial_id),
            "model": lit(model.learner),
            "train_rows": train_rows,
            "test_rows": count("*"),
            "baseline_mae_rub": avg(F.abs(actual - train_median)),
            **error_measures(actual, col("predicted")),
        }
        return summarize(model.predict(test_df, "predicted"), [], metrics).drop("r2")

    empty_df = create_small_dataframe(spark, [], f"{key_col} long, {_TRIAL_SCHEMA}")
    return union_all(
        [empty_df, *map_concurrently(spark, run_trial, trials, workers=5).values()]
    )


def compute_boosting_curve(
    listings: DataFrame, task: Task, learner: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Compute one model's training and holdout RMSE after each boosting round, scoring the holdout in one pass."""
    model = fit_model(filter_training_rows(listings), task, learner)
    holdout_df = filter_holdout_rows(listings)
    train_count = model.train_rows
    train_rmse = [loss**0.5 for loss in model.fit.squared_errors[1:]]
    holdout_count = holdout_df.count()
    holdout_rmse = [None] * learner.rounds
    if holdout_count:
        (ensemble,) = model.fit.regressor.parts
        losses = ensemble.model.squared_errors(
            to_labeled_examples(model.preprocessing, holdout_df, task)
        )
        holdout_rmse = [loss**0.5 for loss in losses[1:]]
    best_round = holdout_rmse.index(min(holdout_rmse)) + 1 if holdout_count else None
    points = enumerate(zip(train_rmse, holdout_rmse), 1)
    rows = [
        (round_num, train_count, holdout_count, *errors, round_num == best_round)
        for round_num, errors in points
    ]
    return create_small_dataframe(listings.sparkSession, rows, _CURVE_SCHEMA)
