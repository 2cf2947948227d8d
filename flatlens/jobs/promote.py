"""Retrain a model on newer listings and promote it only if it outperforms the current model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from flatlens.frames import union_with_source
from flatlens.functions.numbers import round_half_even
from flatlens.models.store import ModelStore
from flatlens.models.tasks import Task, filter_holdout_rows, filter_training_rows
from flatlens.models.training import ListingModel, fit_model
from flatlens.operators.ranking import get_top_k
from flatlens.operators.statistics import summarize
from flatlens.sources.warehouse import Layer


def promote_if_better(
    store: ModelStore,
    task: Task,
    variant: str | None,
    listings_df: DataFrame,
    reports: Layer,
) -> DataFrame:
    """Compare a saved model with a candidate fitted with the same settings on the training split of clean listings.

    The saved model is the task's best model or the named variant, and is not modified. Both are evaluated on the holdout
    set, and separately on holdout rows with an ``update_id``. The candidate is promoted only if its MAE, rounded to the
    kopeck, is lower. It and the report are saved before promotion, so an interrupted run leaves a complete model active.
    """
    current = ListingModel.load(store.spark, store.path(task, variant))
    candidate = fit_model(
        filter_training_rows(listings_df), current.task, current.settings
    )
    candidate_variant = store.spare_variant(task, "candidate")
    candidate.save(store.spark, store.path(task, candidate_variant))

    models = {"current": current, "candidate": candidate}
    errors_df = union_with_source(
        "role",
        {
            role: _compute_holdout_errors(model, listings_df)
            for role, model in models.items()
        },
    )
    ranked_df = get_top_k(
        errors_df,
        len(models),
        round_half_even(col("mae_rub")),
        col("role") == "candidate",
    )
    comparison_df = reports.store(
        f"{task.name}_model_promotion",
        ranked_df.selectExpr(*errors_df.columns, "rank = 1 AS in_use"),
    )
    store.put_in_use(
        task,
        (
            candidate_variant
            if comparison_df.filter("in_use").first().role == "candidate"
            else variant
        ),
    )
    return comparison_df


def _compute_holdout_errors(model: ListingModel, listings_df: DataFrame) -> DataFrame:
    actual = col(model.task.target)
    abs_error = F.abs(actual - col("predicted"))
    metrics = {
        "model": lit(model.learner),
        "train_rows": lit(model.train_rows).cast("long"),
        "holdout_rows": count("*"),
        "feed_rows": count("update_id"),
        "baseline_mae_rub": avg(F.abs(actual - model.train_median)),
        "mae_rub": avg(abs_error),
        "feed_mae_rub": avg(when(col("update_id").isNotNull(), abs_error)),
    }
    return summarize(
        model.predict(filter_holdout_rows(listings_df), "predicted"), [], metrics
    )
