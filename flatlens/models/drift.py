"""Detect feature drift between training data and new listings to decide when a model needs retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ln, when

from flatlens.frames import union_all, union_with_source
from flatlens.functions.numbers import percent_of
from flatlens.models.preprocessing import (
    unpivot_categories_expr,
    select_numeric_features,
)
from flatlens.models.tasks import Task
from flatlens.operators.distributions import describe_columns

DECILES = [decile / 10 for decile in range(1, 10)]

# By the usual rule of thumb, a population stability index (PSI) above this indicates a major shift.
MAJOR_DRIFT_THRESHOLD = 0.25

# Added to every bucket count in both datasets, so a bucket missing from one has a large but finite effect.
_SMOOTHING = 0.5


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, task: Task
) -> DataFrame:
    """Compute each feature's population stability index between training and new data; null if either is empty.

    Numeric features are bucketed by training deciles, with a separate bucket for missing values, and other features
    by category. ``unseen_pct`` is the percentage of new rows in buckets that have no training rows.
    """
    stats = describe_columns(
        select_numeric_features(train_df, task), task.numeric, DECILES
    )
    edges = [
        [edge or 0.0 for edge in stats[feature].quantiles] for feature in task.numeric
    ]
    bucketed_df = union_with_source(
        "side",
        {
            "train": _bucketize_features(train_df, task, edges),
            "new": _bucketize_features(new_df, task, edges),
        },
    )
    counts_df = bucketed_df.groupBy("feature", "category").agg(
        expr("count_if(side = 'train') AS train"), expr("count_if(side = 'new') AS new")
    )

    # PSI is the sum of (p - q) * ln(p / q) over the bucket proportions. The totals inside the logarithm cancel out,
    # so they do not need to be joined back to each bucket.
    train_count = col("train") + _SMOOTHING
    new_count = col("new") + _SMOOTHING
    log_ratio = ln(new_count / train_count)
    psi = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        train_count * log_ratio
    ) / F.sum(train_count)
    drift_df = counts_df.groupBy("feature").agg(
        F.sum("train").alias("train_rows"),
        F.sum("new").alias("new_rows"),
        percent_of(expr("sum(if(train = 0, new, 0))"), F.sum("new")).alias(
            "unseen_pct"
        ),
        when((F.sum("train") > 0) & (F.sum("new") > 0), psi).alias("stability_index"),
    )
    return drift_df.withColumn(
        "has_drifted", col("stability_index") > MAJOR_DRIFT_THRESHOLD
    )


def _bucketize_features(
    listings: DataFrame, task: Task, edges: list[list[float]]
) -> DataFrame:
    """Unpivot to one (feature, category) row per listing and feature. Numeric values map to their bucket index."""
    numeric_df = select_numeric_features(listings, task).selectExpr(
        "posexplode(array(*)) AS (place, amount)"
    )
    feature_edges = lit(edges)[col("place")]
    bucket_index = sum(
        (col("amount") > feature_edges[i]).cast("int") for i in range(len(DECILES))
    )
    feature = lit(list(task.numeric))[col("place")]
    deciles_df = numeric_df.select(
        feature.alias("feature"), bucket_index.cast("string").alias("category")
    )
    return union_all([deciles_df, listings.selectExpr(unpivot_categories_expr(task))])
