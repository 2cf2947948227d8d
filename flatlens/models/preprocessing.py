"""Convert listings to model features: impute and scale numeric columns, and one-hot encode categorical ones.

Everything is fitted on the training rows. MLlib's imputer uses an approximate median and its scaler uses the sample
standard deviation, so the statistics are computed here. Its indexer collects every category to the driver, but names
are dirty text whose cardinality grows with the data, so the vocabulary stays in a table.
"""

from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    substring_index,
    when,
)

from flatlens.concurrency import run_concurrently
from flatlens.frames import columns_of_type, create_small_dataframe, sql_string_literal
from flatlens.models.tasks import Task, is_holdout
from flatlens.operators.distributions import Distribution, describe_columns
from flatlens.operators.joins import Lookup
from flatlens.operators.ranking import with_preceding_aggregate
from flatlens.sources.scratch import checkpoint_table

UNKNOWN_CATEGORY = "unknown"
# The feature array used by tree models: the scaled numeric values, then the index of each categorical value.
COMPACT_FEATURES_COLUMN = "_compact"


def _numeric_feature_exprs(listings: DataFrame, task: Task) -> dict[str, str]:
    """Return SQL that casts each numeric feature to double. NaN and infinity would corrupt a fit, so become null."""
    float_cols = columns_of_type(listings, "float", "double")
    return {
        name: (
            f"double(if(abs({name}) < double('inf'), {name}, null))"
            if name in float_cols
            else f"double({name})"
        )
        for name in task.numeric
    }


def select_numeric_features(listings: DataFrame, task: Task, *keep: str) -> DataFrame:
    """Select the numeric features as doubles, without imputation or scaling."""
    return listings.selectExpr(
        *keep,
        *(
            f"{expression} AS {name}"
            for name, expression in _numeric_feature_exprs(listings, task).items()
        ),
    )


def _category_expr(feature: str) -> str:
    return f"coalesce({feature}, '{UNKNOWN_CATEGORY}')"


def unpivot_categories_expr(task: Task) -> str:
    """Return SQL that unpivots the categorical features into (feature, category) rows."""
    pairs = ", ".join(
        f"{sql_string_literal(feature)}, {_category_expr(feature)}"
        for feature in task.categorical
    )
    return f"stack({len(task.categorical)}, {pairs}) AS (feature, category)"


class _ScalingParams(NamedTuple):
    """Imputation and scaling parameters for one numeric feature. The defaults apply to a feature with no values."""

    missing_count: int = 0
    fill_value: float = 0.0
    mean: float = 0.0
    scale: float = 1.0


def _compute_scaling_params(stats: Distribution) -> _ScalingParams:
    """Derive the mean and scale after median imputation from the original moments, which saves a pass."""
    if not stats.count:
        return _ScalingParams(stats.nulls)
    (median,) = stats.quantiles
    non_null_fraction = stats.count / (stats.count + stats.nulls)
    shift = stats.mean - median
    variance = non_null_fraction * (
        stats.variance + (1 - non_null_fraction) * shift * shift
    )
    return _ScalingParams(
        stats.nulls, median, median + non_null_fraction * shift, variance**0.5 or 1.0
    )


def _describe_numeric_features(
    train: DataFrame, task: Task, *extra_cols: str
) -> dict[str, Distribution]:
    return describe_columns(
        select_numeric_features(train, task, *extra_cols),
        [*task.numeric, *extra_cols],
        [0.5],
    )


def _compute_scaling_by_feature(
    distributions: dict[str, Distribution],
) -> dict[str, _ScalingParams]:
    """Return the scaling parameters of each numeric feature, or an empty dict if there are no rows."""
    return {
        feature: _compute_scaling_params(stats)
        for feature, stats in distributions.items()
        if stats.count + stats.nulls
    }


def compute_numeric_statistics(train: DataFrame, task: Task) -> DataFrame:
    """Return each numeric feature's null count, median fill value, and mean and scale after imputation.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    rows = [
        (feature, *scaling)
        for feature, scaling in _compute_scaling_by_feature(
            _describe_numeric_features(train, task)
        ).items()
    ]
    schema = "feature string, missing_count long, fill_value double, mean double, scale double"
    return create_small_dataframe(train.sparkSession, rows, schema)


def build_category_vocabulary(listings: DataFrame, task: Task) -> DataFrame:
    """Return each category's train and holdout row counts and one-hot index (``slot``, null if unseen in training)."""
    unpivoted_df = listings.withColumn("held_out", is_holdout()).selectExpr(
        "held_out", unpivot_categories_expr(task)
    )
    counts_df = unpivoted_df.groupBy("feature", "category").agg(
        expr("count_if(NOT held_out) AS train_rows"),
        expr("count_if(held_out) AS holdout_rows"),
    )
    seen_in_train = col("train_rows") > 0
    indexed_df = _numbered(counts_df.withColumn("slot", seen_in_train.cast("long")))
    slot = when(seen_in_train, col("slot")).alias("slot")
    return indexed_df.select("feature", "category", slot, "train_rows", "holdout_rows")


def _numbered(categories: DataFrame) -> DataFrame:
    """Convert ``slot`` from each category's slot count to its index, using an exclusive running sum per feature."""
    return with_preceding_aggregate(
        checkpoint_table(categories), ["feature"], ["category"], "slot", F.sum
    ).fillna(0, "slot")


@dataclass(frozen=True)
class PreprocessingModel:
    """Fitted preprocessing: SQL to impute and scale each numeric feature, and each categorical feature's cardinality.

    ``vocabulary`` maps each ``word`` (a ``feature=category`` key) to its ``slot``, so one table covers all features.
    """

    scaled: dict[str, str]
    sizes: dict[str, int]
    vocabulary: Lookup = field(compare=False)

    def inputs(self) -> DataFrame:
        """Return the name (``feature``) of each ``position`` in the feature vector."""
        numeric_rows = [
            (f"numeric__{feature}", position)
            for position, feature in enumerate(self.scaled)
        ]
        offsets = zip(
            self.sizes, accumulate(self.sizes.values(), initial=len(numeric_rows))
        )
        offset_expr = " + ".join(
            f"if(startswith(word, '{feature}='), {offset}, 0)"
            for feature, offset in offsets
        )
        categorical_df = self.vocabulary.table.selectExpr(
            "'categorical__' || overlay(word, '_', instr(word, '=')) AS feature",
            f"{offset_expr} + slot AS position",
        )
        return create_small_dataframe(
            categorical_df.sparkSession, numeric_rows, "feature string, position long"
        ).union(categorical_df)

    def matrix(self, listings: DataFrame, *keep: str) -> DataFrame:
        """Return the features as separate columns: scaled numeric values and category indices (null if unseen)."""
        for feature in self.sizes:
            keyed_df = listings.withColumn(
                "word", expr(f"'{feature}=' || {_category_expr(feature)}")
            )
            listings = self.vocabulary.attach(keyed_df).withColumnRenamed(
                "slot", f"{feature}_slot"
            )
        scaled_exprs = [
            f"{expression} AS {feature}_scaled"
            for feature, expression in self.scaled.items()
        ]
        return listings.selectExpr(
            *keep, *scaled_exprs, *(f"{feature}_slot" for feature in self.sizes)
        )

    def encode(self, listings: DataFrame, *keep: str) -> DataFrame:
        """Encode listings as both a ``features`` vector and a compact array. Spark computes only the one that is read.

        Unseen categories map to an extra index, which is dropped from the vector.
        """
        numeric_cols = [f"{feature}_scaled" for feature in self.scaled]
        category_sizes = list(self.sizes.values())
        index_cols = [
            coalesce(f"{feature}_slot", lit(size)).cast("double")
            for feature, size in self.sizes.items()
        ]
        compact = F.array(*numeric_cols, *index_cols).alias(
            COMPACT_FEATURES_COLUMN, metadata={"categories": category_sizes}
        )
        # Store the vector size in the column metadata so that MLlib does not have to read a row to infer it.
        features_metadata = {
            "ml_attr": {"num_attrs": len(numeric_cols) + sum(category_sizes)}
        }
        features = _one_hot_vector(len(numeric_cols), category_sizes).alias(
            "features", metadata=features_metadata
        )
        return (
            self.matrix(listings, *keep)
            .select(*keep, compact)
            .select(*keep, features, COMPACT_FEATURES_COLUMN)
        )


def _one_hot_vector(num_numeric: int, category_sizes: list[int]) -> Column:
    """Convert ``COMPACT_FEATURES_COLUMN`` to a sparse vector.

    MLlib's encoder would build, serialize and deserialize a separate vector for each feature of each row.
    """
    *feature_offsets, vector_size = accumulate(
        [*[1] * num_numeric, *category_sizes], initial=0
    )

    @arrow_udf(VectorUDT())
    def one_hot_vector(compact: pa.Array) -> pa.Array:
        values = compact.flatten().to_numpy().reshape(-1, len(feature_offsets)).copy()
        indices = np.tile(np.array(feature_offsets, np.int32), (len(values), 1))
        indices[:, num_numeric:] += values[:, num_numeric:].astype(np.int32)
        values[:, num_numeric:] = values[:, num_numeric:] < category_sizes
        is_nonzero = values != 0
        row_offsets = np.append(0, is_nonzero.sum(1).cumsum()).astype(np.int32)
        list_fields = [
            pa.ListArray.from_arrays(row_offsets, array[is_nonzero])
            for array in (indices, values)
        ]
        header_fields = [
            np.zeros(len(values), np.int8),
            np.full(len(values), vector_size, np.int32),
        ]
        return pa.StructArray.from_arrays(
            [*header_fields, *list_fields], VectorUDT.sqlType().names
        )

    return one_hot_vector(COMPACT_FEATURES_COLUMN)


def fit_preprocessing(train: DataFrame, task: Task) -> PreprocessingModel:
    """Fit the imputation values, scaling parameters and category vocabulary."""
    return fit_preprocessing_and_describe(train, task)[0]


def fit_preprocessing_and_describe(
    train: DataFrame, task: Task, *extra_cols: str
) -> tuple[PreprocessingModel, list[Distribution]]:
    """Like ``fit_preprocessing``, but also compute the distribution and median of ``extra_cols`` in the same passes."""
    steps = (
        lambda: _describe_numeric_features(train, task, *extra_cols),
        lambda: _fit_category_encoding(train, task),
    )
    distributions, (category_sizes, vocabulary) = run_concurrently(
        train.sparkSession, *steps
    )
    scaled_exprs = _scaled(train, task, _compute_scaling_by_feature(distributions))
    return PreprocessingModel(scaled_exprs, category_sizes, vocabulary), [
        distributions[name] for name in extra_cols
    ]


def _scaled(
    train: DataFrame, task: Task, scaling_by_feature: dict[str, _ScalingParams]
) -> dict[str, str]:
    scaled_exprs = {}
    for feature, expression in _numeric_feature_exprs(train, task).items():
        _, fill_value, mean, scale = (
            f"double('{value}')"
            for value in scaling_by_feature.get(feature, _ScalingParams())
        )
        scaled_exprs[feature] = (
            f"(coalesce({expression}, {fill_value}) - {mean}) / {scale}"
        )
    return scaled_exprs


def _fit_category_encoding(
    train: DataFrame, task: Task
) -> tuple[dict[str, int], Lookup]:
    # A district largely determines its okrug, stations and lines, so there are far fewer combinations than rows.
    combinations_df = train.select(*task.categorical).distinct()
    indexed_df = _numbered(
        combinations_df.selectExpr(
            unpivot_categories_expr(task), "1L AS slot"
        ).distinct()
    )
    vocabulary = Lookup(
        indexed_df.selectExpr("feature || '=' || category AS word", "slot"), ["word"]
    )
    category_sizes = dict(
        vocabulary.table.groupBy(substring_index("word", "=", 1)).count().collect()
    )
    return {
        feature: category_sizes.get(feature, 0) for feature in task.categorical
    }, vocabulary
