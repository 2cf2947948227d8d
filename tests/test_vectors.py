"""Test that feature vectors are built in batches and match those assembled by MLlib."""

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler

from flatlens.models.learners import GradientBoosting
from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN
from tests.comparing import column, physical_plan
from tests.examples import make_training_examples


def test_vectors_match_mllib_without_per_row_udf(spark):
    examples_df = make_training_examples(spark, 300, kinds=30)
    features_df = examples_df.selectExpr(
        *(
            f"{COMPACT_FEATURES_COLUMN}[{index}] AS {name}"
            for index, name in enumerate(["x", "z", "kind"])
        )
    )
    encoded_df = (
        OneHotEncoder(inputCol="kind", outputCol="block", dropLast=False)
        .fit(features_df)
        .transform(features_df)
    )
    expected_df = VectorAssembler(
        inputCols=["x", "z", "block"], outputCol="features"
    ).transform(encoded_df)
    assert np.array_equal(
        *(
            [vector.toArray() for vector in column(df, "features")]
            for df in (examples_df, expected_df)
        )
    )
    assert "UDF(" not in physical_plan(examples_df.select("features"))


def test_tree_prediction_skips_one_hot_vectors(spark):
    examples_df = make_training_examples(spark, 300, kinds=30)
    predictions_df = (
        GradientBoosting(rounds=1)
        .fit(examples_df)
        .regressor.predict(examples_df, "guess")
    )
    assert "one_hot_vector" in physical_plan(examples_df)
    assert "one_hot_vector" not in physical_plan(predictions_df)
