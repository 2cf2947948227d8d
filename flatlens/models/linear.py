"""Build training vectors and compute predictions for a linear model from the compact features."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, get, lit

from flatlens.frames import create_small_dataframe
from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN

# A variance below this fraction of the squared values it was computed from is treated as rounding error.
_NOISE_TOLERANCE = 1e-13


def assembled(examples: DataFrame) -> DataFrame:
    """Return ``label`` and ``features``, assembled with MLlib so that fitting never waits for a Python worker."""
    features_metadata = examples.schema["features"].metadata
    category_sizes = examples.schema[COMPACT_FEATURES_COLUMN].metadata["categories"]
    numeric_cols = [
        f"number_{i}"
        for i in range(features_metadata["ml_attr"]["num_attrs"] - sum(category_sizes))
    ]
    category_metadata = {
        f"code_{i}": {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        for i, size in enumerate(category_sizes)
    }
    feature_cols = [
        get(COMPACT_FEATURES_COLUMN, i).alias(
            name, metadata=category_metadata.get(name)
        )
        for i, name in enumerate([*numeric_cols, *category_metadata])
    ]
    flattened_df = examples.select("label", *feature_cols)
    one_hot_cols = [f"{name}_block" for name in category_metadata]
    encoded_df = (
        OneHotEncoder(inputCols=list(category_metadata), outputCols=one_hot_cols)
        .fit(flattened_df)
        .transform(flattened_df)
    )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    ).transform(encoded_df)
    return assembled_df.select(
        "label", col("features").alias("features", metadata=features_metadata)
    )


def condensed(examples: DataFrame) -> DataFrame:
    """Condense the examples to two synthetic rows per variable.

    The result has the same means and covariances as the full data, and therefore the same least-squares fit.
    """
    gram = _compute_gram_matrix(examples)
    means = gram[0, 1:] / gram[0, 0]
    covariances = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    has_variance = covariances.diagonal() > _NOISE_TOLERANCE * means**2
    scales = np.sqrt(np.where(has_variance, covariances.diagonal(), np.inf))
    eigenvalues, eigenvectors = np.linalg.eigh(covariances / np.outer(scales, scales))
    eigenvalues[eigenvalues <= _NOISE_TOLERANCE * eigenvalues.max()] = 0
    deviations = (eigenvectors * np.sqrt(eigenvalues * len(eigenvalues))).T * np.where(
        has_variance, scales, 0
    )
    rows = [
        (label, inputs)
        for label, *inputs in np.vstack(
            [means + deviations, means - deviations]
        ).tolist()
    ]
    features = array_to_vector(col("inputs")).alias(
        "features", metadata=examples.schema["features"].metadata
    )
    return create_small_dataframe(
        examples.sparkSession, rows, "label double, inputs array<double>"
    ).select("label", features)


def _compute_gram_matrix(examples: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of ``[1, label, *features]`` over all examples in a single pass."""
    width = 2 + examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    category_sizes = examples.schema[COMPACT_FEATURES_COLUMN].metadata["categories"]
    num_dense = width - sum(category_sizes)
    one_hot_blocks = [
        slice(start, start + size)
        for start, size in zip(
            accumulate(category_sizes, initial=num_dense), category_sizes
        )
    ]

    def aggregate_partition(batches):
        gram = np.zeros((width, width))
        for batch in batches:
            features = (
                batch[COMPACT_FEATURES_COLUMN]
                .flatten()
                .to_numpy()
                .reshape(-1, num_dense - 2 + len(category_sizes))
                .T
            )
            dense = np.array(
                [
                    np.ones(len(batch)),
                    batch["label"].to_numpy(),
                    *features[: num_dense - 2],
                ]
            )
            category_codes = [
                values.astype(np.intp) for values in features[num_dense - 2 :]
            ]
            gram[:num_dense, :num_dense] += dense @ dense.T
            for i, (block, size, codes) in enumerate(
                zip(one_hot_blocks, category_sizes, category_codes)
            ):
                gram[block, :num_dense] += np.transpose(
                    [np.bincount(codes, values, size)[:size] for values in dense]
                )
                for j in range(i + 1):
                    pair_counts = np.bincount(
                        category_codes[j] * (size + 1) + codes,
                        minlength=(category_sizes[j] + 1) * (size + 1),
                    )
                    gram[block, one_hot_blocks[j]] += pair_counts.reshape(-1, size + 1)[
                        :-1, :-1
                    ].T
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": flat_indices, "amount": gram.take(flat_indices)})

    partial_sums_df = examples.select(COMPACT_FEATURES_COLUMN, "label").mapInArrow(
        aggregate_partition, "cell long, amount double"
    )
    flat_indices, sums = zip(*partial_sums_df.groupBy("cell").sum("amount").collect())
    lower_triangle = np.bincount(flat_indices, sums, width * width).reshape(
        width, width
    )
    return lower_triangle + np.tril(lower_triangle, -1).T


def predict_linear(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Category weights are looked up by index, so no ``features`` vector is built."""
    weights = model.coefficients.toArray().tolist()
    category_sizes = examples.schema[COMPACT_FEATURES_COLUMN].metadata["categories"]
    num_numeric = len(weights) - sum(category_sizes)
    terms = [
        f"get({COMPACT_FEATURES_COLUMN}, {index}) * double('{weights[index]}')"
        for index in range(num_numeric)
    ]
    for index, (start, size) in enumerate(
        zip(accumulate(category_sizes, initial=num_numeric), category_sizes),
        num_numeric,
    ):
        # One JSON literal holds any number of weights and is parsed once. The last weight is for unseen categories.
        weights_json = json.dumps([*weights[start : start + size], 0.0])
        terms.append(
            f"get(from_json('{weights_json}', 'array<double>'), int(get({COMPACT_FEATURES_COLUMN}, {index})))"
        )
    # Adding the terms in a single expression would make the generated code too large for the JVM to compile.
    total = aggregate(array(*map(expr, terms)), lit(0.0), lambda acc, term: acc + term)
    return examples.drop("features").withColumn("prediction", total + model.intercept)
