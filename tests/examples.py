"""Synthetic training examples for the tree-based models."""

from dataclasses import replace

from flatlens.models.preprocessing import fit_preprocessing
from flatlens.models.tasks import RENT
from flatlens.models.training import to_labeled_examples

_TASK = replace(RENT, target="y", numeric=("x", "z"), categorical=("kind",))


def make_training_examples(spark, num_rows, kinds):
    """Generate examples with a noisy label that depends on three features.

    ``x`` and ``z`` are high- and low-cardinality numeric features; ``kind`` is categorical with ``kinds`` values.
    """
    listings = spark.range(num_rows, numPartitions=2).selectExpr(
        "xxhash64(id) AS content",
        "double(pmod(xxhash64(id, 1), 1000)) AS x",
        "id % 7 AS z",
        f"string(id % {kinds}) AS kind",
        f"1000 + x * z + if(id % {kinds} < 3, 9000, 0) + pmod(xxhash64(id, 2), 500) AS y",
    )
    return to_labeled_examples(
        fit_preprocessing(listings, _TASK), listings, _TASK, "content"
    )
