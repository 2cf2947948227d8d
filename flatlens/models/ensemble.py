"""A fitted tree ensemble that scores DataFrames and is stored as Parquet."""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flatlens.models.bundles import fits_in_bitmasks, leaf_values, predict_per_tree
from flatlens.models.preprocessing import COMPACT_FEATURES_COLUMN
from flatlens.models.trees import NODE_DTYPES, FeatureBins, BinCodes, Tree
from flatlens.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An ensemble is saved as a table with one row per tree, with its bins in a sidecar file in the same directory.
_BINS_FILE = "_bins.json"
_TREE_SCHEMA = "tree long, " + ", ".join(f"`{name}` binary" for name in Tree._fields)
# Batches are sized to stay in the CPU cache while each tree's predictions are subtracted from the labels.
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A model that predicts the sum of its trees' outputs divided by ``divisor``."""

    bins: FeatureBins
    trees: Sequence[Tree]
    divisor: int = 1

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Uses the compact features, so the ``features`` vector is never materialized."""
        bins = self.bins
        divisor = self.divisor
        predict_trees = self._by_tree(examples.sparkSession.sparkContext)

        @arrow_udf("double")
        def predict(compact_features: pa.Array) -> pa.Array:
            return pa.array(
                sum(predict_trees(np.stack(bins.codes(compact_features)))) / divisor
            )

        return examples.drop("features").withColumn(
            "prediction", predict(COMPACT_FEATURES_COLUMN)
        )

    def squared_errors(self, examples: DataFrame) -> list[float]:
        """Return the mean squared error of the cumulative prediction after each tree. Requires at least one example."""
        bins = self.bins
        num_trees = len(self.trees)
        predict_trees = self._by_tree(examples.sparkSession.sparkContext)

        def aggregate_partition(batches):
            num_rows, errors = 0, np.zeros(num_trees)
            for batch in batches:
                num_rows += len(batch)
                errors += _sum_errors(
                    predict_trees,
                    bins.codes(batch[COMPACT_FEATURES_COLUMN]),
                    batch["label"].to_numpy(),
                )
            yield pa.record_batch(
                {
                    "tree": np.arange(num_trees),
                    "error": errors,
                    "rows": [num_rows] * num_trees,
                }
            )

        errors_df = examples.select(COMPACT_FEATURES_COLUMN, "label").mapInArrow(
            aggregate_partition, "tree long, error double, rows long"
        )
        return [
            error
            for _, error in sorted(
                errors_df.groupBy("tree").agg(F.sum("error") / F.sum("rows")).collect()
            )
        ]

    def binned_errors(self, blocks: RDD, rows: int) -> list[float]:
        """Compute ``squared_errors`` for examples that are already binned."""
        predict_trees = self._by_tree(blocks.context)
        return (
            blocks.map(lambda block: _sum_errors(predict_trees, *block[1:])).reduce(
                np.add
            )
            / rows
        ).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to a new directory."""
        rows = [
            (tree_index, *(values.tobytes() for values in tree))
            for tree_index, tree in enumerate(self.trees)
        ]
        spark.createDataFrame(rows, _TREE_SCHEMA).write.parquet(path)
        files.create_json(
            spark,
            files.join(path, _BINS_FILE),
            {"bins": self.bins, "divisor": self.divisor},
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a saved ensemble."""
        return files.exists(spark, files.join(path, _BINS_FILE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load a saved ensemble from ``path``."""
        metadata = files.read_json(spark, files.join(path, _BINS_FILE))
        rows = sorted(spark.read.schema(_TREE_SCHEMA).parquet(path).collect())
        trees = [Tree(*map(np.frombuffer, row[1:], NODE_DTYPES)) for row in rows]
        return cls(FeatureBins(*metadata["bins"]), trees, metadata["divisor"])

    def _by_tree(self, sc: SparkContext) -> Callable[[BinCodes], Iterator[np.ndarray]]:
        """Build an executor-side function that scores binned rows per tree. Small trees use batched bitmask lookups."""
        bins = self.bins
        if fits_in_bitmasks(bins, self.trees):
            broadcast_leaves = sc.broadcast(leaf_values(bins, self.trees))
            return lambda codes: predict_per_tree(bins, broadcast_leaves.value, codes)
        broadcast_trees = sc.broadcast([tuple(tree) for tree in self.trees])
        return lambda codes: (
            Tree(*arrays).predict(bins, codes) for arrays in broadcast_trees.value
        )


def _sum_errors(
    predict_trees: Callable[[BinCodes], Iterator[np.ndarray]],
    codes: BinCodes,
    labels: np.ndarray,
) -> np.ndarray:
    total_errors = 0
    for start in range(0, len(labels), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        residuals, batch_errors = labels[rows].copy(), []
        for predictions in predict_trees([column[rows] for column in codes]):
            residuals -= predictions
            batch_errors.append(np.square(residuals).sum())
        total_errors += np.array(batch_errors)
    return total_errors
