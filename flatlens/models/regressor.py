"""A fitted regressor that may be far too large for one machine's memory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlens.concurrency import map_concurrently
from flatlens.models.ensemble import Ensemble
from flatlens.models.linear import predict_linear
from flatlens.sources import files
from flatlens.sources.scratch import staged

# Maximum number of tree nodes that the driver or a task holds in memory at once. A node takes 18 bytes.
MAX_NODES_IN_MEMORY = 8_000_000


@dataclass(frozen=True)
class Part:
    """A submodel that adds a ``prediction`` column. It is held in memory, saved at ``path``, or both.

    ``nodes`` is an upper bound on its number of tree nodes.
    """

    model: Transformer | Ensemble | None
    weight: int = 1
    nodes: int = 0
    path: str | None = None

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The model must already be loaded."""
        if isinstance(self.model, LinearRegressionModel):
            return predict_linear(self.model, examples)
        return self.model.transform(examples)

    def stored(self, spark: SparkSession, path: str) -> "Part":
        """Save the part to a new directory and return a copy without the in-memory model."""
        if self.path:
            files.copy(spark, self.path, path)
        elif isinstance(self.model, Ensemble):
            self.model.save(spark, path)
        else:
            PipelineModel([self.model]).save(path)
        return replace(self, model=None, path=path)

    def loaded(self, spark: SparkSession) -> "Part":
        """Return the part with its model loaded into memory."""
        if self.model:
            return self
        if Ensemble.is_at(spark, self.path):
            return replace(self, model=Ensemble.load(spark, self.path))
        return replace(self, model=PipelineModel.load(self.path).stages[0])


@dataclass(frozen=True)
class Regressor:
    """Predicts the weighted mean of its parts. A forest has one part per tree batch; other models have a single part."""

    parts: tuple[Part, ...]

    def predict(self, examples: DataFrame, output: str) -> DataFrame:
        """Add predictions as the ``output`` column.

        If the parts do not all fit in memory, apply them in batches and materialize the running sum after each batch.
        """
        scored_df = examples.withColumn(output, lit(0.0))
        batches = self._turns()
        for batch in batches:
            for part in _load_parts(examples.sparkSession, batch):
                weighted_sum = col(output) + part.weight * col("prediction")
                scored_df = (
                    part.transform(scored_df)
                    .withColumn(output, weighted_sum)
                    .drop("prediction")
                )
            scored_df = staged(scored_df) if len(batches) > 1 else scored_df
        return scored_df.withColumn(
            output, col(output) / sum(part.weight for part in self.parts)
        )

    def save(self, spark: SparkSession, model_dir: str) -> list[tuple[int, int]]:
        """Save the parts under a new directory and return the (weight, nodes) pairs that ``load`` needs."""
        parts_by_path = {
            files.join(model_dir, str(index)): part
            for index, part in enumerate(self.parts)
        }
        map_concurrently(
            spark, lambda path: parts_by_path[path].stored(spark, path), parts_by_path
        )
        return [(part.weight, part.nodes) for part in self.parts]

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, part_metadata: Sequence[Sequence[int]]
    ) -> "Regressor":
        """Load a saved regressor. Parts are loaded eagerly if they all fit in memory, and lazily otherwise."""
        lazy_regressor = cls(
            tuple(
                Part(None, *metadata, files.join(model_dir, str(index)))
                for index, metadata in enumerate(part_metadata)
            )
        )
        return (
            lazy_regressor
            if len(lazy_regressor._turns()) > 1
            else cls(_load_parts(spark, lazy_regressor.parts))
        )

    def _turns(self) -> list[list[Part]]:
        batches: list[list[Part]] = []
        for part in self.parts:
            if (
                not batches
                or sum(other.nodes for other in batches[-1]) + part.nodes
                > MAX_NODES_IN_MEMORY
            ):
                batches.append([])
            batches[-1].append(part)
        return batches


def _load_parts(spark: SparkSession, parts: Sequence[Part]) -> tuple[Part, ...]:
    return tuple(
        map_concurrently(spark, lambda part: part.loaded(spark), parts).values()
    )
