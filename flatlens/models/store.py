"""Model registry for a warehouse: each task's best model from training, its variants, and which one is active."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from flatlens.concurrency import map_concurrently
from flatlens.models.tasks import TASKS, Task
from flatlens.models.training import ListingModel
from flatlens.sources.journal import Journal
from flatlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ModelStore:
    """Tracks the saved models and the active model for each task.

    Only training writes a task's best model. It is active until a variant is promoted, and again after retraining.
    """

    spark: SparkSession
    folder: str

    def path(self, task: Task, variant: str | None = None) -> str:
        """Return the directory of the task's best model, or of the given variant."""
        return Warehouse(self.spark, self.folder).model_path(
            f"{task.name}_{variant}" if variant else task.name
        )

    def variant_in_use(self, task: Task) -> str | None:
        """Return the name of the active variant, or None if no variant overrides the best model."""
        promotion = self._choices(task).latest()
        return (
            promotion["variant"]
            if promotion and promotion["winner"] == self._winner_id(task)
            else None
        )

    def spare_variant(self, task: Task, name: str) -> str:
        """Return ``name``, or ``next_<name>`` if that variant is active, so saving never overwrites the active model."""
        return f"next_{name}" if self.variant_in_use(task) == name else name

    def put_in_use(self, task: Task, variant: str | None) -> None:
        """Atomically activate a saved variant, or revert to the best model if ``variant`` is None."""
        self._choices(task).record(
            {"variant": variant, "winner": self._winner_id(task)}
        )

    def has_winner(self, task: Task) -> bool:
        """Return whether training has saved the task's best model."""
        return self._winner_id(task) is not None

    def has_model(self, task: Task) -> bool:
        """Return whether ``load`` would find a model for the task."""
        return self.has_winner(task) or self.variant_in_use(task) is not None

    def load(self, task: Task) -> ListingModel:
        """Load the task's active model."""
        return ListingModel.load(self.spark, self.path(task, self.variant_in_use(task)))

    def _choices(self, task: Task) -> Journal:
        return Journal(self.spark, self.path(task, "in_use"))

    def _winner_id(self, task: Task) -> str | None:
        return ListingModel.saved_id(self.spark, self.path(task))


def load_models(spark: SparkSession, warehouse_dir: str) -> list[ListingModel]:
    """Load the warehouse's active price and rent models, in that order."""
    return list(
        map_concurrently(spark, ModelStore(spark, warehouse_dir).load, TASKS).values()
    )
