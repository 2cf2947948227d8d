"""Shared context that provides clean listings and fitted models to model queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import map_concurrently
from flatlens.jobs.clean import get_current_lineage
from flatlens.markets import CLEAN_TABLES
from flatlens.models.learners import GradientBoosting, Learner, LeastSquares
from flatlens.models.store import ModelStore
from flatlens.models.tasks import PRICE, RENT, TASKS, Task, filter_training_rows
from flatlens.models.training import ListingModel, fit_model
from flatlens.plans.inputs import load_clean_market, load_clean_sales
from flatlens.sources import files, scratch
from flatlens.sources.warehouse import Warehouse

# Used when no trained model exists. Prices need trees: a linear model predicts negative prices for small, remote
# flats, which makes their yields meaningless. Rent is never a denominator, and a linear model predicts it equally well.
DEFAULT_LEARNERS = {PRICE: GradientBoosting(), RENT: LeastSquares()}


class ModelContext:
    """Provides a data directory's clean listings and a model per task. Models are resolved in this order:

    1. the active model in ``warehouse_dir``, which must exist if that directory is given;
    2. a new model fitted with ``learner``;
    3. the active model in ``output_dir``;
    4. a model fitted with the task's default learner. Tree models are cached per application until the sources change.

    Saved models are never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        learner: Learner | str | None = None,
        warehouse_dir: str | None = None,
        output_dir: str | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._learner = learner
        self._warehouse_dir = warehouse_dir
        self._folder = warehouse_dir or output_dir
        self._tables: dict[str, DataFrame] = {}

    def clean(self, table: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a clean table from the warehouse if its lineage matches the current sources; otherwise recompute it.

        The result is memoized per table, so only the first call's ``columns`` are used for column pruning.
        """
        if table not in self._tables:
            layer = self._folder and Warehouse(self.spark, self._folder).clean
            if layer and layer.origin(table) == get_current_lineage(
                self.spark, self._data_dir, table
            ):
                self._tables[table] = layer.read(table)
            elif table == PRICE.table:
                self._tables[table] = load_clean_sales(
                    self.spark, self._data_dir, *columns
                )
            else:
                self._tables[table] = load_clean_market(
                    self.spark, self._data_dir, *CLEAN_TABLES[table], *columns
                )
        return self._tables[table]

    def listings(self, task: Task) -> DataFrame:
        """Return the task's clean listings with at least the columns its models require."""
        return self.clean(task.table, task.columns)

    def model(self, task: Task) -> ListingModel:
        """Load or fit the task's model."""
        store = self._folder and ModelStore(self.spark, self._folder)
        if self._warehouse_dir or (
            store and not self._learner and store.has_model(task)
        ):
            return store.load(task)
        if self._learner or not DEFAULT_LEARNERS[task].iterative:
            return self._fit(task)
        cache_key = f"{task.name}-model-{get_current_lineage(self.spark, self._data_dir, task.table)}"
        path = files.join(scratch.get_application_folder(self.spark), cache_key)
        if not ListingModel.saved_id(self.spark, path):
            self._fit(task).save(self.spark, path)
        return ListingModel.load(self.spark, path)

    def models(self) -> list[ListingModel]:
        """Return the price and rent models."""
        return list(map_concurrently(self.spark, self.model, TASKS).values())

    def saved_models(self, output_dir: str) -> list[ListingModel]:
        """Load both models from storage, first saving any not in a warehouse to ``output_dir`` by learner name."""
        store = ModelStore(self.spark, output_dir)

        def ensure_saved(task: Task) -> ListingModel:
            model = self.model(task)
            if self._folder and (model.path or "").startswith(
                files.join(self._folder, "")
            ):
                return model
            model.save(self.spark, store.path(task, model.learner))
            return ListingModel.load(self.spark, store.path(task, model.learner))

        return list(map_concurrently(self.spark, ensure_saved, TASKS).values())

    def _fit(self, task: Task) -> ListingModel:
        return fit_model(
            filter_training_rows(self.listings(task)),
            task,
            self._learner or DEFAULT_LEARNERS[task],
        )
