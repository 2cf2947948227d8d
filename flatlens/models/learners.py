"""The four candidate learners. Each holds its hyperparameters and has a ``fit`` method that runs on Spark."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import ClassVar, Protocol

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from flatlens.concurrency import map_concurrently
from flatlens.functions.hashing import SEED
from flatlens.models import regressor
from flatlens.models.boosting import fit_boosted_trees
from flatlens.models.ensemble import Ensemble
from flatlens.models.growing import BinnedExamples, bin_examples, grow_tree_batch
from flatlens.models.linear import assembled, condensed
from flatlens.models.regressor import Part, Regressor
from flatlens.models.tasks import Task
from flatlens.operators.distributions import describe_column
from flatlens.sources.scratch import checkpoint_table, new_scratch_folder

# While one batch of trees waits for straggler tasks or is being saved, another keeps the cores busy.
_MAX_CONCURRENT_TREE_BATCHES = 2

# Maximum number of features for MLlib's normal equation solver, where every task holds the full matrix.
_MAX_NORMAL_INPUTS = 4096
# Condensing the examples only pays off for large row counts. Its fixed cost is cubic in the number of features.
_MIN_CONDENSED_ROWS = 100_000
_MAX_CONDENSED_INPUTS = 1024

Binning = Callable[[DataFrame, int], BinnedExamples]


@dataclass(frozen=True)
class FitResult:
    """A fitted regressor with its feature importances and training error after each tree, where applicable."""

    regressor: Regressor
    importances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    squared_errors: tuple[float, ...] = ()


class Learner(Protocol):
    """Fits a model to examples: encoded features with a ``label`` and a ``content`` hash of the listing.

    An ``iterative`` learner makes hundreds of passes over the data.
    """

    name: ClassVar[str]
    iterative: ClassVar[bool]

    def fit(self, examples: DataFrame) -> FitResult:
        """Fit a model to the training examples."""


def _build_prediction_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / (weights.sum() or 1)


@dataclass(frozen=True)
class MedianBaseline:
    """Predicts the training median for every listing, as a baseline for the other models."""

    name: ClassVar[str] = "baseline_median"
    iterative: ClassVar[bool] = False

    def fit(self, examples: DataFrame) -> FitResult:
        (median,) = describe_column(examples, "label", 0.5).quantiles
        return FitResult(
            Regressor((Part(_build_prediction_transformer(f"double('{median}')")),))
        )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept. Feature importances are the absolute coefficients."""

    name: ClassVar[str] = "linear_regression"
    iterative: ClassVar[bool] = False

    def fit(self, examples: DataFrame, count: int | None = None) -> FitResult:
        num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        # MLlib needs each row's vector twice: once to fit, and once for a training summary that is not used here.
        should_condense = (
            count or 0
        ) >= _MIN_CONDENSED_ROWS and num_features <= _MAX_CONDENSED_INPUTS
        examples = condensed(examples) if should_condense else assembled(examples)
        # The normal equation solver takes one pass, even when collinear one-hot features force MLlib to iterate.
        # Above its feature limit, L-BFGS reaches the same minimum with one pass per step, so checkpoint the input.
        if num_features <= _MAX_NORMAL_INPUTS:
            solver = "normal"
        else:
            solver = "l-bfgs"
            examples = checkpoint_table(examples)
        model = LinearRegression(
            solver=solver, regParam=0.0, maxIter=2000, tol=1e-9
        ).fit(examples)
        return FitResult(
            Regressor((Part(model),)), np.abs(model.coefficients.toArray())
        )


@dataclass(frozen=True)
class RandomForest:
    """Averages regression trees trained on bootstrap samples, considering every feature at each split.

    Trees are independent, so they are trained in batches, never more at a time than fit in memory. If the whole
    forest might not fit, each batch is saved and released from memory as soon as it is trained.
    """

    name: ClassVar[str] = "random_forest"
    iterative: ClassVar[bool] = True

    trees: int
    depth: int = 18
    rows_per_leaf: int = 3
    seed: int = SEED
    grove_size: int = 15

    def fit(self, examples: DataFrame, binning: Binning = bin_examples) -> FitResult:
        spark = examples.sparkSession
        binned = binning(examples, self.seed)
        max_nodes_per_tree = 2 * min(
            2**self.depth, math.ceil(binned.rows / self.rows_per_leaf)
        )
        max_trees_in_memory = max(
            1, regressor.MAX_NODES_IN_MEMORY // max_nodes_per_tree
        )
        num_workers = min(max_trees_in_memory, _MAX_CONCURRENT_TREE_BATCHES)
        tree_batches = np.array_split(
            range(self.trees),
            math.ceil(
                self.trees / min(self.grove_size, max_trees_in_memory // num_workers)
            ),
        )

        def fit_batch(batch_index: int) -> tuple[Part, np.ndarray]:
            seeds = [
                (self.seed % 2**64, tree) for tree in tree_batches[batch_index].tolist()
            ]
            trees, feature_gains = zip(
                *grow_tree_batch(binned, seeds, self.depth, self.rows_per_leaf)
            )
            part = Part(
                Ensemble(binned.bins, trees, len(trees)),
                len(trees),
                sum(len(tree.left) for tree in trees),
            )
            return (
                part
                if self.trees <= max_trees_in_memory
                else part.stored(spark, new_scratch_folder(spark))
            ), sum(map(_normalize_weights, feature_gains))

        binned.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            parts, importances = zip(
                *map_concurrently(
                    spark, fit_batch, range(len(tree_batches)), workers=num_workers
                ).values()
            )
        finally:
            binned.blocks.unpersist()
        return FitResult(Regressor(parts), _normalize_weights(sum(importances)))


@dataclass(frozen=True)
class GradientBoosting:
    """Boosted regression trees with squared loss: each round adds ``rate`` times a tree fitted to the residuals."""

    name: ClassVar[str] = "gradient_boosting"
    iterative: ClassVar[bool] = True

    rounds: int = 250
    rate: float = 0.05
    depth: int = 4
    seed: int = SEED

    def fit(self, examples: DataFrame, binning: Binning = bin_examples) -> FitResult:
        binned = binning(examples, self.seed)
        # The first tree provides the initial prediction, so it has weight 1.
        trees, feature_gains = fit_boosted_trees(
            binned, [1.0, *[self.rate] * self.rounds], self.depth
        )
        model = Ensemble(binned.bins, trees)
        return FitResult(
            Regressor((Part(model),)),
            _normalize_weights(feature_gains),
            tuple(model.binned_errors(binned.blocks, binned.rows)),
        )


LEARNERS = {
    learner_cls.name: learner_cls
    for learner_cls in (MedianBaseline, LeastSquares, RandomForest, GradientBoosting)
}


def fit_learners(
    learners: Sequence[Learner], examples: DataFrame, count: int | None = None
) -> dict[Learner, FitResult]:
    """Fit learners concurrently. Tree-based learners with the same seed share their binned examples.

    ``count`` is the number of examples, if already known.
    """
    cached_bin_examples = cache(bin_examples)
    lock = threading.Lock()

    def bin_once(df: DataFrame, seed: int) -> BinnedExamples:
        with lock:
            return cached_bin_examples(df, seed, count)

    def fit(learner: Learner) -> FitResult:
        if isinstance(learner, LeastSquares):
            return learner.fit(examples, count)
        is_tree_based = isinstance(learner, RandomForest | GradientBoosting)
        return (
            learner.fit(examples, bin_once) if is_tree_based else learner.fit(examples)
        )

    return map_concurrently(examples.sparkSession, fit, learners)


def get_candidate_learners(task: Task) -> list[Learner]:
    """Return the learners compared during training, with their default hyperparameters."""
    return [
        MedianBaseline(),
        LeastSquares(),
        RandomForest(task.forest_trees),
        GradientBoosting(),
    ]


def resolve_learner(learner: Learner | str, task: Task) -> Learner:
    """Resolve a name to one of the task's candidate learners. A learner instance is returned unchanged."""
    if not isinstance(learner, str):
        return learner
    candidates = {
        candidate.name: candidate for candidate in get_candidate_learners(task)
    }
    if learner not in candidates:
        raise ValueError(
            f"Unknown learner {learner}; choose from {', '.join(candidates)}."
        )
    return candidates[learner]
