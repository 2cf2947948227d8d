"""Fit, save and load models together with their preprocessing."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from flatlens.concurrency import run_concurrently
from flatlens.errors import MissingInputError
from flatlens.markets import Unit
from flatlens.models.learners import (
    LEARNERS,
    FitResult,
    Learner,
    fit_learners,
    resolve_learner,
)
from flatlens.models.preprocessing import (
    COMPACT_FEATURES_COLUMN,
    PreprocessingModel,
    fit_preprocessing_and_describe,
)
from flatlens.models.regressor import Regressor
from flatlens.models.tasks import Task
from flatlens.operators.joins import Lookup
from flatlens.sources import files

# A model directory is the vocabulary's Parquet table, with the model card and regressor stored inside it.
_CARD, _REGRESSOR = "_model.json", "_regressor"


@dataclass(frozen=True)
class ListingModel:
    """A fitted model for clean listings, with its preprocessing, training metadata and, if loaded, its path."""

    task: Task
    settings: Learner
    train_rows: int
    train_median: float
    preprocessing: PreprocessingModel
    fit: FitResult = field(compare=False)
    path: str | None = field(default=None, compare=False)

    @property
    def learner(self) -> str:
        """The name of the learner used to fit this model."""
        return self.settings.name

    def predict(self, listings: DataFrame, output_col: str) -> DataFrame:
        """Return the listings with predictions added in ``output_col``."""
        encoded_df = self.preprocessing.encode(listings, *listings.columns)
        return self.fit.regressor.predict(encoded_df, output_col).drop(
            "features", COMPACT_FEATURES_COLUMN
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting ``path``. The model card is written last and acts as the commit marker."""
        self.preprocessing.vocabulary.table.write.parquet(
            files.claim_output_path(spark, path), mode="overwrite"
        )
        metadata = {
            "id": uuid4().hex,
            "task": asdict(self.task),
            "learner": self.learner,
            "settings": asdict(self.settings),
            "targets": [self.train_rows, self.train_median],
            "preprocessing": [self.preprocessing.scaled, self.preprocessing.sizes],
            "parts": self.fit.regressor.save(spark, files.join(path, _REGRESSOR)),
            "importances": self.fit.importances.tolist(),
        }
        files.create_json(spark, files.join(path, _CARD), metadata)

    @staticmethod
    def saved_id(spark: SparkSession, path: str) -> str | None:
        """Return the unique ID of the model at ``path``, or None if it is missing or only partially written."""
        metadata_path = files.join(path, _CARD)
        return (
            files.read_json(spark, metadata_path).get("id")
            if files.exists(spark, metadata_path)
            else None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ListingModel":
        """Load the model saved at ``path``."""
        if not cls.saved_id(spark, path):
            raise MissingInputError(
                f"The model at {path} is absent or unfinished; run the stage that trains it."
            )
        metadata = files.read_json(spark, files.join(path, _CARD))
        features = {
            kind: tuple(metadata["task"][kind]) for kind in ("numeric", "categorical")
        }
        vocabulary, regressor = run_concurrently(
            spark,
            lambda: Lookup(
                spark.read.schema("word string, slot long").parquet(path), ["word"]
            ),
            lambda: Regressor.load(
                spark, files.join(path, _REGRESSOR), metadata["parts"]
            ),
        )
        return cls(
            Task(
                **(
                    metadata["task"]
                    | features
                    | {"unit": Unit(**metadata["task"]["unit"])}
                )
            ),
            LEARNERS[metadata["learner"]](**metadata["settings"]),
            *metadata["targets"],
            PreprocessingModel(*metadata["preprocessing"], vocabulary),
            FitResult(regressor, np.array(metadata["importances"])),
            path,
        )


def fit_models(
    train_df: DataFrame, task: Task, learners: Sequence[Learner | str]
) -> list[ListingModel]:
    """Fit several learners concurrently on the same training data, fitting the preprocessing only once."""
    task = task.limited_to(train_df)
    resolved_learners = [resolve_learner(learner, task) for learner in learners]
    labeled_df = train_df.select(*task.columns).dropna(subset=task.target)
    preprocessing, (target_stats,) = fit_preprocessing_and_describe(
        labeled_df, task, task.target
    )
    if not target_stats.count:
        raise ValueError(f"There are no training rows for the {task.name} model.")
    examples = to_labeled_examples(
        preprocessing,
        labeled_df.withColumn("content", xxhash64(*labeled_df.columns)),
        task,
        "content",
    )
    return [
        ListingModel(
            task,
            learner,
            target_stats.count,
            *target_stats.quantiles,
            preprocessing,
            fit_result,
        )
        for learner, fit_result in fit_learners(
            resolved_learners, examples, target_stats.count
        ).items()
    ]


def fit_model(train_df: DataFrame, task: Task, learner: Learner | str) -> ListingModel:
    """Fit a single learner."""
    return fit_models(train_df, task, [learner])[0]


def to_labeled_examples(
    preprocessing: PreprocessingModel, listings: DataFrame, task: Task, *extra_cols: str
) -> DataFrame:
    """Encode listings into the ``features`` and ``label`` columns that learners expect."""
    return preprocessing.encode(
        listings.withColumn("label", col(task.target).cast("double")),
        "label",
        *extra_cols,
    )
