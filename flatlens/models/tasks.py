"""Prediction task definitions and the train/holdout split."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flatlens.functions.hashing import SEED, is_in_sample
from flatlens.markets import MILLIONS, THOUSANDS, Unit

HOLDOUT_SHARE = 0.2


@dataclass(frozen=True)
class Task:
    """A prediction task, defined by its cleaned input table, target column and features."""

    name: str
    table: str
    target: str
    unit: Unit
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    forest_trees: int

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns required by the task."""
        return ("id", *self.numeric, *self.categorical, self.target)

    def limited_to(self, listings: DataFrame) -> "Task":
        """Return a copy of the task with only the features present in ``listings``."""
        has_column = set(listings.columns).__contains__
        return replace(
            self,
            numeric=tuple(filter(has_column, self.numeric)),
            categorical=tuple(filter(has_column, self.categorical)),
        )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Features are listed in the order used for model inputs and reports.
PRICE = Task(
    name="price",
    table="sales_clean",
    target="price_rub",
    unit=MILLIONS,
    numeric=_split_names("""
        total_area rooms floor total_floors is_first_floor is_last_floor floor_ratio metro_distance_min to_center_km
        mortgage_rate_at_listing listing_year listing_month listing_quarter lat lon
    """),
    categorical=_split_names(
        "market_type okrug district metro_station metro_line distance_to_center_group"
    ),
    forest_trees=120,
)
RENT = Task(
    name="rent",
    table="rentals_clean",
    target="monthly_rent_rub",
    unit=THOUSANDS,
    numeric=_split_names("""
        total_area rooms floor total_floors is_first_floor is_last_floor floor_ratio building_year building_age
        furnished furnished_int pets_allowed pets_allowed_int deposit_months metro_distance_min to_center_km
        listing_year listing_month listing_quarter lat lon
    """),
    categorical=_split_names(
        "okrug district building_type renovation metro_station metro_line distance_to_center_group"
    ),
    forest_trees=150,
)
TASKS = (PRICE, RENT)


def is_holdout(fraction: float = HOLDOUT_SHARE, seed: int = SEED) -> Column:
    """Return the holdout predicate. It depends only on ``id``, so versions of a listing never leak across splits."""
    return is_in_sample(col("id"), fraction, seed)


def with_split_column(listings: DataFrame) -> DataFrame:
    """Add a ``split`` column with the value ``train`` or ``holdout``."""
    return listings.withColumn(
        "split", when(is_holdout(), "holdout").otherwise("train")
    )


def filter_training_rows(listings: DataFrame) -> DataFrame:
    """Return the listings in the training set."""
    return listings.filter(~is_holdout())


def filter_holdout_rows(listings: DataFrame) -> DataFrame:
    """Return the listings held out for evaluation."""
    return listings.filter(is_holdout())
