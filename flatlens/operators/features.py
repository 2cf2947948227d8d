"""Derived feature columns added to listings during cleaning."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, try_subtract

from flatlens.functions.dates import calendar_part
from flatlens.functions.labels import (
    DISTANCE_BANDS,
    RENT_BANDS,
    SALE_PRICE_BANDS,
    rooms_group,
    yes_no,
)
from flatlens.functions.numbers import clip
from flatlens.markets import (
    MARKETS,
    MILLIONS,
    NEW_BUILDS,
    RENTALS,
    RESALES,
    SALE_MARKETS,
    THOUSANDS,
    Market,
)


class _DerivedFeature(NamedTuple):
    """Definition of a derived column: the markets it applies to, its raw input columns and its formula."""

    name: str
    markets: Collection[Market]
    inputs: list[str]
    formula: Callable[..., Column]


def _to_millions(roubles: Column) -> Column:
    return roubles / MILLIONS.roubles


def _to_thousands(roubles: Column) -> Column:
    return roubles / THOUSANDS.roubles


def _building_age(date_posted: Column, building_year: Column) -> Column:
    return clip(try_subtract(calendar_part(date_posted, "year"), building_year), 0)


def _area_ratio(area: Column, total: Column) -> Column:
    return clip(try_divide(area, total), 0.0, 1.0)


def _flag_to_long(flag: Column) -> Column:
    return flag.cast("long")


# Listed in output column order.
_FEATURES = (
    _DerivedFeature(
        "listing_year",
        MARKETS,
        ["date_posted"],
        lambda date: calendar_part(date, "year"),
    ),
    _DerivedFeature(
        "listing_month",
        MARKETS,
        ["date_posted"],
        lambda date: calendar_part(date, "month"),
    ),
    _DerivedFeature(
        "listing_quarter",
        MARKETS,
        ["date_posted"],
        lambda date: calendar_part(date, "quarter"),
    ),
    _DerivedFeature("price_mln", SALE_MARKETS, ["price_rub"], _to_millions),
    _DerivedFeature(
        "monthly_rent_thousand", [RENTALS], ["monthly_rent_rub"], _to_thousands
    ),
    _DerivedFeature(
        "building_age",
        [RESALES, RENTALS],
        ["date_posted", "building_year"],
        _building_age,
    ),
    _DerivedFeature("is_first_floor", MARKETS, ["floor"], lambda floor: floor == 1),
    _DerivedFeature(
        "is_last_floor",
        MARKETS,
        ["floor", "total_floors"],
        lambda floor, top_floor: floor == top_floor,
    ),
    _DerivedFeature("floor_ratio", MARKETS, ["floor", "total_floors"], try_divide),
    _DerivedFeature(
        "living_area_share", [RESALES], ["living_area", "total_area"], _area_ratio
    ),
    _DerivedFeature(
        "kitchen_area_share", [RESALES], ["kitchen_area", "total_area"], _area_ratio
    ),
    _DerivedFeature("has_balcony_int", [RESALES], ["has_balcony"], _flag_to_long),
    _DerivedFeature("furnished_int", [RENTALS], ["furnished"], _flag_to_long),
    _DerivedFeature("pets_allowed_int", [RENTALS], ["pets_allowed"], _flag_to_long),
    _DerivedFeature(
        "subsidized_mortgage_int", [NEW_BUILDS], ["subsidized_mortgage"], _flag_to_long
    ),
    _DerivedFeature("furnished_status", [RENTALS], ["furnished"], yes_no),
    _DerivedFeature("pets_allowed_status", [RENTALS], ["pets_allowed"], yes_no),
    _DerivedFeature(
        "metro_is_walk",
        [RESALES],
        ["metro_distance_type"],
        lambda mode: mode.eqNullSafe("walk"),
    ),
    _DerivedFeature(
        "distance_to_center_group", MARKETS, ["to_center_km"], DISTANCE_BANDS.of
    ),
    _DerivedFeature("rooms_group", MARKETS, ["rooms"], rooms_group),
    _DerivedFeature(
        "sale_price_group",
        SALE_MARKETS,
        ["price_rub"],
        lambda price: SALE_PRICE_BANDS.of(_to_millions(price)),
    ),
    _DerivedFeature(
        "rent_price_group",
        [RENTALS],
        ["monthly_rent_rub"],
        lambda rent: RENT_BANDS.of(_to_thousands(rent)),
    ),
    _DerivedFeature("market_type", [RESALES], [], lambda: lit(RESALES.label)),
    _DerivedFeature("market_type", [NEW_BUILDS], [], lambda: lit(NEW_BUILDS.label)),
)


def _select_features(
    market: Market, only: Collection[str] | None
) -> list[_DerivedFeature]:
    return [
        feature
        for feature in _FEATURES
        if market in feature.markets and (only is None or feature.name in only)
    ]


def get_required_raw_columns(market: Market, columns: Collection[str]) -> set[str]:
    """Return the raw columns needed to compute the derived features in ``columns``."""
    return {
        name for feature in _select_features(market, columns) for name in feature.inputs
    }


def add_features(
    listings: DataFrame, market: Market, only: Collection[str] | None = None
) -> DataFrame:
    """Add the market's derived columns, restricted to ``only`` if given. ``date_posted`` must be a date column."""
    return listings.withColumns(
        {
            feature.name: feature.formula(*map(col, feature.inputs))
            for feature in _select_features(market, only)
        }
    )
