import pytest

from flatlens.markets import NEW_BUILDS, RENTALS, RESALES
from flatlens.operators import cleaning
from flatlens.operators.repeats import count_row_occurrences, deduplicate_rows
from flatlens.sources.raw import read_source
from tests.building import NAN, make_source_df
from tests.comparing import column, physical_plan


def test_trim_bounds_ignore_duplicate_and_invalid_rows(spark):
    rows = (
        [{"price_rub": price} for price in range(1, 101)]
        + [{"price_rub": 1}] * 50
        + [{"price_rub": 999, "floor": 0}]
    )
    assert cleaning.compute_market_trim_bounds(
        make_source_df(spark, RESALES.table, rows), RESALES
    ) == cleaning.TrimBounds("price_rub", 1.99, 99.01)


def test_deduplication_normalizes_signed_zeros_and_missing_values(spark):
    raw_df = make_source_df(
        spark,
        RESALES.table,
        [
            {"lat": 0.0, "lon": NAN},
            {"lat": -0.0, "lon": None},
            {"lat": None, "lon": 0.0},
        ],
    )
    assert sorted(column(count_row_occurrences(raw_df), "copies")) == [1, 2]
    assert deduplicate_rows(raw_df).count() == 2


@pytest.mark.parametrize(
    ("market", "given", "expected"),
    [
        (
            RESALES,
            {
                "building_year": 2030,
                "floor": 1,
                "total_floors": 1,
                "living_area": 60.0,
                "metro_distance_type": "Walk",
            },
            {
                "building_age": 0,
                "is_first_floor": True,
                "is_last_floor": True,
                "floor_ratio": 1.0,
            }
            | {
                "living_area_share": 1.0,
                "kitchen_area_share": None,
                "metro_is_walk": False,
                "has_balcony_int": None,
            },
        ),
        (
            RENTALS,
            {"furnished": True, "monthly_rent_rub": 30_000, "to_center_km": NAN},
            {
                "building_age": None,
                "furnished_status": "Yes",
                "pets_allowed_status": None,
                "listing_quarter": 1,
            }
            | {"rent_price_group": "<30k RUB", "distance_to_center_group": None},
        ),
        (
            NEW_BUILDS,
            {"subsidized_mortgage": False, "price_rub": 7_004_000},
            {
                "subsidized_mortgage_int": 0,
                "sale_price_group": "7-10 mln RUB",
                "market_type": "New Builds",
            },
        ),
    ],
)
def test_derived_columns(spark, market, given, expected):
    row = cleaning.clean_listings(
        make_source_df(spark, market.table, [given]), market
    ).first()
    assert {name: row[name] for name in expected} == expected


def test_keeps_rows_that_differ_only_in_dropped_column(spark):
    raw_df = make_source_df(
        spark, RESALES.table, [{"seller_type": "bank"}, {"seller_type": "Bank"}]
    )
    projected_df = cleaning.clean_listings(raw_df, RESALES, ["id"])
    assert projected_df.columns == ["id", "price_rub", "price_per_sqm"]
    assert projected_df.count() == 2


def test_validity_filters_are_pushed_down(spark, small_dir):
    plan = physical_plan(
        cleaning.select_valid_prices(
            read_source(spark, small_dir, RESALES.table), RESALES
        )
    )
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "GreaterThan(price_rub,0)" in pushed_filters
