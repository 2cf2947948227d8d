import pytest
from flatlens.plans import marts
from flatlens.sources.warehouse import Warehouse
from tests.building import read_csv_rows, write_sources
from tests.comparing import assert_same_rows


def duplicate_rows(rows):
    """Copy each row under two IDs so the min and max prices equal the outlier bounds and are not filtered out."""
    return [row | {"id": listing_id} for row in rows for listing_id in "ab"]


def test_districts_are_scored_and_sorted_before_rounding(spark, tmp_path):
    cases = {
        "high": (6_181_000, 31_900),
        "just over": (3_813_000, 15_900),
        "just under": (10_437_000, 43_450),
    }
    sales = [
        {"district": name, "price_rub": price} for name, (price, _) in cases.items()
    ] + [{"district": "unlet"}]
    rentals = [
        {"district": name, "monthly_rent_rub": rent}
        for name, (_, rent) in cases.items()
    ] + [{"district": None}]
    data_dir = write_sources(
        tmp_path / "in",
        secondary_market=duplicate_rows(sales),
        rentals=duplicate_rows(rentals),
    )
    summary_df = marts.district_summary(spark, data_dir, str(tmp_path))
    assert summary_df.first().rental_yield_pct == 31_900 * 12 / 6_181_000 * 100
    csv_rows = read_csv_rows(
        Warehouse(spark, str(tmp_path)).dashboard.path("district_summary")
    )
    actual = [
        (
            row["district"],
            row["rental_yield_pct"],
            row["investment_score"],
            row["total_listings"],
        )
        for row in csv_rows
    ]
    assert actual == [
        ("high", "6.19", "High Yield", "4"),
        ("just over", "5.0", "Medium Yield", "4"),
        ("just under", "5.0", "Low Yield", "4"),
        ("unlet", "", "", "2"),
    ]
    assert csv_rows[2]["median_sale_price_rub"] == "10437000.0"


def test_room_summary_keeps_sale_only_and_rental_only_groups(spark, tmp_path):
    data_dir = write_sources(
        tmp_path,
        secondary_market=[{"rooms": 1}],
        new_builds=[{"rooms": 0}, {"rooms": 1}],
        rentals=[{"rooms": 1}, {"rooms": 5}],
    )
    actual_df = marts.room_summary(spark, data_dir).select(
        "market_type", "rooms_group", "sale_listings", "rental_listings"
    )
    matched_rows = [
        ("Secondary Market", "1 room", 1, 1),
        ("New Builds", "1 room", 1, 1),
    ]
    assert_same_rows(
        actual_df.collect(),
        [*matched_rows, ("New Builds", "Studio", 1, None), (None, "5 rooms", None, 1)],
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


def test_market_kpis_for_empty_input(spark, empty_dir):
    kpis = dict(marts.market_kpi(spark, empty_dir).collect())
    assert len(kpis) == 13
    assert all(
        value == (0 if name.endswith("_listings") else None)
        for name, value in kpis.items()
    )
