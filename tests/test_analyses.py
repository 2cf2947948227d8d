from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from flatlens import settings
from flatlens.frames import create_small_dataframe
from flatlens.operators.intervals import bootstrap_yield_intervals
from flatlens.operators.metro import nearest_station
from flatlens.operators.price_index import compute_mix_adjusted_index
from flatlens.plans import analyses
from tests.building import override_spark_conf, write_sources
from tests.comparing import assert_same_rows

LISTING_SCHEMA = "id string, lat double, lon double, metro_station string"
STATION_SCHEMA = "station_name string, line string, lat double, lon double"


def test_nearest_station_matches_brute_force_worldwide(spark):
    rng = np.random.default_rng(1)
    stations = np.r_[
        rng.uniform([-90, -180], [90, 180], (1500, 2)),
        rng.normal([58, 46], 0.02, (1000, 2)),
    ]
    listings = np.r_[
        stations[::10] * 0.9999, [[90, 0], [-90, 180], [10, -180], [10, 180]]
    ]
    result_df = nearest_station(
        create_small_dataframe(
            spark,
            [(str(i), *point, None) for i, point in enumerate(listings.tolist())],
            LISTING_SCHEMA,
        ),
        create_small_dataframe(
            spark,
            [(str(i), None, *point) for i, point in enumerate(stations.tolist())],
            STATION_SCHEMA,
        ),
    )

    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]

    chord_lengths = np.linalg.norm(
        to_unit_vectors(listings)[:, None] - to_unit_vectors(stations), axis=2
    )
    expected = [
        (str(i), str(row.argmin()), float(2 * 6371 * np.arcsin(row.min() / 2)))
        for i, row in enumerate(chord_lengths)
    ]
    assert_same_rows(
        result_df.select("id", "nearest_station", "distance_km").collect(),
        expected,
        tolerance=1e-6,
    )


def test_nearest_station_handles_ties_and_invalid_coordinates(spark):
    stations = [
        ("B", "1", 0.0, -1.0),
        ("A", None, 0.0, 1.0),
        ("A", "2", 0.0, 1.0),
        ("0", "1", None, 0.0),
        ("0", "1", 0.0, 360.0),
    ]
    listings_df = create_small_dataframe(
        spark,
        [("tie", 0.0, 0.0, "B"), ("off", 91.0, 0.0, "A"), ("blank", None, 0.0, "A")],
        LISTING_SCHEMA,
    )
    result_df = nearest_station(
        listings_df, create_small_dataframe(spark, stations, STATION_SCHEMA)
    ).select("id", "nearest_station", "nearest_line", "names_nearest")
    assert_same_rows(
        result_df.collect(),
        [
            ("tie", "A", "2", False),
            ("off", None, None, None),
            ("blank", None, None, None),
        ],
    )
    assert [
        row.distance_km
        for row in nearest_station(
            listings_df, create_small_dataframe(spark, [], STATION_SCHEMA)
        ).collect()
    ] == [None] * 3


def test_comparables_use_inclusive_180_day_lookback(spark, tmp_path):
    rental_date = date(2024, 7, 1)
    price_by_age = {-1: 900, 0: 100, 180: 300, 181: 900}
    sales = [
        {"date_posted": str(rental_date - timedelta(age)), "price_per_sqm": price}
        for age, price in price_by_age.items()
    ]
    rentals = [
        {"id": "like", "date_posted": str(rental_date)},
        {"id": "unlike", "date_posted": str(rental_date), "rooms": 1},
    ]
    result_df = analyses.comparable_sales_yield(
        spark, write_sources(tmp_path, secondary_market=sales, rentals=rentals)
    )
    assert_same_rows(
        result_df.select("id", "comparables", "estimated_price_rub").collect(),
        [("like", 2, 10_000.0), ("unlike", 0, None)],
    )


def test_yield_intervals_match_reference_bootstrap(spark, either_plan):
    rng = np.random.default_rng(2)
    sizes = {
        "one": (1, 1),
        "two": (2, 2),
        "few": (7, 4),
        "many": (900, 301),
        "unlet": (5, 0),
    }
    prices = {
        district: rng.lognormal(16, 0.5, size).round()
        for district, (size, _) in sizes.items()
    }
    rents = {
        district: rng.lognormal(11, 0.4, size).round()
        for district, (_, size) in sizes.items()
    }
    sales_df, rentals_df = (
        create_small_dataframe(
            spark,
            [
                ("N", district, int(x))
                for district in amounts
                for x in amounts[district]
            ],
            f"okrug string, district string, {column} long",
        )
        for amounts, column in ((prices, "price_rub"), (rents, "monthly_rent_rub"))
    )
    result = sorted(bootstrap_yield_intervals(sales_df, rentals_df).collect())
    assert result == sorted(
        bootstrap_yield_intervals(
            sales_df.repartition(5), rentals_df.repartition(3)
        ).collect()
    )
    assert [row.district for row in result] == ["few", "many", "one", "two"]
    for row in result:
        price, rent = prices[row.district], rents[row.district]
        assert row[2:5] == (
            len(price),
            len(rent),
            np.median(rent) * 12 / np.median(price) * 100,
        )
        rent_medians, price_medians = (
            np.median(rng.choice(x, (10_000, len(x))), axis=1) for x in (rent, price)
        )
        quantiles = np.quantile(
            rent_medians * 12 / price_medians * 100, [0.01, 0.05, 0.95, 0.99]
        )
        assert quantiles[0] <= row.low_yield_pct <= quantiles[1]
        assert quantiles[2] <= row.high_yield_pct <= quantiles[3]


def test_price_index_chains_segments_and_adjusts_for_mix(spark):
    rows = [
        ("cheap", 1, 100),
        ("cheap", 2, 110),
        ("dear", 2, 990),
        ("dear", 2, 990),
        ("dear", 3, 1089),
        ("apart", 4, 500),
    ]
    sales_df = create_small_dataframe(
        spark,
        [
            ("New Builds", "N", district, 2, date(2024, month, 5), price)
            for district, month, price in rows
        ],
        "market_type string, okrug string, district string, rooms long, date_posted date, price_per_sqm long",
    )
    expected = [
        ("2024-01", 1, 100.0),
        ("2024-02", 3, 110.0),
        ("2024-03", 1, 121.0),
        ("2024-04", 1, None),
    ]
    assert_same_rows(compute_mix_adjusted_index(sales_df).collect(), expected)


@pytest.mark.parametrize(
    ("segment", "limit"),
    [("(month + turn) div 2", 5_000_000), ("(month + turn) % 3", 20)],
)
def test_price_index_scales_to_thousands_of_months(spark, segment, limit):
    months_df = (
        spark.range(5000)
        .selectExpr("id div 2 AS month", "id % 2 AS turn")
        .selectExpr("*", f"{segment} AS rooms")
    )
    sales_df = months_df.selectExpr(
        *(f"'one' AS {name}" for name in ("market_type", "okrug", "district")),
        "rooms",
        "add_months(date '1800-01-01', int(month)) AS date_posted",
        "(100 + month) * (1 + rooms % 7) AS price_per_sqm",
    )
    with override_spark_conf(spark, {settings.MAX_TASK_VALUES: limit}):
        index = [
            row.price_index
            for row in sorted(compute_mix_adjusted_index(sales_df).collect())
        ]
    assert index == pytest.approx(list(range(100, 2600)), rel=1e-8)
