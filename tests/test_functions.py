from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from flatlens.frames import create_small_dataframe
from flatlens.functions import dates, geo, hashing, labels, numbers
from tests.building import NAN, override_spark_conf
from tests.comparing import column


def apply(spark, column_fn, values, data_type="double"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return column(df.select(column_fn(col("x")).alias("y")), "y")


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2021-2-3",
        "2021-02",
        " 2021-02-03",
        "2021-02-03\n",
        "2021-02-03T10",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(spark, dates.parse_date, ["2024-02-29", *invalid], "string") == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_annuity_payments_repay_the_loan_exactly(spark):
    rates = [12.0, 0.0, -1.0, NAN, None]
    payment, *edge_case_payments = apply(
        spark, lambda rate: numbers.annuity_payment(lit(2400), rate, 2), rates
    )
    assert sum(payment / 1.01**month for month in range(1, 25)) == pytest.approx(2400)
    assert edge_case_payments == [100.0, None, None, None]


@pytest.mark.parametrize("share", [0, 0.01, 0.2, 0.5, 1])
def test_sample_contains_keys_with_hash_fraction_below_sampling_rate(spark, share):
    key = col("id").cast("string")
    is_consistent = hashing.is_in_sample(key, share) == (
        hashing.seeded_fraction(key) < share
    )
    assert spark.range(5000).filter(is_consistent).count() == 5000


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    start, end = (
        expr(f"TIMESTAMP_NTZ '2026-03-08 {time}'")
        for time in ("01:30:00", "02:30:00.25")
    )
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        row = (
            spark.range(1)
            .select(
                dates.seconds_between(start, end), dates.seconds_between(end, start)
            )
            .first()
        )
    assert tuple(row) == (3600.25, -3600.25)


def test_rounding_matches_numpy(spark):
    values = np.arange(-2000, 8000) * 0.005
    assert (
        apply(spark, numbers.round_half_even, values.tolist())
        == values.round(2).tolist()
    )
    assert apply(spark, numbers.round_half_even, [31.745, 0.125, None]) == [
        31.74,
        0.12,
        None,
    ]


def test_clip_preserves_nulls(spark):
    assert apply(
        spark, lambda x: numbers.clip(x, 0.0, 1.0), [-1.0, 0.4, 3.0, None]
    ) == [0.0, 0.4, 1.0, None]


def test_non_finite_yield_is_null(spark):
    yields = apply(
        spark,
        lambda price: numbers.gross_yield(lit(1000), price),
        [240_000.0, 0.0, 1e-320, NAN, None],
    )
    assert yields == [5.0, None, None, None, None]


@pytest.mark.parametrize(
    ("bands", "cases"),
    [
        (
            labels.DISTANCE_BANDS,
            {
                -0.1: None,
                0: "0-5 km",
                5: "0-5 km",
                5.01: "5-10 km",
                100: "25+ km",
                100.1: None,
            },
        ),
        (
            labels.RENT_BANDS,
            {30: "<30k RUB", 30.001: "30-50k RUB", 10_000: "150k+ RUB", NAN: None},
        ),
        (
            labels.SALE_PRICE_BANDS,
            {7: "<7 mln RUB", 7.004: "7-10 mln RUB", 10_001: None},
        ),
        (
            labels.INVESTMENT_SCORES,
            {
                5: "Low Yield",
                6: "Medium Yield",
                100: "High Yield",
                101: None,
                None: None,
            },
        ),
    ],
)
def test_band_upper_bounds_are_inclusive(spark, bands, cases):
    assert apply(spark, bands.of, list(cases)) == list(cases.values())


def test_labels(spark):
    assert apply(spark, labels.rooms_group, [0, 1, 2, 7, None], "long") == [
        "Studio",
        "1 room",
        "2 rooms",
        "7 rooms",
        None,
    ]
    assert apply(spark, labels.yes_no, [True, False, None], "boolean") == [
        "Yes",
        "No",
        None,
    ]


def test_great_circle_distance(spark):
    distances = apply(
        spark,
        lambda lon: geo.great_circle_km(lit(0.0), lit(0.0), lit(0.0), lon),
        [0.0, 90.0, 180.0],
    )
    assert distances == pytest.approx([0, np.pi * 6371 / 2, np.pi * 6371])
