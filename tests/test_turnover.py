from flatlens.operators import turnover
from tests.building import make_source_df, update
from tests.comparing import assert_same_rows

MINUTES_PER_DAY = 24 * 60

FEED = [
    update(1, "cut", 0),
    *[update(2, "cut", MINUTES_PER_DAY, monthly_rent_rub=40_000)] * 2,
    update(3, "cut", MINUTES_PER_DAY, monthly_rent_rub=-1, district="Elsewhere"),
    update(4, "cut", 3 * MINUTES_PER_DAY - 1, "withdraw"),
    update(5, "cut", 4 * MINUTES_PER_DAY, "withdraw"),
    update(6, "cut", 7 * MINUTES_PER_DAY),
    update(7, "stored", 0),
    update(8, "stored", MINUTES_PER_DAY, "withdraw"),
    update(9, "stored", 5 * MINUTES_PER_DAY),
    update(10, "stored", 6 * MINUTES_PER_DAY, monthly_rent_rub=60_000),
    update(11, "stored", 10 * MINUTES_PER_DAY, "withdraw"),
    update(12, "unknown", MINUTES_PER_DAY, "withdraw"),
    update(13, "waiting", 0),
    update(14, "waiting", 20 * MINUTES_PER_DAY, "viewed"),
    update(15, "nowhere", 0, okrug=None, district=None),
    update(16, "nowhere", 0, "withdraw"),
]


def offers(spark, feed):
    rentals_df = make_source_df(spark, "rentals", [{"id": "stored"}] * 2)
    return turnover.build_rental_offers(
        rentals_df, make_source_df(spark, "rental_updates", feed)
    )


def test_offer_spans_opening_upsert_to_next_withdrawal(spark, either_plan):
    expected = [
        ("cut", "North", "Riverside", 2, True, 50_000, 40_000),
        ("cut", "North", "Riverside", 3, False, 50_000, 50_000),
        ("stored", "North", "Riverside", 5, True, 50_000, 60_000),
        ("waiting", "North", "Riverside", 10, False, 50_000, 50_000),
        ("nowhere", None, None, 0, True, 50_000, 50_000),
    ]
    assert_same_rows(offers(spark, FEED[::-1]).collect(), expected)


def test_only_withdrawn_offers_count_towards_rent_cuts(spark):
    assert_same_rows(
        turnover.summarize_rent_cuts(offers(spark, FEED)).collect(),
        [("North", "Riverside", 2, 1, 1, 20.0, 50.0)],
    )


def test_open_offers_remain_at_risk_until_censored(spark):
    expected = [
        (2, 1, 0, 4, 75.0),
        (3, 0, 1, 3, 75.0),
        (5, 1, 0, 2, 37.5),
        (10, 0, 1, 1, 37.5),
    ]
    assert_same_rows(
        turnover.estimate_time_on_market(offers(spark, FEED)).drop("okrug").collect(),
        expected,
    )


def test_empty_feed_returns_empty_results(spark):
    empty_offers_df = offers(spark, [])
    assert (
        turnover.summarize_rent_cuts(empty_offers_df).isEmpty()
        and turnover.estimate_time_on_market(empty_offers_df).isEmpty()
    )
