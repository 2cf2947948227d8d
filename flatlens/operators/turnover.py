"""Rental time on market and rent changes, derived from the change feed.

Gross yield assumes that a flat is rented immediately at the asking rent. These tables measure how far the market
deviates from that assumption.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    product,
    struct,
    timestamp_diff,
    when,
)

from flatlens.functions.numbers import percent_of
from flatlens.markets import DISTRICT_KEYS, RENTALS
from flatlens.operators.cleaning import is_valid
from flatlens.operators.ranking import with_preceding_aggregate
from flatlens.operators.statistics import median, summarize
from flatlens.sources.scratch import staged


def build_rental_offers(rentals_df: DataFrame, change_feed_df: DataFrame) -> DataFrame:
    """Sessionize the change feed into one row per offer, from a listing's opening upsert to its next withdrawal.

    Each offer has the district of its opening upsert, the first and last rent among its valid upserts, and the whole
    ``days`` until withdrawal (if ``is_withdrawn``) or the feed's last change. Listings in ``rentals_df`` predate the
    feed and have an unknown start time, so they are included only once relisted. Redelivered events are deduplicated.
    """
    updates_df = change_feed_df.filter("change_type IN ('upsert', 'withdraw')").select(
        "id",
        "changed_at",
        "update_id",
        *DISTRICT_KEYS,
        (col("change_type") == "withdraw").alias("withdraws"),
        when(
            (col("change_type") == "upsert") & is_valid(RENTALS), col(RENTALS.price)
        ).alias("rent"),
    )
    updates_df = staged(updates_df.distinct())
    sort_keys = ["changed_at", "update_id"]
    # The number of earlier withdrawals of a listing identifies the offer that an update belongs to.
    sessionized_df = with_preceding_aggregate(
        updates_df.withColumn("offer", expr("bigint(withdraws)")),
        ["id"],
        sort_keys,
        "offer",
        F.sum,
    )
    rent_event = when(col("rent").isNotNull(), struct(*sort_keys, "rent"))
    offers_df = (
        sessionized_df.fillna({"offer": 0})
        .groupBy("id", "offer")
        .agg(
            F.min(when(~col("withdraws"), struct(*sort_keys, *DISTRICT_KEYS))).alias(
                "opening"
            ),
            F.max(when(col("withdraws"), col("changed_at"))).alias("withdrawn_at"),
            F.min(rent_event)["rent"].alias("first_rent_rub"),
            F.max(rent_event)["rent"].alias("last_rent_rub"),
        )
    )
    # Only first offers can predate the feed. Restricting the join to them keeps the join key unique on both sides.
    new_listings_df = offers_df.filter("offer = 0").join(
        rentals_df.select("id").distinct(), "id", "anti"
    )
    eligible_offers_df = new_listings_df.unionByName(offers_df.filter("offer > 0"))
    end_time = coalesce("withdrawn_at", updates_df.agg(F.max("changed_at")).scalar())
    return eligible_offers_df.filter("opening IS NOT NULL").select(
        "id",
        *(f"opening.{key}" for key in DISTRICT_KEYS),
        timestamp_diff("DAY", "opening.changed_at", end_time).alias("days"),
        col("withdrawn_at").isNotNull().alias("is_withdrawn"),
        "first_rent_rub",
        "last_rent_rub",
    )


def summarize_rent_cuts(offers_df: DataFrame) -> DataFrame:
    """Count withdrawn offers that ended below or above their first rent, and compute the median cut, per district.

    Offers without a district or a valid rent are excluded. The median is null where no rent was cut.
    """
    first_rent = col("first_rent_rub")
    last_rent = col("last_rent_rub")
    withdrawn_df = offers_df.filter(
        col("is_withdrawn") & first_rent.isNotNull()
    ).select(
        *DISTRICT_KEYS,
        when(
            last_rent < first_rent, percent_of(first_rent - last_rent, first_rent)
        ).alias("cut"),
        (last_rent > first_rent).alias("is_raised"),
    )
    measures = {
        "withdrawn_offers": count("*"),
        "cut_offers": count("cut"),
        "raised_offers": count_if("is_raised"),
        "median_cut_pct": median("cut"),
    }
    district_stats_df = summarize(staged(withdrawn_df), DISTRICT_KEYS, measures)
    return district_stats_df.withColumn(
        "cut_share_pct", percent_of(col("cut_offers"), col("withdrawn_offers"))
    )


def estimate_time_on_market(offers_df: DataFrame) -> DataFrame:
    """Compute each okrug's Kaplan-Meier survival curve: the share of offers still listed after each number of days.

    Offers that are ``still_open`` when the feed ends are right-censored and count as ``at_risk`` while observed.
    Excluding them would underestimate time on market. The windows run over daily counts, not individual offers.
    """
    count_exprs = count_if("is_withdrawn").alias("withdrawn"), count_if(
        ~col("is_withdrawn")
    ).alias("still_open")
    daily_counts_df = (
        offers_df.dropna(subset="okrug").groupBy("okrug", "days").agg(*count_exprs)
    )
    okrug_window = Window.partitionBy("okrug")
    at_risk = F.sum(col("withdrawn") + col("still_open")).over(
        okrug_window.orderBy(desc("days"))
    )
    survival_probability = product(1 - col("withdrawn") / col("at_risk")).over(
        okrug_window.orderBy("days")
    )
    return daily_counts_df.withColumn("at_risk", at_risk).withColumn(
        "still_offered_pct", 100 * survival_probability
    )
