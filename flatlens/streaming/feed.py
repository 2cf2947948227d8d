"""Jobs that consume the rental change feed. An ``upsert`` contains a full listing, a ``withdraw`` only its id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from flatlens.frames import union_all
from flatlens.functions.dates import seconds_between
from flatlens.markets import RENTALS
from flatlens.operators.cleaning import is_valid, filter_valid_listings
from flatlens.operators.features import add_features
from flatlens.operators.investment import (
    PRICE,
    RATE,
    RENT,
    YIELD,
    MortgageRates,
    Predictor,
    score_rentals,
)
from flatlens.sources import files
from flatlens.sources.scratch import checkpoint_table
from flatlens.streaming.copies import deduplicate_by_key
from flatlens.streaming.job import StreamJob, batch_job
from flatlens.streaming.merge_table import MergeTable

# These columns determine a listing's latest update, regardless of arrival order.
UPDATE_ORDER = ("changed_at", "update_id")

LATE_AFTER_SECONDS = 3600


def is_upsert() -> Column:
    """Return a predicate for updates that insert or replace a listing."""
    return col("change_type") == "upsert"


def is_withdrawal() -> Column:
    """Return a predicate for updates that take a listing off the market."""
    return col("change_type") == "withdraw"


def filter_supported_updates(feed: DataFrame) -> DataFrame:
    """Keep upserts and withdrawals, dropping all other change types."""
    return feed.filter(is_upsert() | is_withdrawal())


def as_initial_upserts(rentals_df: DataFrame) -> DataFrame:
    """Convert stored listings to upserts that sort before every feed update."""
    return rentals_df.selectExpr(
        "*",
        "'upsert' AS change_type",
        "CAST(null AS timestamp_ntz) AS changed_at",
        "bigint(null) AS update_id",
    )


def track_feed_quality(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain daily counts of deliveries, distinct updates, withdrawals, invalid upserts and late updates."""
    change_date = col("changed_at").cast("date").alias("change_date")
    updates_df = feed.select(
        change_date,
        "update_id",
        is_withdrawal().alias("withdraws"),
        (is_upsert() & ~is_valid(RENTALS).eqNullSafe(True)).alias("is_invalid"),
        seconds_between(col("changed_at"), col("received_at")).alias("delay"),
    )
    events_df = union_all(
        [
            feed.select(change_date, lit(True).alias("delivered")),
            deduplicate_by_key(updates_df, ["update_id"]),
        ]
    )
    daily_metrics_df = events_df.groupBy("change_date").agg(
        count("delivered").alias("deliveries"),
        count("update_id").alias("updates"),
        count_if("withdraws").alias("withdrawals"),
        count_if("is_invalid").alias("invalid_upserts"),
        count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_updates"),
        F.max("delay").alias("max_delay_seconds"),
    )
    table = MergeTable(feed.sparkSession, files.join(folder, "days"), ["change_date"])
    return batch_job(folder, daily_metrics_df, table.merge, table.read)


def score_incoming_listings(
    feed: DataFrame,
    rates: MortgageRates,
    price_model: Predictor,
    rent_model: Predictor,
    folder: str,
) -> StreamJob:
    """Append the predicted price, rent, yield and score of each valid upsert exactly once, even if redelivered."""
    upserts_df = deduplicate_by_key(
        filter_valid_listings(feed.filter(is_upsert()), RENTALS), ["update_id"]
    )
    columns = [
        "update_id",
        "id",
        "date_posted",
        "monthly_rent_rub",
        RATE,
        PRICE,
        RENT,
        YIELD,
        "investment_score",
    ]
    table = MergeTable(feed.sparkSession, files.join(folder, "scored"), ["update_id"])

    # Score per micro-batch: a large forest model needs several passes, which a streaming plan does not support.
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_rentals(
            add_features(checkpoint_table(batch_df), RENTALS),
            rates,
            price_model,
            rent_model,
        )
        table.append(scored_df.select(columns), batch_id)

    return batch_job(folder, upserts_df, score_batch, table.read)
