"""Streaming jobs for newly posted listings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from flatlens.functions.dates import year_month_label
from flatlens.markets import Market
from flatlens.operators.cleaning import (
    TrimBounds,
    rejection_reason,
    filter_valid_listings,
)
from flatlens.sources import files
from flatlens.streaming.copies import deduplicate_streams
from flatlens.streaming.job import StreamJob, append_job, batch_job
from flatlens.streaming.merge_table import MergeTable


def validate_listings(stream: DataFrame, market: Market, folder: str) -> StreamJob:
    """Deduplicate listings, appending valid ones to ``accepted`` and invalid ones to ``quarantine``.

    Price outliers are accepted because their bounds depend on data that has not arrived yet.
    """
    invalid_df = stream.withColumn("reason", rejection_reason(market)).filter(
        "reason IS NOT NULL"
    )
    outputs = {
        "accepted": filter_valid_listings(stream, market),
        "quarantine": invalid_df,
    }
    return append_job(
        folder,
        {
            name: deduplicate_streams({name: df}).drop("dataset")
            for name, df in outputs.items()
        },
    )


def track_sales_by_month(
    streams: Mapping[Market, DataFrame],
    bounds: Mapping[Market, TrimBounds],
    folder: str,
) -> StreamJob:
    """Maintain listing counts and averages per month and market, using precomputed outlier bounds."""
    sales_df = deduplicate_streams(
        {
            market.label: filter_valid_listings(stream, market).filter(
                bounds[market].hold()
            )
            for market, stream in streams.items()
        },
        keep=[
            "date_posted",
            "price_rub",
            "price_per_sqm",
            "total_area",
            "mortgage_rate_at_listing",
        ],
    )
    month = year_month_label(col("date_posted")).alias("year_month")
    monthly_metrics_df = sales_df.groupBy(
        month, col("dataset").alias("market_type")
    ).agg(
        count("*").alias("listings_count"),
        avg("price_rub").alias("avg_price_rub"),
        avg("price_per_sqm").alias("avg_price_per_sqm"),
        avg("total_area").alias("avg_area"),
        avg("mortgage_rate_at_listing").alias("avg_mortgage_rate"),
    )
    table = MergeTable(
        sales_df.sparkSession,
        files.join(folder, "months"),
        ["year_month", "market_type"],
    )
    return batch_job(folder, monthly_metrics_df, table.merge, table.read)
