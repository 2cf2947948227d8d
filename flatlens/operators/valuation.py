"""Listing-level price checks that do not require a model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    trunc,
    try_divide,
    unix_date,
)

from flatlens.frames import union_all
from flatlens.functions.numbers import gross_yield
from flatlens.markets import DISTRICT_KEYS, SALE_MARKETS
from flatlens.operators.joins import Lookup, as_of_join
from flatlens.operators.trends import INDEX_PRICE_COLUMNS


def compare_with_index(sales_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Divide each sale's price per square metre by the latest clean district index value as of its month."""
    join_keys = ["market_type", *DISTRICT_KEYS]
    price_columns = [
        col(INDEX_PRICE_COLUMNS[market]).alias(market.label) for market in SALE_MARKETS
    ]
    index_levels_df = (
        index_df.unpivot(
            ["year_month", *DISTRICT_KEYS], price_columns, "market_type", "level"
        )
        .filter("level > 0")
        .groupBy(*join_keys, trunc("year_month", "month").alias("month"))
        .agg(avg("level").alias("index_price_per_sqm"))
        .selectExpr(*join_keys, "month", "month AS index_month", "index_price_per_sqm")
    )
    listings_df = sales_df.select(
        "id",
        "market_type",
        "date_posted",
        *DISTRICT_KEYS,
        "price_per_sqm",
        trunc("date_posted", "month").alias("month"),
    )
    joined_df = as_of_join(listings_df, index_levels_df, join_keys, "month").drop(
        "month"
    )
    return joined_df.withColumn(
        "price_to_index", try_divide("price_per_sqm", "index_price_per_sqm")
    )


def compute_comparable_sales_yield(
    resales_df: DataFrame, rentals_df: DataFrame, lookback_days: int = 180
) -> DataFrame:
    """Value each rental from resales with the same district and room count posted up to ``lookback_days`` before it.

    Rentals are never joined to individual sales. Sales are aggregated per day, and each rolling sum is the difference
    of two running totals, so the work per segment is bounded by the number of dates.
    """
    segment_keys = [*DISTRICT_KEYS, "rooms"]
    keys = [*segment_keys, "date_posted"]
    sale_prices_df = resales_df.selectExpr(
        *keys, "CAST(price_per_sqm AS decimal(20)) AS unit_price"
    )
    rental_keys_df = rentals_df.selectExpr(*keys, "true AS asked")
    daily_df = (
        union_all([sale_prices_df, rental_keys_df])
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("unit_price").alias("sales"),
            F.sum("unit_price").alias("worth"),
            F.max("asked").alias("asked"),
        )
    )
    date_window = Window.partitionBy(segment_keys).orderBy(unix_date("date_posted"))

    def rolling_sum(column: str) -> Column:
        running_total, expired_total = (
            coalesce(
                F.sum(column).over(
                    date_window.rangeBetween(Window.unboundedPreceding, frame_end)
                ),
                lit(0),
            )
            for frame_end in (Window.currentRow, -lookback_days - 1)
        )
        return running_total - expired_total

    rolling_df = daily_df.select(
        *keys,
        "asked",
        rolling_sum("sales").alias("sales"),
        rolling_sum("worth").alias("worth"),
    )
    unit_prices_df = rolling_df.filter("asked").selectExpr(
        *keys, "sales", "try_divide(double(worth), sales) AS rate"
    )
    rental_columns = [
        "id",
        "date_posted",
        *segment_keys,
        "total_area",
        "monthly_rent_rub",
    ]
    estimated_price = col("rate") * col("total_area")
    return (
        Lookup(unit_prices_df, keys)
        .attach(rentals_df.select(*rental_columns))
        .select(
            *rental_columns,
            coalesce("sales", lit(0)).alias("comparables"),
            estimated_price.alias("estimated_price_rub"),
            gross_yield(col("monthly_rent_rub"), estimated_price).alias(
                "rental_yield_pct"
            ),
        )
    )
