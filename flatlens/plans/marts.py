"""Queries for the individual dashboard marts. Summaries are published rounded and returned unrounded."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.frames import round_doubles
from flatlens.markets import DISTRICT_KEYS, MONTH_KEYS, RENTALS
from flatlens.operators import marts
from flatlens.operators.cleaning import SALES_COLUMNS
from flatlens.plans.inputs import (
    load_clean_market,
    load_clean_sales,
    load_sales_and_rentals,
)
from flatlens.plans.outputs import materialize_and_publish_summary
from flatlens.sources.warehouse import Warehouse

_DISTRICT_INPUT_COLUMNS = (
    *DISTRICT_KEYS,
    "total_area",
    "to_center_km",
    "mortgage_rate_at_listing",
)


def sales_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the listing-level sales table with rounded values."""
    listings = round_doubles(
        marts.build_sales_listings(load_clean_sales(spark, data_dir, *SALES_COLUMNS))
    )
    Warehouse(spark, output_dir).dashboard.write("sales_listings", listings)
    return listings


def rentals_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the listing-level rentals table with rounded values."""
    listings = round_doubles(
        marts.build_rentals_listings(load_clean_market(spark, data_dir, RENTALS))
    )
    Warehouse(spark, output_dir).dashboard.write("rentals_listings", listings)
    return listings


def district_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices, rents, gross yield and investment score by district."""
    summary = marts.district_summary(
        *load_sales_and_rentals(spark, data_dir, *_DISTRICT_INPUT_COLUMNS)
    )
    return materialize_and_publish_summary("district_summary", summary, output_dir)


def okrug_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices, rents, gross yield and investment score by okrug."""
    summary = marts.build_okrug_summary(
        *load_sales_and_rentals(spark, data_dir, "okrug", "total_area")
    )
    return materialize_and_publish_summary("okrug_summary", summary, output_dir)


def sales_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize sale prices, areas and mortgage rates by month and market."""
    sales = load_clean_sales(
        spark,
        data_dir,
        *MONTH_KEYS,
        "market_type",
        "total_area",
        "mortgage_rate_at_listing"
    )
    return materialize_and_publish_summary(
        "sales_by_month", marts.summarize_sales_by_month(sales), output_dir
    )


def rentals_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize rents and areas by month."""
    rentals = load_clean_market(spark, data_dir, RENTALS, *MONTH_KEYS, "total_area")
    return materialize_and_publish_summary(
        "rentals_by_month", marts.summarize_rentals_by_month(rentals), output_dir
    )


def room_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize rents and per-market sale prices by number of rooms."""
    listings = load_sales_and_rentals(
        spark, data_dir, "market_type", "rooms", "rooms_group", "total_area"
    )
    return materialize_and_publish_summary(
        "room_summary", marts.build_room_summary(*listings), output_dir
    )


def distance_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize rents and per-market sale prices by distance from the city center."""
    listings = load_sales_and_rentals(
        spark, data_dir, "market_type", "distance_to_center_group"
    )
    return materialize_and_publish_summary(
        "distance_summary", marts.build_distance_summary(*listings), output_dir
    )


def market_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 13 market-wide KPIs."""
    sales, rentals = load_sales_and_rentals(
        spark, data_dir, "market_type", *DISTRICT_KEYS
    )
    kpis = marts.compute_market_kpis(
        sales, rentals, marts.compute_median_yields(sales, rentals, DISTRICT_KEYS)
    )
    return materialize_and_publish_summary("market_kpi", kpis, output_dir)


def rent_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rents by rooms, renovation, furnishing and pet policy."""
    return marts.summarize_rent_drivers(
        load_clean_market(spark, data_dir, RENTALS, *marts.RENT_DIMENSIONS)
    )


def top_median_price_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 districts by median sale price per square meter, with their yields."""
    districts = marts.district_summary(
        *load_sales_and_rentals(spark, data_dir, *_DISTRICT_INPUT_COLUMNS)
    )
    return marts.get_top_median_price_districts(districts)
