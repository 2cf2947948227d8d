"""Market analyses beyond the dashboard's standard tables."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.markets import (
    DISTRICT_KEYS,
    MARKETS,
    NEW_BUILDS,
    RENTALS,
    RESALES,
    SALE_MARKETS,
)
from flatlens.operators import (
    intervals,
    metro,
    price_index,
    segments,
    trends,
    turnover,
    valuation,
)
from flatlens.plans.cleaned import district_monthly_clean
from flatlens.plans.inputs import (
    load_clean_market,
    load_clean_markets,
    load_clean_sales,
    load_sales_and_rentals,
)
from flatlens.sources.raw import read_source


def sales_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale metrics for every combination of the market, okrug, year and rooms filters."""
    return segments.compute_slicer_totals(
        load_clean_sales(spark, data_dir, *segments.SLICERS)
    )


def new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new-build premium over resales in price per square metre, per district and year."""
    return segments.compute_new_build_premium(
        *load_clean_markets(
            spark, data_dir, SALE_MARKETS, *DISTRICT_KEYS, "listing_year"
        ).values()
    )


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of listings across price bands, per market and year."""
    listings = load_clean_markets(
        spark, data_dir, MARKETS, "listing_year", "sale_price_group", "rent_price_group"
    )
    return segments.compute_price_band_mix(listings)


def developer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply, prices and subsidised mortgages per developer and complex class."""
    columns = (
        "developer",
        "complex_class",
        "complex_id",
        "total_area",
        "subsidized_mortgage",
    )
    return segments.build_developer_summary(
        load_clean_market(spark, data_dir, NEW_BUILDS, *columns)
    )


def district_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's gross yield and rank per year."""
    return trends.compute_district_yield_by_year(
        *load_sales_and_rentals(spark, data_dir, *DISTRICT_KEYS, "listing_year")
    )


def rent_mortgage_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent as a percentage of the payment on a 20-year, 80% loan-to-value mortgage, per district and year."""
    listings = load_sales_and_rentals(
        spark, data_dir, *DISTRICT_KEYS, "listing_year", "mortgage_rate_at_listing"
    )
    return trends.compute_mortgage_coverage(*listings)


def district_panel_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly district price levels and month-over-month changes from the listings."""
    return trends.build_district_panel(
        load_clean_markets(spark, data_dir, MARKETS, "date_posted", *DISTRICT_KEYS)
    )


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sale-price levels adjusted for changes in the mix of districts, markets and flat sizes."""
    return price_index.compute_mix_adjusted_index(
        load_clean_sales(spark, data_dir, "date_posted", *price_index.SEGMENT_KEYS)
    )


def district_yield_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each district's gross yield, to separate real differences from noise."""
    return intervals.bootstrap_yield_intervals(
        *load_sales_and_rentals(spark, data_dir, *DISTRICT_KEYS)
    )


def listing_vs_district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price per square metre with the external index for its district and month."""
    sales_df = load_clean_sales(
        spark, data_dir, "id", "market_type", "date_posted", *DISTRICT_KEYS
    )
    return valuation.compare_with_index(
        sales_df, district_monthly_clean(spark, data_dir)
    )


def comparable_sales_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rental's value and gross yield from recent comparable resales."""
    columns = ("id", "date_posted", *DISTRICT_KEYS, "rooms", "total_area")
    return valuation.compute_comparable_sales_yield(
        *load_clean_markets(spark, data_dir, [RESALES, RENTALS], *columns).values()
    )


def metro_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices, rents and gross yield per metro station, and flag whether it is in the reference table."""
    listings = load_sales_and_rentals(spark, data_dir, "metro_station", "metro_line")
    return metro.build_station_summary(
        *listings, read_source(spark, data_dir, "metro_stations")
    )


def nearest_metro_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resale listing's advertised station with the geographically nearest one."""
    resales_df = load_clean_market(
        spark, data_dir, RESALES, "id", "lat", "lon", "metro_station"
    )
    return metro.nearest_station(
        resales_df, read_source(spark, data_dir, "metro_stations")
    )


def rent_cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of rent cuts before withdrawal, per district."""
    return turnover.summarize_rent_cuts(_load_rental_offers(spark, data_dir))


def rental_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each okrug's rentals that are still listed after each number of days."""
    return turnover.estimate_time_on_market(_load_rental_offers(spark, data_dir))


def _load_rental_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.build_rental_offers(
        *(
            read_source(spark, data_dir, name)
            for name in (RENTALS.table, "rental_updates")
        )
    )
