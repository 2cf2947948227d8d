"""Exploratory market analysis on the raw, uncleaned sources."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.markets import RENTALS, RESALES
from flatlens.operators import exploration
from flatlens.plans.outputs import materialize_and_write_report
from flatlens.sources.raw import read_source, read_sources

_CHARTED_SOURCES = [market.table for market in exploration.CHARTED_MARKETS]


def secondary_by_district(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize raw resale prices by district."""
    report_df = exploration.prices_by_district(
        read_source(spark, data_dir, RESALES.table), RESALES
    )
    return materialize_and_write_report("secondary_by_district", report_df, output_dir)


def rentals_by_district(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize raw rents by district."""
    report_df = exploration.prices_by_district(
        read_source(spark, data_dir, RENTALS.table), RENTALS
    )
    return materialize_and_write_report("rentals_by_district", report_df, output_dir)


def market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city-wide price levels and interest rates per month."""
    return exploration.market_by_month(
        read_source(spark, data_dir, "district_prices_monthly")
    )


def price_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly resale, new-build and rent price series in long format."""
    return exploration.price_dynamics(market_by_month(spark, data_dir))


def asking_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw resale prices and rents."""
    return exploration.price_histograms(read_sources(spark, data_dir, _CHARTED_SOURCES))


def top_unit_price_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 districts by price per square metre, for resales and for rentals."""
    return exploration.dearest_districts(
        read_sources(spark, data_dir, _CHARTED_SOURCES)
    )
