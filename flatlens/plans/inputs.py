"""Load and clean listings directly from a raw data directory."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import map_concurrently
from flatlens.frames import union_with_source
from flatlens.markets import MARKETS, NEW_BUILDS, RENTALS, RESALES, SALE_MARKETS, Market
from flatlens.models.tasks import PRICE, TASKS, Task
from flatlens.operators.cleaning import clean_listings, union_sales
from flatlens.sources.raw import read_source


def load_clean_market(
    spark: SparkSession, data_dir: str, market: Market, *columns: str
) -> DataFrame:
    """Load one market's clean listings with their prices and the given columns, or all columns if none are given."""
    return clean_listings(
        read_source(spark, data_dir, market.table), market, columns or None
    )


def load_clean_markets(
    spark: SparkSession, data_dir: str, markets: Sequence[Market], *columns: str
) -> Mapping[Market, DataFrame]:
    """Load and clean several markets concurrently."""
    return map_concurrently(
        spark,
        lambda market: load_clean_market(spark, data_dir, market, *columns),
        markets,
    )


def load_clean_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the union of clean resales and new builds."""
    return union_sales(
        *load_clean_markets(spark, data_dir, SALE_MARKETS, *columns).values()
    )


def load_sales_and_rentals(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Load clean sales and clean rentals as separate DataFrames."""
    listings = load_clean_markets(spark, data_dir, MARKETS, *columns)
    return union_sales(listings[RESALES], listings[NEW_BUILDS]), listings[RENTALS]


def union_market_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Market], DataFrame],
) -> DataFrame:
    """Build a report for each raw listing table and union the results, with the table name in ``dataset``."""
    reports = map_concurrently(
        spark,
        lambda market: build_report(read_source(spark, data_dir, market.table), market),
        MARKETS,
    )
    return union_with_source(
        "dataset", {market.table: report_df for market, report_df in reports.items()}
    )


def load_task_listings(
    spark: SparkSession, data_dir: str, task: Task, *columns: str
) -> DataFrame:
    """Load a task's clean listings with the given columns, defaulting to all columns that its models read."""
    columns = columns or task.columns
    return (
        load_clean_sales(spark, data_dir, *columns)
        if task == PRICE
        else load_clean_market(spark, data_dir, RENTALS, *columns)
    )


def union_task_reports(
    spark: SparkSession, build_report: Callable[[Task], DataFrame]
) -> DataFrame:
    """Build reports for the price and rent tasks and union the results, with the task name in ``task``."""
    return union_with_source(
        "task",
        {
            task.name: report_df
            for task, report_df in map_concurrently(spark, build_report, TASKS).items()
        },
    )
