"""Data for the four dashboard pages, as one long-format table of (page, figure, label, series, value).

A figure is a chart or a row of KPI cards. ``label`` is the category axis value and ``series`` is the measure name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, concat_ws, count, desc, lit

from flatlens.concurrency import map_concurrently
from flatlens.frames import round_doubles, union_all, union_with_source
from flatlens.markets import DISTRICT_KEYS
from flatlens.operators.investment import PRICE, RENT, YIELD
from flatlens.operators.marts import RENT_DIMENSIONS
from flatlens.operators.profiling import Tables
from flatlens.operators.statistics import mean_and_median, summarize
from flatlens.operators.trends import INDEX_PRICE_COLUMNS
from flatlens.sources.scratch import staged

# Published tables that the pages read from.
TABLES = """
    market_kpi district_summary okrug_summary district_monthly sales_listings sales_by_month room_summary
    distance_summary rentals_listings rentals_by_month investment_predictions district_investment_summary
    okrug_investment_summary
""".split()

TOP_DISTRICTS = 10


def build_page_measures(tables: Tables) -> DataFrame:
    """Build the measures for all figures on all pages, rounded for display."""
    page_builders = {
        "overview": _build_overview_page,
        "sales": _build_sales_page,
        "rentals": _build_rentals_page,
        "investment": _build_investment_page,
    }
    figures_by_page = map_concurrently(
        tables["market_kpi"].sparkSession,
        lambda page: union_all(page_builders[page](tables)),
        page_builders,
    )
    return round_doubles(union_with_source("page", figures_by_page))


def _build_overview_page(tables: Tables) -> list[DataFrame]:
    price_measures = {
        f"avg_{column}": avg(column) for column in INDEX_PRICE_COLUMNS.values()
    }
    monthly_prices = summarize(
        tables["district_monthly"], ["year_month_text"], price_measures
    )
    okrug_series = ["sale_listings", "rental_listings", "rental_yield_pct"]
    return [
        tables["market_kpi"].selectExpr(
            "'headline' AS figure", "'All' AS label", "metric AS series", "value"
        ),
        _build_chart("by_okrug", tables["okrug_summary"], ["okrug"], okrug_series),
        _build_chart(
            "price_levels_by_month",
            monthly_prices,
            ["year_month_text"],
            list(price_measures),
        ),
        _build_top_districts_chart(tables["district_summary"], "rental_yield_pct"),
    ]


def _build_sales_page(tables: Tables) -> list[DataFrame]:
    price_series = [
        "sale_listings",
        "avg_sale_price_rub",
        "median_sale_price_rub",
        "median_sale_price_per_sqm",
    ]
    monthly_series = ["listings_count", "median_price_mln", "median_price_per_sqm"]
    return [
        _build_breakdowns(
            tables["sales_listings"],
            ["market_type", "sale_price_group"],
            ["price_rub", "price_per_sqm"],
        ),
        _build_chart(
            "by_month",
            tables["sales_by_month"],
            ["market_type", "year_month"],
            monthly_series,
        ),
        _build_chart(
            "by_rooms_group",
            tables["room_summary"],
            ["market_type", "rooms_group"],
            price_series,
        ),
        _build_chart(
            "by_distance",
            tables["distance_summary"],
            ["market_type", "distance_to_center_group"],
            price_series,
        ),
        _build_top_districts_chart(
            tables["district_summary"], "median_sale_price_per_sqm"
        ),
    ]


def _build_rentals_page(tables: Tables) -> list[DataFrame]:
    monthly_series = [
        "listings_count",
        "median_monthly_rent_thousand",
        "median_rent_per_sqm",
    ]
    return [
        _build_breakdowns(
            tables["rentals_listings"],
            RENT_DIMENSIONS,
            ["monthly_rent_rub", "rent_per_sqm"],
        ),
        _build_chart(
            "by_month", tables["rentals_by_month"], ["year_month"], monthly_series
        ),
        _build_top_districts_chart(
            tables["district_summary"], "median_monthly_rent_rub"
        ),
    ]


def _build_investment_page(tables: Tables) -> list[DataFrame]:
    dimensions = ["investment_score", "distance_to_center_group", "rooms_group"]
    return [
        _build_breakdowns(
            tables["investment_predictions"], dimensions, [PRICE, RENT, YIELD]
        ),
        _build_chart(
            "by_okrug",
            tables["okrug_investment_summary"],
            ["okrug"],
            ["listings_count", f"median_{YIELD}"],
        ),
        _build_top_districts_chart(
            tables["district_investment_summary"], f"median_{YIELD}"
        ),
    ]


def _build_chart(
    figure: str, summary: DataFrame, axis_columns: Sequence[str], series: Sequence[str]
) -> DataFrame:
    """Unpivot the ``series`` columns of a summary into chart rows, without further aggregation."""
    labelled_df = summary.withColumns(
        {"figure": lit(figure), "label": concat_ws(" / ", *axis_columns)}
    )
    return labelled_df.dropna(subset=list(axis_columns)).unpivot(
        ["figure", "label"], list(series), "series", "value"
    )


def _build_top_districts_chart(districts: DataFrame, measure: str) -> DataFrame:
    top_districts = (
        districts.dropna(subset=measure)
        .orderBy(desc(measure), *DISTRICT_KEYS)
        .limit(TOP_DISTRICTS)
    )
    return _build_chart("top_districts", top_districts, DISTRICT_KEYS, [measure])


def _build_breakdowns(
    listings: DataFrame, dimensions: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Build a page's KPI cards and one chart per dimension in a single aggregation.

    The input is staged so the large CSV is parsed only once.
    """
    stack_args = ", ".join(
        ["'headline', 'All'", *(f"'by_{name}', {name}" for name in dimensions)]
    )
    stacked_df = staged(listings.select(*dimensions, *value_columns)).selectExpr(
        f"stack({len(dimensions) + 1}, {stack_args}) AS (figure, label)", *value_columns
    )
    measures = {"listings_count": count("*")}
    for column in value_columns:
        measures |= mean_and_median(column)
    keys = ["figure", "label"]
    return summarize(stacked_df, keys, measures).unpivot(
        keys, list(measures), "series", "value"
    )
