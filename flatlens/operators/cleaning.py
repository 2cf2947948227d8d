"""Data cleaning: drop duplicates, invalid dates, invalid values and price outliers, then derive features."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from flatlens.functions.dates import calendar_part, parse_date, year_month_label
from flatlens.markets import Market
from flatlens.operators.distributions import describe_column
from flatlens.operators.features import add_features, get_required_raw_columns
from flatlens.operators.repeats import deduplicate_rows
from flatlens.sources.scratch import staged

# Prices outside these per-market quantiles are outliers.
TRIM_QUANTILES = (0.01, 0.99)

# Columns shared by resales and new builds, in the order of the combined sales table.
SALES_COLUMNS = """
    id date_posted listing_year listing_month listing_quarter market_type district okrug lat lon total_area rooms
    rooms_group floor total_floors is_first_floor is_last_floor floor_ratio metro_station metro_line
    metro_distance_min to_center_km distance_to_center_group sale_price_group price_rub price_mln price_per_sqm
    mortgage_rate_at_listing
""".split()


def get_validation_rules(market: Market) -> dict[str, Column]:
    """Return the rules for raw listings in evaluation order, keyed by rejection reason. A null result fails."""
    positive_cols = (
        market.price,
        market.unit_price,
        "total_area",
        "floor",
        "total_floors",
    )
    return {
        "bad_date": parse_date(col("date_posted")).isNotNull(),
        "invalid_value": expr(
            " AND ".join([*(f"{column} > 0" for column in positive_cols), "rooms >= 0"])
        ),
        "floor_above_top": expr("floor <= total_floors"),
    }


def is_valid(market: Market) -> Column:
    """Return a predicate that is true if all rules pass, else false or null. Supports Parquet predicate pushdown."""
    predicate = lit(True)
    for rule in get_validation_rules(market).values():
        predicate &= rule
    return predicate


def rejection_reason(market: Market) -> Column:
    """Return the name of the first rule that a raw listing fails, or null if it is valid."""
    return coalesce(
        *(
            when(rule, None).otherwise(reason)
            for reason, rule in get_validation_rules(market).items()
        )
    )


def filter_valid_listings(raw_df: DataFrame, market: Market) -> DataFrame:
    """Return the valid rows of a batch or streaming DataFrame, with ``date_posted`` cast to a date."""
    return raw_df.filter(is_valid(market)).withColumn(
        "date_posted", col("date_posted").try_cast("date")
    )


@dataclass(frozen=True)
class TrimBounds:
    """Lower and upper outlier bounds for a column. Both are None if the column has no values."""

    column: str
    low: float | None
    high: float | None

    def hold(self) -> Column:
        """Return a predicate matching rows within the bounds, inclusive."""
        return col(self.column).between(
            lit(self.low).cast("double"), lit(self.high).cast("double")
        )


def compute_trim_bounds(
    df: DataFrame, column: str, quantiles: tuple[float, float] = TRIM_QUANTILES
) -> TrimBounds:
    """Compute a column's exact lower and upper quantiles."""
    return TrimBounds(column, *describe_column(df, column, *quantiles).quantiles)


def trim_outliers(
    df: DataFrame, column: str, quantiles: tuple[float, float] = TRIM_QUANTILES
) -> DataFrame:
    """Keep the rows between two quantiles of a column."""
    return df.filter(compute_trim_bounds(df, column, quantiles).hold())


def select_valid_prices(raw_df: DataFrame, market: Market) -> DataFrame:
    """Select the prices of a market's valid, deduplicated rows, used to compute its outlier bounds."""
    return deduplicate_rows(filter_valid_listings(raw_df, market), keep=[market.price])


def compute_market_trim_bounds(
    raw_df: DataFrame, market: Market, quantiles: tuple[float, float] = TRIM_QUANTILES
) -> TrimBounds:
    """Compute the price outlier bounds used when cleaning a raw table."""
    return compute_trim_bounds(
        staged(select_valid_prices(raw_df, market)), market.price, quantiles
    )


def clean_listings(
    raw_df: DataFrame,
    market: Market,
    columns: Collection[str] | None = None,
    quantiles: tuple[float, float] = TRIM_QUANTILES,
) -> DataFrame:
    """Clean one market's listings and add derived columns.

    ``columns`` prunes the shuffle and output to the requested columns that exist for the market, plus its price and
    price per square metre.

    Deduplication shuffles every valid row, so its result is staged. The outlier bound computation and all later
    passes read Parquet instead of repeating the shuffle.
    """
    output_cols = (
        None if columns is None else {market.price, market.unit_price, *columns}
    )
    input_cols = output_cols and output_cols | get_required_raw_columns(
        market, output_cols
    )
    trimmed_df = trim_outliers(
        staged(deduplicate_rows(filter_valid_listings(raw_df, market), input_cols)),
        market.price,
        quantiles,
    )
    listings = add_features(trimmed_df, market, output_cols)
    return listings.drop(*input_cols - output_cols) if output_cols else listings


def union_sales(resales: DataFrame, new_builds: DataFrame) -> DataFrame:
    """Union the two cleaned sales markets on their shared columns, without further trimming or deduplication."""
    shared_cols = [name for name in SALES_COLUMNS if name in resales.columns]
    return resales.select(*shared_cols).unionByName(new_builds.select(*shared_cols))


def clean_district_index(raw_df: DataFrame) -> DataFrame:
    """Drop unparseable months from the monthly district index, deduplicate it and add calendar columns."""
    month = col("year_month")
    valid_df = (
        raw_df.withColumn("year_month", parse_date(month))
        .filter(month.isNotNull())
        .distinct()
    )
    calendar_cols = {
        part: calendar_part(month, part) for part in ("year", "month", "quarter")
    }
    return valid_df.withColumns(
        calendar_cols | {"year_month_text": year_month_label(month)}
    )
