"""District trends over time. Windows run over aggregates, so their partitions hold periods or districts, not listings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, trunc

from flatlens.frames import union_with_source
from flatlens.functions.numbers import annuity_payment, percent_change, percent_of
from flatlens.markets import (
    DISTRICT_KEYS,
    NEW_BUILDS,
    RENTALS,
    RESALES,
    SALE_MARKETS,
    Market,
)
from flatlens.operators.marts import compute_median_yields
from flatlens.operators.statistics import median, summarize

# Each market's name and price-level column in the district index.
INDEX_NAMES = {RESALES: "secondary", NEW_BUILDS: "newbuild", RENTALS: "rental"}
INDEX_PRICE_COLUMNS = {
    RESALES: "secondary_price_per_sqm",
    NEW_BUILDS: "newbuild_price_per_sqm",
    RENTALS: "rental_price_per_sqm_monthly",
}


def _previous_period_value(column: str, period: Column) -> Column:
    """Return the district's value in the previous period. Unlike ``lag``, a range frame returns null after a gap."""
    return F.max(column).over(
        Window.partitionBy(*DISTRICT_KEYS).orderBy(period).rangeBetween(-1, -1)
    )


def compute_district_yield_by_year(
    sales_df: DataFrame, rentals_df: DataFrame
) -> DataFrame:
    """Compute each district's gross yield, previous-year yield and rank for each year; ties share a rank."""
    keys = [*DISTRICT_KEYS, "listing_year"]
    rank = F.rank().over(
        Window.partitionBy("listing_year").orderBy(desc("rental_yield_pct"))
    )
    return compute_median_yields(sales_df, rentals_df, keys).select(
        *keys,
        "sale_listings",
        "rental_listings",
        "rental_yield_pct",
        _previous_period_value("rental_yield_pct", col("listing_year")).alias(
            "previous_yield_pct"
        ),
        rank.cast("long").alias("rank"),
    )


def compute_mortgage_coverage(
    sales_df: DataFrame,
    rentals_df: DataFrame,
    loan_to_value: float = 0.8,
    years: int = 20,
) -> DataFrame:
    """Compute median rent as a percentage of the median mortgage payment, per district and year with both.

    Unlike gross yield, this accounts for financing. Each payment uses the mortgage rate of its own listing, and sales
    without a usable rate are excluded.
    """
    keys = [*DISTRICT_KEYS, "listing_year"]
    payment = annuity_payment(
        col("price_rub") * loan_to_value, col("mortgage_rate_at_listing"), years
    )
    payments_df = sales_df.select(*keys, payment.alias("payment")).dropna()
    payment_stats_df = summarize(
        payments_df,
        keys,
        {"sale_listings": count("*"), "median_payment_rub": median("payment")},
    )
    rent_stats_df = summarize(
        rentals_df,
        keys,
        {
            "rental_listings": count("*"),
            "median_monthly_rent_rub": median("monthly_rent_rub"),
        },
    )
    coverage_pct = percent_of(col("median_monthly_rent_rub"), col("median_payment_rub"))
    return payment_stats_df.join(rent_stats_df, keys).withColumn(
        "cover_pct", coverage_pct
    )


def build_district_panel(listings: Mapping[Market, DataFrame]) -> DataFrame:
    """Build a monthly panel in the layout of the external district index from the three markets' clean listings."""
    keys = ["year_month", *DISTRICT_KEYS]

    def select_unit_prices(market: Market) -> DataFrame:
        month = trunc("date_posted", "month").alias("year_month")
        return listings[market].select(
            month, *DISTRICT_KEYS, col(market.unit_price).alias("unit_price")
        )

    unit_prices_df = union_with_source(
        "market",
        {name: select_unit_prices(market) for market, name in INDEX_NAMES.items()},
    )
    monthly_stats_df = summarize(
        unit_prices_df,
        [*keys, "market"],
        {"listings": count("*"), "level": median("unit_price")},
    )
    price_exprs = [
        f"max(if(market = '{name}', level, null)) AS {INDEX_PRICE_COLUMNS[key]}"
        for key, name in INDEX_NAMES.items()
    ]
    count_exprs = [
        f"max(if(market = '{name}', listings, 0)) AS n_listings_{name}"
        for name in INDEX_NAMES.values()
    ]
    panel_df = monthly_stats_df.groupBy(*keys).agg(
        *map(expr, price_exprs + count_exprs)
    )

    month_number = expr("year(year_month) * 12 + month(year_month)")
    for market in SALE_MARKETS:
        price_column = INDEX_PRICE_COLUMNS[market]
        change_pct = percent_change(
            col(price_column), _previous_period_value(price_column, month_number)
        )
        panel_df = panel_df.withColumn(
            f"{INDEX_NAMES[market]}_mom_change_pct", change_pct
        )
    return panel_df
