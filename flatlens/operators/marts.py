"""Dashboard data marts built from cleaned sales and rentals. Values are not rounded here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from flatlens.frames import union_all
from flatlens.functions.dates import year_month_from_parts, year_month_label
from flatlens.functions.labels import INVESTMENT_SCORES
from flatlens.functions.numbers import gross_yield
from flatlens.markets import (
    DISTRICT_KEYS,
    MILLIONS,
    MONTH_KEYS,
    NEW_BUILDS,
    RENTALS,
    RESALES,
    THOUSANDS,
    Market,
    Unit,
)
from flatlens.operators.ranking import get_top_k
from flatlens.operators.statistics import (
    Measures,
    QuantileSearch,
    Summarizable,
    mean_and_median,
    median,
    summarize,
)

# The columns of the two listing-level tables, in published order.
SALES_LISTING_COLUMNS = """
    id listing_date listing_year_month listing_year listing_month listing_quarter market_type okrug district lat lon
    total_area rooms rooms_group floor total_floors is_first_floor is_last_floor floor_ratio metro_station metro_line
    metro_distance_min to_center_km distance_to_center_group sale_price_group price_rub price_mln price_per_sqm
    mortgage_rate_at_listing
""".split()
RENTAL_LISTING_COLUMNS = """
    id listing_date listing_year_month listing_year listing_month listing_quarter okrug district lat lon total_area
    rooms rooms_group floor total_floors is_first_floor is_last_floor floor_ratio building_year building_age
    building_type renovation furnished furnished_int furnished_status pets_allowed pets_allowed_int
    pets_allowed_status deposit_months metro_station metro_line metro_distance_min to_center_km
    distance_to_center_group rent_price_group monthly_rent_rub monthly_rent_thousand rent_per_sqm
""".split()

RENT_DIMENSIONS = (
    "rooms_group",
    "renovation",
    "furnished_status",
    "pets_allowed_status",
)


def with_listing_dates(listings: DataFrame) -> DataFrame:
    """Add the day and month columns that the dashboard filters by."""
    date_posted = col("date_posted")
    return listings.withColumns(
        {
            "listing_date": date_posted,
            "listing_year_month": year_month_label(date_posted),
        }
    )


def with_display_unit(summary: DataFrame, measure: str, unit: Unit) -> DataFrame:
    """Add copies of ``avg_<measure>_rub`` and ``median_<measure>_rub`` scaled to ``unit``, right after the median."""
    insert_at = summary.columns.index(f"median_{measure}_rub") + 1
    scaled_exprs = [
        f"{stat}_{measure}_rub / {unit.roubles} AS {stat}_{measure}_{unit.suffix}"
        for stat in ("avg", "median")
    ]
    return summary.selectExpr(
        *summary.columns[:insert_at], *scaled_exprs, *summary.columns[insert_at:]
    )


def build_sales_listings(sales: DataFrame) -> DataFrame:
    """Build the listing-level sales table."""
    return with_listing_dates(sales).select(*SALES_LISTING_COLUMNS)


def build_rentals_listings(rentals: DataFrame) -> DataFrame:
    """Build the listing-level rentals table."""
    return with_listing_dates(rentals).select(*RENTAL_LISTING_COLUMNS)


def build_quantile_search(
    listings: DataFrame, market: Market, row_count: int | None = None
) -> QuantileSearch:
    """Build a median search shared by the five summaries below, which accept it in place of the cleaned listings."""
    market_keys = [] if market == RENTALS else ["market_type"]
    market_groupings = [
        MONTH_KEYS,
        ["rooms", "rooms_group"],
        ["distance_to_center_group"],
    ]
    groupings = [
        DISTRICT_KEYS,
        ["okrug"],
        *([*market_keys, *keys] for keys in market_groupings),
    ]
    return QuantileSearch(
        listings,
        groupings,
        [median(market.price), median(market.unit_price)],
        row_count,
    )


def _sale_measures(**avg_columns: str) -> Measures:
    return {
        "sale_listings": count("*"),
        **mean_and_median("price_rub", "sale_price_rub"),
        **mean_and_median("price_per_sqm", "sale_price_per_sqm"),
        **{name: avg(column) for name, column in avg_columns.items()},
    }


def _rent_measures(**avg_columns: str) -> Measures:
    return {
        "rental_listings": count("*"),
        **mean_and_median("monthly_rent_rub"),
        **mean_and_median("rent_per_sqm"),
        **{name: avg(column) for name, column in avg_columns.items()},
    }


def _outer_join_summaries(
    sale_summary: DataFrame, rent_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the sale and rent summaries on ``keys``."""
    rent_columns = [name for name in rent_summary.columns if name not in keys]
    return sale_summary.join(rent_summary, list(keys), "full").select(
        *sale_summary.columns, *rent_columns
    )


def _median_yield() -> Column:
    return gross_yield(col("median_monthly_rent_rub"), col("median_sale_price_rub"))


def with_yield_and_score(areas: DataFrame) -> DataFrame:
    """Add each area's gross yield, based on median rent and median price, and the corresponding investment score."""
    with_yield = areas.withColumn("rental_yield_pct", _median_yield())
    return with_yield.withColumn(
        "investment_score", INVESTMENT_SCORES.of(col("rental_yield_pct"))
    )


def _rank_areas_by_yield(
    sale_summary: DataFrame, rent_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    total = expr("coalesce(sale_listings, 0) + coalesce(rental_listings, 0)")
    areas = _outer_join_summaries(sale_summary, rent_summary, keys).withColumn(
        "total_listings", total
    )
    return with_yield_and_score(areas).orderBy(desc("rental_yield_pct"), *keys)


def compute_median_yields(
    sales: DataFrame, rentals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute listing counts, median price, median rent and gross yield per group.

    By default, only groups with both sales and rentals are returned.
    """
    prices = summarize(
        sales,
        keys,
        {"sale_listings": count("*"), "median_sale_price_rub": median("price_rub")},
    )
    rents = summarize(
        rentals,
        keys,
        {
            "rental_listings": count("*"),
            "median_monthly_rent_rub": median("monthly_rent_rub"),
        },
    )
    return prices.join(rents, list(keys), how).withColumn(
        "rental_yield_pct", _median_yield()
    )


def summarize_district_sales(sales: Summarizable) -> DataFrame:
    """Aggregate sale prices and the mean area, distance to the centre and mortgage rate by district."""
    measures = _sale_measures(
        avg_sale_area="total_area",
        avg_sale_to_center_km="to_center_km",
        avg_mortgage_rate="mortgage_rate_at_listing",
    )
    return with_display_unit(
        summarize(sales, DISTRICT_KEYS, measures), "sale_price", MILLIONS
    )


def summarize_district_rentals(rentals: Summarizable) -> DataFrame:
    """Aggregate rents and the mean area and distance to the centre by district."""
    measures = _rent_measures(
        avg_rent_area="total_area", avg_rent_to_center_km="to_center_km"
    )
    return with_display_unit(
        summarize(rentals, DISTRICT_KEYS, measures), "monthly_rent", THOUSANDS
    )


def summarize_sales_by(sales: Summarizable, keys: Sequence[str]) -> DataFrame:
    """Compute the sale listing count, mean and median prices and mean area per group."""
    return summarize(sales, keys, _sale_measures(avg_sale_area="total_area"))


def summarize_rentals_by(rentals: Summarizable, keys: Sequence[str]) -> DataFrame:
    """Compute the rental listing count, mean and median rents and mean area per group."""
    return summarize(rentals, keys, _rent_measures(avg_rent_area="total_area"))


def district_summary(sales: Summarizable, rentals: Summarizable) -> DataFrame:
    """Summarize prices, rents, gross yield and investment score by district, sorted by descending yield."""
    return _rank_areas_by_yield(
        summarize_district_sales(sales),
        summarize_district_rentals(rentals),
        DISTRICT_KEYS,
    )


def build_okrug_summary(sales: Summarizable, rentals: Summarizable) -> DataFrame:
    """Summarize prices, rents, gross yield and investment score by okrug.

    Aggregates the listings directly because district medians cannot be rolled up.
    """
    return _rank_areas_by_yield(
        summarize_sales_by(sales, ["okrug"]),
        summarize_rentals_by(rentals, ["okrug"]),
        ["okrug"],
    )


def build_room_summary(sales: Summarizable, rentals: Summarizable) -> DataFrame:
    """Summarize sales and rentals by room count. Rental measures repeat per sale market, so do not sum them."""
    keys = ["rooms", "rooms_group"]
    return _outer_join_summaries(
        summarize_sales_by(sales, ["market_type", *keys]),
        summarize_rentals_by(rentals, keys),
        keys,
    )


def build_distance_summary(sales: Summarizable, rentals: Summarizable) -> DataFrame:
    """Summarize sales and rentals by distance band. Rental measures repeat per sale market, so do not sum them."""
    keys = ["distance_to_center_group"]
    return _outer_join_summaries(
        summarize(sales, ["market_type", *keys], _sale_measures()),
        summarize(rentals, keys, _rent_measures()),
        keys,
    )


def _with_month_label(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn(
        "year_month", year_month_from_parts(*map(col, MONTH_KEYS))
    )


def summarize_sales_by_month(sales: Summarizable) -> DataFrame:
    """Aggregate sale prices, areas and mortgage rates by month and market."""
    measures = {
        "listings_count": count("*"),
        **mean_and_median("price_rub"),
        **mean_and_median("price_per_sqm"),
        "avg_area": avg("total_area"),
        "avg_mortgage_rate": avg("mortgage_rate_at_listing"),
    }
    return _with_month_label(
        with_display_unit(
            summarize(sales, [*MONTH_KEYS, "market_type"], measures), "price", MILLIONS
        )
    )


def summarize_rentals_by_month(rentals: Summarizable) -> DataFrame:
    """Aggregate rents and areas by month."""
    measures = {
        "listings_count": count("*"),
        **mean_and_median("monthly_rent_rub"),
        **mean_and_median("rent_per_sqm"),
        "avg_area": avg("total_area"),
    }
    return _with_month_label(
        with_display_unit(
            summarize(rentals, MONTH_KEYS, measures), "monthly_rent", THOUSANDS
        )
    )


def compute_market_kpis(
    sales: Summarizable, rentals: Summarizable, districts: DataFrame
) -> DataFrame:
    """Compute the 13 market KPIs as (metric, value) rows. The yield is the unweighted mean over ``districts``."""
    sale_measures = {
        "secondary_listings": count_if(col("market_type") == RESALES.label),
        "new_builds_listings": count_if(col("market_type") == NEW_BUILDS.label),
        **_sale_measures(),
    }
    totals = [
        summarize(sales, [], sale_measures).withColumnRenamed(
            "sale_listings", "sales_listings"
        ),
        summarize(rentals, [], _rent_measures()),
        districts.agg(avg("rental_yield_pct").alias("avg_rental_yield_pct")),
    ]
    return union_all(df.unpivot([], df.columns, "metric", "value") for df in totals)


def summarize_rent_drivers(
    rentals: DataFrame, dimensions: Sequence[str] = RENT_DIMENSIONS
) -> DataFrame:
    """Compute the listing count and mean and median rent for each value of each string dimension."""
    by_dimension = rentals.unpivot(
        "monthly_rent_rub", list(dimensions), "dimension", "value"
    )
    measures = {"listings_count": count("*"), **mean_and_median("monthly_rent_rub")}
    return summarize(by_dimension, ["dimension", "value"], measures)


def get_top_median_price_districts(districts: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k rows of the district summary by median sale price per square metre."""
    with_sales = districts.filter("sale_listings IS NOT NULL").select(
        *DISTRICT_KEYS, "sale_listings", "median_sale_price_per_sqm", "rental_yield_pct"
    )
    return get_top_k(with_sales, k, desc("median_sale_price_per_sqm"), *DISTRICT_KEYS)
