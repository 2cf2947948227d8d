"""Compare market segments by filter combination, market, price band and developer."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr

from flatlens.frames import union_all, union_with_source
from flatlens.functions.numbers import percent_change, percent_of
from flatlens.markets import DISTRICT_KEYS, RENTALS, Market
from flatlens.operators.statistics import median, summarize, compute_weighted_quantiles
from flatlens.sources.scratch import staged

SLICERS = ("market_type", "okrug", "listing_year", "rooms")


def compute_slicer_totals(
    sales_df: DataFrame, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Compute sale metrics for every combination of dashboard filters; a null filter means all of its values.

    Medians are not additive, so each combination is computed from the prices. Listings are pre-aggregated into counts
    per price, so only those counts are replicated for each grouping set.
    """
    measures = ["price_rub", "price_per_sqm"]
    keys = [*slicers, "measure"]
    unpivoted_df = sales_df.unpivot(list(slicers), measures, "measure", "amount")
    counts_df = staged(
        unpivoted_df.groupBy(*keys, expr("double(amount) AS amount")).agg(
            count("*").alias("weight")
        )
    )
    cube_df = staged(
        _expand_grouping_sets(counts_df, slicers)
        .groupBy(*keys, "amount")
        .agg(F.sum("weight").alias("weight"))
    )
    sums_df = cube_df.groupBy(*keys).agg(expr("sum(amount * weight) AS worth"))
    medians_df = compute_weighted_quantiles(cube_df, keys, {"middle": 0.5})
    agg_exprs = ["max(total) AS listings_count"]
    for name in measures:
        agg_exprs.append(
            f"sum(worth) FILTER (WHERE measure = '{name}') / max(total) AS avg_{name}"
        )
        agg_exprs.append(
            f"max(middle) FILTER (WHERE measure = '{name}') AS median_{name}"
        )
    return union_all([sums_df, medians_df]).groupBy(*slicers).agg(*map(expr, agg_exprs))


def _expand_grouping_sets(df: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of its non-null slicers, setting the other slicers to null."""
    masks = ", ".join(
        f"array({', '.join(mask)})"
        for mask in product(("false", "true"), repeat=len(slicers))
    )
    has_no_null_keys = " AND ".join(
        f"NOT (chosen[{i}] AND {name} IS NULL)" for i, name in enumerate(slicers)
    )
    masked_columns = {
        name: expr(f"if(chosen[{i}], {name}, null)") for i, name in enumerate(slicers)
    }
    exploded_df = df.selectExpr("*", f"explode(array({masks})) AS chosen")
    return (
        exploded_df.filter(has_no_null_keys).withColumns(masked_columns).drop("chosen")
    )


def compute_new_build_premium(
    resales_df: DataFrame, new_builds_df: DataFrame
) -> DataFrame:
    """Compute the new-build premium over resales in median price per square metre, per district and year with both."""
    keys = [*DISTRICT_KEYS, "listing_year"]
    resale_stats_df, new_build_stats_df = (
        summarize(
            df,
            keys,
            {
                f"{prefix}_listings": count("*"),
                f"{prefix}_price_per_sqm": median("price_per_sqm"),
            },
        )
        for prefix, df in (("secondary", resales_df), ("new_build", new_builds_df))
    )
    return resale_stats_df.join(new_build_stats_df, keys).select(
        *keys,
        "secondary_listings",
        "new_build_listings",
        "secondary_price_per_sqm",
        "new_build_price_per_sqm",
        percent_change(
            col("new_build_price_per_sqm"), col("secondary_price_per_sqm")
        ).alias("premium_pct"),
    )


def compute_price_band_mix(listings: Mapping[Market, DataFrame]) -> DataFrame:
    """Compute each price band's listing count and share within its market and year."""

    def select_price_bands(market: Market) -> DataFrame:
        band_column = "rent_price_group" if market == RENTALS else "sale_price_group"
        return listings[market].select(
            "listing_year", col(band_column).alias("price_group")
        )

    bands_df = union_with_source(
        "market", {market.label: select_price_bands(market) for market in listings}
    )
    counts_df = summarize(bands_df, bands_df.columns, {"listings_count": count("*")})
    total_listings = F.sum("listings_count").over(
        Window.partitionBy("market", "listing_year")
    )
    return counts_df.withColumn(
        "share_pct", percent_of(col("listings_count"), total_listings)
    )


def build_developer_summary(new_builds_df: DataFrame) -> DataFrame:
    """Summarize supply, prices and the share of subsidised mortgages per developer and complex class."""
    keys = ["developer", "complex_class"]
    measures = {
        "median_price_rub": median("price_rub"),
        "median_price_per_sqm": median("price_per_sqm"),
        "avg_area": avg("total_area"),
        "subsidized_pct": percent_of(
            count_if("subsidized_mortgage"), count("subsidized_mortgage")
        ),
    }
    supply_measures = {
        "listings_count": count("*"),
        "complexes": count_distinct("complex_id"),
    }
    return summarize(new_builds_df, keys, supply_measures | measures)
