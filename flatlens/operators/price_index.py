"""Mix-adjusted monthly price index, which controls for changes in the composition of listings.

Fits ``ln(price per square metre) = month effect + segment effect`` by least squares. Eliminating the segment effects
leaves one equation per month. That system is solved with matrix-free conjugate gradients, where each iteration is one
pass over the non-empty (segment, month) cells. The solver's vectors have one entry per month, so four-digit years
limit their length to 119,988.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, ln, struct, to_json

from flatlens import settings
from flatlens.frames import create_small_dataframe
from flatlens.functions.dates import year_month_label
from flatlens.markets import DISTRICT_KEYS
from flatlens.operators.statistics import summarize
from flatlens.sources.scratch import checkpoint_table

SEGMENT_KEYS = ("market_type", *DISTRICT_KEYS, "rooms")

# Convergence threshold for the absolute value of each month's mean residual, on the log scale.
_TOLERANCE = 1e-13

# Takes one value per month, computes each segment's listing-weighted mean, and sums it over each month's listings.
_Smoother = Callable[[np.ndarray], np.ndarray]


def compute_mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute the listing count and price index per month, with the earliest month as base 100.

    The index is null for months not connected to the base month through a chain of shared segments.
    """
    prices = sales.select(
        *SEGMENT_KEYS,
        year_month_label(col("date_posted")).alias("year_month"),
        "price_per_sqm"
    )
    cells = summarize(
        prices,
        [*SEGMENT_KEYS, "year_month"],
        {"listings": count("*"), "level": avg(ln("price_per_sqm"))},
    )
    cells = checkpoint_table(
        cells.withColumn(
            "excess", col("listings") * (col("level") - _segment_mean("level"))
        )
    )

    totals_df = cells.groupBy("year_month").agg(
        F.sum("listings").alias("listings_count"), F.sum("excess").alias("excess")
    )
    totals_arrow = totals_df.toArrow().sort_by("year_month")
    month_labels = totals_arrow["year_month"].to_pylist()
    effects = _solve_month_effects(
        _make_smoother(cells, month_labels),
        totals_arrow["listings_count"].to_numpy(),
        totals_arrow["excess"].to_numpy(),
    )
    index_values = [
        None if np.isnan(effect) else 100 * float(np.exp(effect)) for effect in effects
    ]
    index_df = create_small_dataframe(
        sales.sparkSession,
        zip(month_labels, index_values),
        "year_month string, price_index double",
    )
    return totals_df.drop("excess").join(broadcast(index_df), "year_month")


def _segment_mean(column: str) -> Column:
    window = Window.partitionBy(*SEGMENT_KEYS)
    return F.sum(col("listings") * col(column)).over(window) / F.sum("listings").over(
        window
    )


def _make_smoother(cells: DataFrame, month_labels: list[str]) -> _Smoother:
    """Return a smoother that runs in Spark, or on the driver if there are few enough cells to collect."""
    spark = cells.sparkSession

    def smooth_in_spark(values: np.ndarray) -> np.ndarray:
        values_df = create_small_dataframe(
            spark, zip(month_labels, values.tolist()), "year_month string, value double"
        )
        segment_means = cells.join(broadcast(values_df), "year_month").withColumn(
            "mean", _segment_mean("value")
        )
        monthly_sums = segment_means.groupBy("year_month").agg(
            expr("sum(listings * mean)")
        )
        return monthly_sums.toArrow().sort_by("year_month")[1].to_numpy()

    if cells.count() > settings.max_window_rows(spark):
        return smooth_in_spark
    segments, months, listing_counts = (
        cells.select(to_json(struct(*SEGMENT_KEYS)), "year_month", "listings")
        .toArrow()
        .columns
    )
    segment_idx = segments.combine_chunks().dictionary_encode().indices.to_numpy()
    month_idx = np.searchsorted(np.array(month_labels, object), months.to_numpy())
    weights = listing_counts.to_numpy()
    segment_shares = weights / np.bincount(segment_idx, weights)[segment_idx]
    return lambda values: np.bincount(
        month_idx,
        weights
        * np.bincount(segment_idx, segment_shares * values[month_idx])[segment_idx],
    )


def _solve_month_effects(
    smooth: _Smoother, listing_counts: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``listing_counts * effects - smooth(effects) = rhs`` with preconditioned conjugate gradients.

    The first month's effect is 0. Months not connected to it get NaN.
    """
    connected = frontier = np.arange(len(rhs)) == 0
    while frontier.any() and not connected.all():
        frontier = (smooth(frontier.astype(float)) > 0) & ~connected
        connected = connected | frontier

    def project_to_zero_sum(residual: np.ndarray) -> np.ndarray:
        # Residuals sum to zero up to rounding error. Remove that error here, since no solver step can.
        return connected * (
            residual
            - listing_counts
            * (residual @ connected)
            / max(listing_counts @ connected, 1)
        )

    effects, residual = np.zeros(len(rhs)), project_to_zero_sum(rhs)
    direction, prev_norm_sq = np.zeros(len(rhs)), 1.0
    while (np.abs(residual) > _TOLERANCE * listing_counts).any():
        norm_sq = residual @ (residual / listing_counts)
        direction = residual / listing_counts + norm_sq / prev_norm_sq * direction
        prev_norm_sq = norm_sq
        matvec = listing_counts * direction - smooth(direction)
        step_size = norm_sq / (direction @ matvec)
        effects, residual = effects + step_size * direction, project_to_zero_sum(
            residual - step_size * matvec
        )
    return np.where(connected, effects - effects[:1], np.nan)
