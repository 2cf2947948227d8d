"""Compute exact per-group order statistics without sorting or collecting entire groups.

Each pass builds a histogram of a group's values, which Spark pre-aggregates before the shuffle. Cumulative counts
identify the buckets that contain a target rank, and only those are refined in the next pass. Once every candidate
bucket fits in one task, its distinct values are counted and ranked.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from flatlens import settings
from flatlens.operators.joins import Lookup

# Buckets per unit of ln(value) in each pass. The first pass yields a few hundred buckets for real prices (under 200,000
# for all doubles), each later pass splits a bucket into 2**14, and the last leaves 2**19 doubles per bucket.
_RESOLUTIONS = (2**6, 2**20, 2**34)

# Bounds on the natural logarithm of any positive, finite double.
_LOWEST_LOG, _HIGHEST_LOG = -746, 710

# Each group starts as a single bucket.
_INITIAL_BUCKET_EXPRS = ("0L AS bucket", "0L AS first_rank", "bigint(null) AS total")


def find_ranked_values(
    values: DataFrame,
    keys: Sequence[str],
    rank_filter: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Return the distinct values at the target ranks of each group.

    ``values`` must contain the keys, a non-null double ``amount`` and its ``weight`` (occurrence count). Null keys are
    grouped like any other key. ``row_count`` is the number of rows in ``values``, if already known.

    The result contains the keys, ``amount``, its zero-based ``first_rank`` and ``last_rank``, and the group's ``total``
    weight. ``rank_filter`` is a predicate on the last three columns: true if the rank range contains a target rank.
    """
    max_rows = settings.max_window_rows(values.sparkSession)
    largest_bucket_size = values.count() if row_count is None else row_count
    candidates = values.selectExpr("*", *_INITIAL_BUCKET_EXPRS)
    for resolution in _RESOLUTIONS:
        if largest_bucket_size <= max_rows:
            break
        bucket = log_bucket(resolution)
        target_buckets = _refine_buckets(
            candidates, keys, bucket, rank_filter
        ).withColumnRenamed("part", "bucket")
        bucket_lookup = Lookup(target_buckets, [*keys, "bucket"], match_nulls=True)
        largest_bucket_size = (
            bucket_lookup.table.agg(F.max("distinct_at_most")).first()[0] or 0
        )
        candidates = bucket_lookup.attach(values.withColumn("bucket", bucket), "inner")
    return _select_target_values(candidates, keys, rank_filter)


def find_ranked_values_in_buckets(
    histogram: DataFrame,
    keys: Sequence[str],
    rank_filter: Column,
    get_bucket_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``find_ranked_values``, but start from a precomputed ``weight`` per group and ordered ``bucket``.

    ``get_bucket_values`` receives the keys and buckets that contain a target rank, and must return the weighted
    amounts for at least those buckets.
    """
    candidates = histogram.selectExpr(*keys, "bucket AS amount", "weight").selectExpr(
        "*", *_INITIAL_BUCKET_EXPRS
    )
    target_buckets = _refine_buckets(
        candidates, keys, col("amount"), rank_filter
    ).withColumnRenamed("part", "bucket")
    bucket_lookup = Lookup(target_buckets, [*keys, "bucket"], match_nulls=True)
    return _select_target_values(
        bucket_lookup.attach(get_bucket_values(bucket_lookup.table), "inner"),
        keys,
        rank_filter,
    )


def _select_target_values(
    candidates: DataFrame, keys: Sequence[str], rank_filter: Column
) -> DataFrame:
    target_values = _refine_buckets(candidates, keys, col("amount"), rank_filter)
    return target_values.select(
        *keys, col("part").alias("amount"), "first_rank", "last_rank", "total"
    )


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert a quantile fraction to an exact rational number.

    In floating point, 0.07 * 100 exceeds 7, which could drop a row that lies exactly on a boundary.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A quantile's fraction must lie between 0 and 1, not {fraction}."
        )
    return Fraction(fraction).limit_denominator(1_000_000)


def log_bucket(resolution: int = _RESOLUTIONS[0], amount: str = "amount") -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``amount``. Buckets nest since resolutions are powers of two."""
    magnitude = f"least(ln(abs({amount})), {_HIGHEST_LOG}) - ({_LOWEST_LOG})"
    return expr(f"floor(signum({amount}) * ({magnitude}) * {resolution})")


def _refine_buckets(
    candidates: DataFrame, keys: Sequence[str], sub_bucket: Column, rank_filter: Column
) -> DataFrame:
    """Split candidate buckets into sub-buckets, compute their rank ranges and keep those matching ``rank_filter``."""
    histogram = candidates.groupBy(
        *keys, "bucket", "first_rank", "total", sub_bucket.alias("part")
    ).agg(
        expr("sum(weight) AS weight"),
        expr("if(min(amount) = max(amount), 1, count(1)) AS distinct_at_most"),
    )
    window = Window.partitionBy(*keys, "bucket").orderBy("part")
    end_rank = col("first_rank") + F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_ranges = histogram.select(
        *keys,
        "part",
        "distinct_at_most",
        (end_rank - col("weight")).alias("first_rank"),
        (end_rank - 1).alias("last_rank"),
        coalesce("total", bucket_weight).alias("total"),
    )
    return rank_ranges.filter(rank_filter)
