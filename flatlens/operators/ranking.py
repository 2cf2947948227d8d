"""Top-k selection, deterministic sampling and ranking, without sorting a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from flatlens import settings
from flatlens.frames import (
    columns_of_type,
    quote_identifier,
    temp_column_name,
    union_all,
)
from flatlens.functions.hashing import SEED, seeded_digest
from flatlens.operators.joins import Lookup
from flatlens.operators.order_statistics import log_bucket
from flatlens.sources.scratch import checkpoint_table

# Bucket resolutions for ranking (buckets per unit of ln(value)), tried in order.
_RANK_RESOLUTIONS = (2**6, 2**12)


def get_top_k(table: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top k rows with a 1-based ``rank`` as the first column. Each task emits only its local top k."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return table.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def with_preceding_aggregate(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``column`` with its ``F.sum``, ``F.min`` or ``F.max`` over the group's preceding rows, or null if none.

    The ordering must have no ties. The table is counted first, so it should already be materialized. A large table is
    range-partitioned, and each partition is seeded with one row per group that aggregates the preceding partitions.
    """

    def aggregate_preceding(
        partition_keys: Sequence[str], *sort_keys: Column | str
    ) -> Column:
        return agg_func(column).over(
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if table.count() <= settings.max_window_rows(table.sparkSession):
        return table.withColumn(column, aggregate_preceding(keys, *order_by))
    partitioned_df = checkpoint_table(
        table.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(*keys, "_range").agg(
        agg_func(column).alias(column)
    )
    seed_rows = partition_totals.withColumn(
        column, aggregate_preceding(keys, "_range")
    ).dropna(subset=column)
    seeded_df = union_all([partitioned_df.withColumn("_is_row", lit(True)), seed_rows])
    return (
        seeded_df.withColumn(
            column, aggregate_preceding([*keys, "_range"], "_is_row", *order_by)
        )
        .filter("_is_row")
        .select(table.columns)
    )


def with_descending_rank(
    table: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's rank in its group by descending ``value``; null if a key or value is null.

    The rank is one plus the number of rows with a higher value. Numeric values are ranked within log-scale buckets,
    offset by the row count of the higher buckets. For other types, or if a bucket is still too large for one task,
    every distinct value is counted, ranked and joined back instead.
    """
    bucket_col = temp_column_name()
    max_rows = settings.max_window_rows(table.sparkSession)
    for resolution in (
        _RANK_RESOLUTIONS
        if value in columns_of_type(table, "int", "bigint", "float", "double")
        else ()
    ):
        bucketed_df = table.withColumn(
            bucket_col,
            log_bucket(resolution, f"nanvl(double({quote_identifier(value)}), null)"),
        )
        counts = _value_counts(bucketed_df, keys, bucket_col, name)
        if counts.filter(col(name) > max_rows).isEmpty():
            joined_df = _build_rank_lookup(counts, keys, bucket_col, name).attach(
                bucketed_df
            )
            start_rank = col(name)
            rank_in_bucket = F.rank().over(
                Window.partitionBy(*keys, bucket_col).orderBy(desc(value))
            )
            ranked_df = joined_df.filter(start_rank.isNotNull()).withColumn(
                name, start_rank + rank_in_bucket - 1
            )
            return ranked_df.unionByName(joined_df.filter(start_rank.isNull())).drop(
                bucket_col
            )
    return _build_rank_lookup(
        _value_counts(table, keys, value, name), keys, value, name
    ).attach(table)


def _value_counts(
    table: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    return checkpoint_table(
        table.select(*keys, value)
        .dropna()
        .groupBy(*keys, value)
        .agg(count("*").alias(name))
    )


def _build_rank_lookup(
    counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> Lookup:
    preceding_counts = with_preceding_aggregate(
        counts, keys, [desc(value)], name, F.sum
    )
    return Lookup(
        preceding_counts.withColumn(name, coalesce(name, lit(0)) + 1), [*keys, value]
    )


def get_top_k_per_group(
    table: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top k rows of each group with their ``rank``. Rows with a null key are dropped."""
    ranked_df = table.dropna(subset=list(keys)).withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    # Cast after filtering: Spark only pushes the group limit below the shuffle if the filter is on the raw row number.
    return ranked_df.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("long")
    )


def sample_rows(
    table: DataFrame, key: str, size: int, *ties: Column | str, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if fewer. The result is independent of input order."""
    return table.orderBy(seeded_digest(col(key), seed), *ties).limit(size)
