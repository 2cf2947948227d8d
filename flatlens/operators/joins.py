"""Skew-tolerant joins for large listing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from flatlens import settings
from flatlens.frames import quote_identifier, temp_column_name, union_all
from flatlens.sources.scratch import checkpoint_table

_BYTES_PER_CELL = 16


class Lookup:
    """A checkpointed lookup table with one row per key, for joining to a much larger fact table.

    Uses a broadcast join if the estimated size allows. Otherwise falls back to a shuffle join, salting each hot key
    to spread its rows over as many tasks as needed.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ):
        self.table = checkpoint_table(table)
        self._keys = list(keys)
        self._match_nulls = match_nulls
        self._is_small = _can_broadcast(self.table)

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self._is_small:
            return self._join(facts, broadcast(self.table), self._keys, how)
        hot_keys = self._hot_keys(facts)
        salt_col = temp_column_name()
        key_hash_col, num_tasks_col = hot_keys.columns
        is_hot_key = xxhash64(*self._keys) == col(key_hash_col)
        num_salts = coalesce(num_tasks_col, lit(1))
        hashable_columns = [
            quote_identifier(name)
            for name, data_type in facts.dtypes
            if "map<" not in data_type
        ]
        # Include the partition ID in the hash so that even exact duplicate rows are spread across salts.
        row_hash = xxhash64(spark_partition_id(), *hashable_columns)
        salted_facts = (
            facts.withColumn(salt_col, row_hash)
            .join(hot_keys, is_hot_key, "left")
            .withColumn(salt_col, pmod(salt_col, num_salts))
        )
        salted_lookup = self.table.join(hot_keys, is_hot_key, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return self._join(
            salted_facts.drop(*hot_keys.columns),
            salted_lookup.drop(*hot_keys.columns),
            [*self._keys, salt_col],
            how,
        ).drop(salt_col)

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the hash and required task count of each key that exceeds the per-task row limit."""
        max_task_rows = settings.max_task_values(facts.sparkSession)
        key_counts = (
            facts.groupBy(xxhash64(*self._keys).alias("hash"))
            .count()
            .filter(col("count") > max_task_rows)
        )
        hot_keys = checkpoint_table(
            key_counts.select("hash", ceil(col("count") / max_task_rows)).toDF(
                temp_column_name(), temp_column_name()
            )
        )
        return broadcast(hot_keys) if _can_broadcast(hot_keys) else hot_keys

    def _join(
        self, facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        equality_op = "<=>" if self._match_nulls else "="
        condition = " AND ".join(
            f"{quote_identifier(key)} {equality_op} {quote_identifier(alias)}"
            for key, alias in key_aliases.items()
        )
        return facts.join(
            lookup.withColumnsRenamed(key_aliases), expr(condition), how
        ).drop(*key_aliases.values())


def _can_broadcast(table: DataFrame) -> bool:
    size_exprs = [f"{_BYTES_PER_CELL * len(table.columns)}L"]
    for name, data_type in table.dtypes:
        if data_type.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(name)})), 0)"
            )
    estimated_bytes = table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return estimated_bytes <= settings.max_broadcast_bytes(table.sparkSession)


def as_of_join(
    facts: DataFrame, timeline: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Join each fact to the latest timeline row with the same keys at or before its ``period``.

    The timeline must have one row per key combination and period. Values are forward-filled over distinct periods
    rather than fact rows, so window size is bounded by the number of periods regardless of key skew.
    """
    value_columns = [name for name in timeline.columns if name not in (*keys, period)]
    timeline_rows = timeline.select(*keys, period, struct(*value_columns).alias("_row"))
    fact_periods = (
        facts.select(*keys, period).dropna().distinct().withColumn("_asked", lit(True))
    )
    fill_window = Window.partitionBy(*keys).orderBy(
        period, col("_asked").asc_nulls_first()
    )
    filled_df = union_all([timeline_rows, fact_periods]).withColumn(
        "_row", last("_row", ignorenulls=True).over(fill_window)
    )
    return Lookup(
        filled_df.filter("_asked").select(*keys, period, "_row.*"), [*keys, period]
    ).attach(facts)
