"""Grouped aggregates with exact, linearly interpolated quantiles, for groups of any size.

Spark's ``median`` and ``percentile`` hold all of a group's distinct values in one buffer, which does not scale to
large districts. Here a group's values are collected only if a count shows that the whole input is small; otherwise
``order_statistics`` finds its quantiles. Global quantiles come from ``distributions``. All code paths return
bit-identical results.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, posexplode

from flatlens import settings
from flatlens.frames import quote_identifier, union_all
from flatlens.operators.distributions import describe_columns
from flatlens.operators.order_statistics import (
    to_exact_fraction,
    find_ranked_values_in_buckets,
    find_ranked_values,
)
from flatlens.sources.scratch import checkpoint_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class Quantile:
    """The value at position ``fraction * (n - 1)`` among a column's n sorted non-null values."""

    column: str
    fraction: float

    def __post_init__(self):
        to_exact_fraction(self.fraction)


def median(column: str) -> Quantile:
    """Return a median measure: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


Measures = Mapping[str, Column | Quantile]


def mean_and_median(
    column: str, name: str | None = None
) -> dict[str, Column | Quantile]:
    """Return the ``avg_NAME`` and ``median_NAME`` measures for a column."""
    return {
        f"avg_{name or column}": avg(column),
        f"median_{name or column}": median(column),
    }


class QuantileSearch:
    """Computes a table's quantiles for several groupings in a few shared passes.

    Pass it to ``summarize`` in place of the table, for any of those groupings and quantiles.
    """

    def __init__(
        self,
        table: DataFrame,
        groupings: Sequence[Sequence[str]],
        quantiles: Sequence[Quantile],
        rows: int | None = None,
    ):
        self.table = table
        self._groupings = [set(keys) for keys in groupings]
        self._quantiles = set(quantiles)
        self._columns = list(dict.fromkeys(quantile.column for quantile in quantiles))
        value_count = len(self._columns) and len(self._columns) * (
            table.count() if rows is None else rows
        )
        self.is_small = value_count <= settings.max_task_values(table.sparkSession)
        self._found = (
            None if self.is_small else checkpoint_table(self._search(value_count))
        )

    def located(
        self, keys: Sequence[str], quantiles: Mapping[str, Quantile]
    ) -> DataFrame:
        """Return the named quantiles for each group. Only valid when ``is_small`` is false."""
        if set(keys) not in self._groupings or not self._quantiles.issuperset(
            quantiles.values()
        ):
            raise ValueError(
                f"The search did not cover {', '.join(quantiles)} by {', '.join(keys)}."
            )
        quantile_exprs = [
            expr(
                _quantile_agg_expr(
                    quantile.fraction,
                    f"_column = {self._columns.index(quantile.column)}",
                )
            ).alias(name)
            for name, quantile in quantiles.items()
        ]
        grouping_df = self._found.filter(
            col("_grouping") == self._groupings.index(set(keys))
        )
        return (
            grouping_df.withColumnsRenamed(self._slots(set(keys)))
            .groupBy(*keys)
            .agg(*quantile_exprs)
        )

    def _slots(self, grouping: set[str]) -> dict[str, str]:
        """Map internal key columns to a grouping's keys. Groupings share same-typed columns to keep rows narrow."""
        data_types = [field.dataType for field in self.table.schema]
        type_counts = Counter()
        key_mapping = {}
        keys = sorted(grouping)
        for key, field in zip(
            keys, self.table.select(*map(quote_identifier, keys)).schema
        ):
            type_index = data_types.index(field.dataType)
            key_mapping[f"_key_{type_index}_{type_counts[type_index]}"] = key
            type_counts[type_index] += 1
        return key_mapping

    def _search(self, value_count: int) -> DataFrame:
        key_mappings = [self._slots(grouping) for grouping in self._groupings]
        keys = sorted(set().union(*key_mappings))
        stack_args = []
        for grouping_id, key_mapping in enumerate(key_mappings):
            has_keys = " AND ".join(
                f"{quote_identifier(key)} IS NOT NULL" for key in key_mapping.values()
            )
            stack_args += [
                f"if({has_keys}, {grouping_id}, null)",
                *(
                    quote_identifier(key_mapping[key]) if key in key_mapping else "null"
                    for key in keys
                ),
            ]
        stack_expr = f"stack({len(self._groupings)}, {', '.join(stack_args)}) AS (_grouping, {', '.join(map(quote_identifier, keys))})"
        amount_exprs = ", ".join(
            f"double({quote_identifier(column)})" for column in self._columns
        )
        unpivoted_df = self.table.selectExpr(
            stack_expr, f"array({amount_exprs}) AS _amounts"
        ).select(
            "_grouping",
            *keys,
            posexplode("_amounts").alias("_column", "amount"),
            expr("1L AS weight"),
        )
        rank_filter = _contains_quantile_rank(
            [quantile.fraction for quantile in self._quantiles]
        )
        non_null_df = unpivoted_df.filter(
            "_grouping IS NOT NULL AND amount IS NOT NULL"
        )
        return find_ranked_values(
            non_null_df, ["_grouping", *keys, "_column"], rank_filter, value_count
        )


Summarizable = DataFrame | QuantileSearch


def summarize(
    table: Summarizable, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Return one row per group with the named measures, each a standard aggregate or a ``Quantile``.

    Rows with a null key are excluded. Without keys, the result always has exactly one row. Quantiles take several
    passes over a few columns, so stage any input that is expensive to compute.
    """
    search, table = (
        (table, table.table) if isinstance(table, QuantileSearch) else (None, table)
    )
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    aggregates = [
        measure.alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    ]
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    if not keys:
        return (
            table.agg(count("*"), *aggregates)
            .withColumns(_compute_global_quantiles(table, quantiles, columns))
            .select(*measures)
        )
    search = search or QuantileSearch(table, [keys], list(quantiles.values()))
    keyed_df = table.dropna(subset=list(keys))
    if search.is_small or not quantiles:
        return _summarize_by_sorting(
            keyed_df, keys, aggregates, quantiles, columns
        ).select(*keys, *measures)
    combined_df = union_all(
        [
            keyed_df.groupBy(*keys).agg(count("*"), *aggregates),
            search.located(keys, quantiles),
        ]
    )
    return combined_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def compute_weighted_quantiles(
    weighted_df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    expand_buckets: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute each group's ``total`` weight and named quantiles from a double ``amount`` and its count, ``weight``.

    Null keys form groups like any other value. With ``expand_buckets``, each row counts a ``bucket`` of amounts, and
    only buckets that contain a quantile are expanded; see ``find_ranked_values_in_buckets``.
    """
    rank_filter = _contains_quantile_rank(list(fractions.values()))
    ranked_df = (
        find_ranked_values_in_buckets(weighted_df, keys, rank_filter, expand_buckets)
        if expand_buckets
        else find_ranked_values(weighted_df, keys, rank_filter)
    )
    quantile_exprs = [
        expr(_quantile_agg_expr(fraction)).alias(name)
        for name, fraction in fractions.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.max("total").alias("total"), *quantile_exprs)


def _compute_global_quantiles(
    table: DataFrame, quantiles: dict[str, Quantile], columns: list[str]
) -> dict[str, Column]:
    """Compute quantiles over the whole table and return them as literal columns."""
    fractions = [quantile.fraction for quantile in quantiles.values()]
    column_stats = describe_columns(table, columns, fractions)
    return {
        name: lit(column_stats[quantile.column].quantiles[i]).cast("double")
        for i, (name, quantile) in enumerate(quantiles.items())
    }


def _summarize_by_sorting(
    table: DataFrame,
    keys: Sequence[str],
    aggregates: list[Column],
    quantiles: dict[str, Quantile],
    columns: list[str],
) -> DataFrame:
    """Compute all measures in a single aggregation. All input values together must fit in one task."""
    array_columns = {column: f"_sorted_{i}" for i, column in enumerate(columns)}
    collect_exprs = [
        expr(
            f"sort_array(collect_list(double({quote_identifier(column)}))) AS {array_columns[column]}"
        )
        for column in columns
    ]
    quantile_exprs = {}
    for name, quantile in quantiles.items():
        sorted_array = array_columns[quantile.column]
        lower_rank, upper_rank, weight = _quantile_position_exprs(
            quantile.fraction, f"bigint(size({sorted_array}))"
        )
        quantile_exprs[name] = expr(
            _interpolation_expr(
                f"get({sorted_array}, int({lower_rank}))",
                f"get({sorted_array}, int({upper_rank}))",
                weight,
            )
        )
    return (
        table.groupBy(*keys)
        .agg(*aggregates, *collect_exprs)
        .withColumns(quantile_exprs)
    )


def _contains_quantile_rank(fractions: Sequence[float]) -> Column:
    """Build a predicate that checks whether a rank range contains the lower or upper rank of any quantile."""
    positions = [
        _quantile_position_exprs(fraction, "total")
        for fraction in sorted(set(fractions))
    ]
    return expr(
        " OR ".join(
            f"(first_rank <= {upper_rank} AND last_rank >= {lower_rank})"
            for lower_rank, upper_rank, _ in positions
        )
    )


def _quantile_agg_expr(fraction: float, condition: str = "true") -> str:
    """Build a SQL aggregate that interpolates one quantile from the ranked values matching ``condition``."""
    lower_rank, upper_rank, weight = _quantile_position_exprs(fraction, "total")
    low, high = (
        f"max(amount) FILTER (WHERE {condition} AND {rank} BETWEEN first_rank AND last_rank)"
        for rank in (lower_rank, upper_rank)
    )
    return _interpolation_expr(low, high, f"max({weight}) FILTER (WHERE {condition})")


def _quantile_position_exprs(fraction: float, count_expr: str) -> tuple[str, str, str]:
    """Build SQL expressions for a quantile's lower rank, upper rank and interpolation weight."""
    numerator, denominator = to_exact_fraction(fraction).as_integer_ratio()
    scaled = f"({count_expr} - 1) * {numerator}"
    return (
        f"({scaled} div {denominator})",
        f"(({scaled} + {denominator - 1}) div {denominator})",
        f"({scaled} % {denominator} / {denominator})",
    )


def _interpolation_expr(low: str, high: str, weight: str) -> str:
    return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * {weight})"
