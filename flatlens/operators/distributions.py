"""Exact column statistics, returned as Python scalars for filtering, imputation and reporting.

Columns are never sorted or collected to the driver. The first pass builds a log-scale histogram of each column, with a
few hundred bins for real prices. Each later pass subdivides only the bins that contain a quantile, until the target
rank falls on a bin's minimum or maximum. Spark pre-aggregates the bins, and the bin count does not depend on the row
count.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, floor, lit

from flatlens.frames import quote_identifier
from flatlens.operators.order_statistics import to_exact_fraction, log_bucket

# Number of equal-width sub-bins that each pass splits an unresolved bin into.
_PARTS = 4096


@dataclass(frozen=True)
class Distribution:
    """Summary statistics for a column, using population variance. If it has no values, all but the counts are None."""

    count: int
    nulls: int
    quantiles: tuple[float | None, ...]
    mean: float | None = None
    variance: float | None = None
    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class _Bin:
    """A histogram bin with its observed minimum (``low``), observed maximum (``high``) and zero-based rank range."""

    column: str
    low: float
    high: float
    first_rank: int
    last_rank: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bin, or None if the bin must be split further."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.last_rank else None


def describe_columns(
    table: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Compute summary statistics and linearly interpolated quantiles for numeric columns. NaN counts as null."""
    if not columns:
        return {}
    exact_fractions = [to_exact_fraction(probability) for probability in probabilities]
    numeric_df = table.selectExpr(
        *(
            f"nanvl(double({name}), null) AS {name}"
            for name in map(quote_identifier, columns)
        )
    )
    cells = numeric_df.selectExpr("posexplode(array(*)) AS (place, amount)").withColumn(
        "part", log_bucket()
    )
    histograms = _count(
        cells,
        "count_if(amount IS NULL) AS nulls",
        "avg(amount) AS mean",
        "var_pop(amount) AS variance",
    )
    nonempty_bins = {
        name: [row for row in histograms[index] if row.size]
        for index, name in enumerate(columns)
    }
    counts = {
        name: sum(row.size for row in rows) for name, rows in nonempty_bins.items()
    }
    positions = {
        name: [(count - 1) * fraction for fraction in exact_fractions]
        for name, count in counts.items()
        if count
    }

    bin_by_rank = {}
    for name, target_positions in positions.items():
        bins = _build_ranked_bins(name, nonempty_bins[name], first_rank=0)
        bin_by_rank |= {
            (name, rank): _find_bin_for_rank(bins, rank)
            for position in target_positions
            for rank in _bounding_ranks(position)
        }
    values = _find_values_at_ranks(numeric_df, bin_by_rank)

    def build_distribution(index: int, name: str) -> Distribution:
        null_count = sum(row.nulls for row in histograms[index])
        if not counts[name]:
            return Distribution(0, null_count, (None,) * len(exact_fractions))
        quantiles = tuple(
            _interpolate(
                *(values[name, rank] for rank in _bounding_ranks(position)),
                float(position % 1),
            )
            for position in positions[name]
        )
        return Distribution(
            counts[name],
            null_count,
            quantiles,
            *_merge_partial_stats(nonempty_bins[name], counts[name]),
        )

    return {name: build_distribution(index, name) for index, name in enumerate(columns)}


def describe_column(
    table: DataFrame, column: str, *probabilities: float
) -> Distribution:
    """Compute summary statistics and quantiles for a single column."""
    return describe_columns(table, [column], probabilities)[column]


def _count(cells: DataFrame, *extra_aggs: str) -> dict[int, list[Row]]:
    """Collect the count, min, max and any extra aggregates for each bin (``part``), keyed by ``place``."""
    base_aggs = ["count(amount) AS size", "min(amount) AS low", "max(amount) AS high"]
    histograms = defaultdict(list)
    for row in (
        cells.groupBy("place", "part")
        .agg(*map(expr, [*base_aggs, *extra_aggs]))
        .collect()
    ):
        histograms[row.place].append(row)
    return histograms


def _find_values_at_ranks(
    numeric_df: DataFrame, bin_by_rank: dict[tuple[str, int], _Bin]
) -> dict[tuple[str, int], float]:
    """Find the value at each (column, rank), given its containing bin. Each pass refines all unresolved bins."""
    while unresolved := [
        key for key, bin_ in bin_by_rank.items() if bin_.value_at(key[1]) is None
    ]:
        sub_bins = _split_bins(
            numeric_df, list(dict.fromkeys(bin_by_rank[key] for key in unresolved))
        )
        bin_by_rank = bin_by_rank | {
            key: _find_bin_for_rank(sub_bins[bin_by_rank[key]], key[1])
            for key in unresolved
        }
    return {key: bin_.value_at(key[1]) for key, bin_ in bin_by_rank.items()}


def _split_bins(numeric_df: DataFrame, bins: list[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split bins into equal-width sub-bins. A bin's min and max never share a sub-bin, which guarantees progress."""
    # Few rows fall in an unresolved bin. Each explodes to one cell per bin, so a column with several bins is repeated.
    predicates = (
        f"{quote_identifier(bin_.column)} BETWEEN double('{bin_.low}') AND double('{bin_.high}')"
        for bin_ in bins
    )
    filtered_df = numeric_df.filter(" OR ".join(predicates))
    cells = filtered_df.selectExpr(
        f"posexplode(array({', '.join(quote_identifier(bin_.column) for bin_ in bins)})) AS (place, amount)"
    )
    value, bin_index = col("amount"), col("place")
    low = lit([bin_.low for bin_ in bins])[bin_index]
    high = lit([bin_.high for bin_ in bins])[bin_index]
    sub_bin = floor((value - low) / (high - low) * _PARTS)
    histograms = _count(
        cells.filter(value.between(low, high)).withColumn("part", sub_bin)
    )
    return {
        bin_: _build_ranked_bins(bin_.column, histograms[index], bin_.first_rank)
        for index, bin_ in enumerate(bins)
    }


def _build_ranked_bins(
    column: str, parts: Iterable[Row], first_rank: int
) -> list[_Bin]:
    bins = []
    for part in sorted(parts, key=lambda row: row.low):
        bins.append(
            _Bin(column, part.low, part.high, first_rank, first_rank + part.size - 1)
        )
        first_rank += part.size
    return bins


def _find_bin_for_rank(bins: list[_Bin], rank: int) -> _Bin:
    return bins[bisect_left(bins, rank, key=lambda bin_: bin_.last_rank)]


def _bounding_ranks(position: Fraction) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high else low + (high - low) * fraction


def _merge_partial_stats(
    parts: list[Row], size: int
) -> tuple[float, float, float, float]:
    """Merge per-bin statistics into the overall mean, variance, min and max. Variance is exactly 0 if constant."""
    low = min(part.low for part in parts)
    high = max(part.high for part in parts)
    if low == high:
        return low, 0.0, low, high
    mean = sum(part.size * part.mean for part in parts) / size
    sum_of_squares = sum(
        part.size * (part.variance + (part.mean - mean) * (part.mean - mean))
        for part in parts
    )
    return mean, sum_of_squares / size, low, high
