"""Incrementally maintain each district's exact gross yield as listings arrive and the outlier bounds change.

Instead of storing listings, the job stores price counts per market and district, plus a histogram of those counts with
buckets about 1% wide. Each batch appends its counts to both. The histogram locates the buckets that contain a bound or
a median, so exact prices are read only for those buckets, and only for the districts that the batch affects.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flatlens.concurrency import run_concurrently
from flatlens.frames import union_all
from flatlens.markets import DISTRICT_KEYS, RENTALS, Market
from flatlens.operators.cleaning import TRIM_QUANTILES, filter_valid_listings
from flatlens.operators.joins import Lookup
from flatlens.operators.marts import with_yield_and_score
from flatlens.operators.statistics import compute_weighted_quantiles
from flatlens.sources import files
from flatlens.sources.scratch import checkpoint_table
from flatlens.streaming.copies import deduplicate_streams
from flatlens.streaming.job import StreamJob, batch_job
from flatlens.streaming.merge_table import CountTable, MergeTable

# A price's bucket is the price with all but this many leading bits cleared.
_BUCKET_BITS = 7

# Lower and upper outlier bounds for each market that has listings.
_Bounds = Mapping[str, list[float]]


def track_district_yield(
    streams: Mapping[Market, DataFrame], job_dir: str
) -> StreamJob:
    """Track each district's gross yield and score, with outlier bounds computed over all listings received so far."""
    valid_streams = {
        market.table: filter_valid_listings(stream, market).withColumnRenamed(
            market.price, "price"
        )
        for market, stream in streams.items()
    }
    listings = deduplicate_streams(valid_streams, keep=[*DISTRICT_KEYS, "price"])
    yields = DistrictYields(listings.sparkSession, job_dir)
    return batch_job(job_dir, listings, yields.apply, yields.read)


class DistrictYields:
    """State tables for price counts, bucket totals and district yields. Market-wide totals have null district keys."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._prices = CountTable(
            spark,
            files.join(job_dir, "price_counts"),
            ["bucket", *DISTRICT_KEYS, "dataset", "amount"],
        )
        self._totals = CountTable(
            spark,
            files.join(job_dir, "bucket_totals"),
            [*DISTRICT_KEYS, "dataset", "bucket"],
        )
        self._districts = MergeTable(
            spark, files.join(job_dir, "districts"), DISTRICT_KEYS
        )

    def read(self) -> DataFrame:
        """Return the districts with at least one valid, non-outlier sale or rental listing."""
        return self._districts.read().filter("sale_listings > 0 OR rental_listings > 0")

    def apply(self, listings: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of deduplicated, valid listings with ``dataset``, district and ``price`` columns."""
        shift = f"greatest(length(bin(price)) - {_BUCKET_BITS}, 0)"
        counts = (
            listings.groupBy("dataset", *DISTRICT_KEYS, "price")
            .count()
            .selectExpr(
                f"shiftleft(shiftright(price, {shift}), {shift}) AS bucket",
                *DISTRICT_KEYS,
                "dataset",
                "double(price) AS amount",
                "count AS weight",
            )
        )
        counts = checkpoint_table(counts)
        totals = self._totals.latest(
            union_all(
                [counts.dropna(subset=DISTRICT_KEYS), counts.drop(*DISTRICT_KEYS)]
            )
        )
        run_concurrently(
            self._spark,
            lambda: self._prices.merge(counts, batch_id),
            lambda: self._totals.merge(totals, batch_id),
        )
        if not self._districts.has(batch_id):
            bounds = self._bounds()
            affected = union_all(
                [counts, self._crossing(self._districts.note() or {}, bounds)]
            ).select(*DISTRICT_KEYS)
            self._districts.merge(
                self._yields(
                    Lookup(affected.dropna().distinct(), DISTRICT_KEYS), bounds
                ),
                batch_id,
                bounds,
            )

    def _bounds(self) -> _Bounds:
        market_totals = self._totals.rows_where(col("okrug").isNull())
        quantiles = dict(zip(("low", "high"), TRIM_QUANTILES))
        bounds = compute_weighted_quantiles(
            market_totals,
            ["dataset"],
            quantiles,
            lambda buckets: self._prices.rows_for(buckets.select("bucket")),
        )
        return {row.dataset: [row.low, row.high] for row in bounds.collect()}

    def _crossing(self, old: _Bounds, new: _Bounds) -> DataFrame:
        """Return the price counts whose outlier status differs between the old and new bounds."""
        bucket_ranges = [
            (name, *sorted(map(_price_bucket, limits)))
            for name in old
            for limits in zip(old[name], new[name])
        ]
        return self._prices.rows_where(
            _in_any_range("bucket", bucket_ranges)
            & (_is_within_bounds(old) != _is_within_bounds(new))
        )

    def _yields(self, districts: Lookup, bounds: _Bounds) -> DataFrame:
        def drop_outliers(prices: DataFrame) -> DataFrame:
            return prices.filter(_is_within_bounds(bounds)).withColumn(
                "is_rent", col("dataset") == RENTALS.table
            )

        # Buckets containing a bound need per-price counts. Others are fully in or out, so their lower edge is enough.
        is_boundary = _in_any_range(
            "bucket",
            [
                (name, _price_bucket(bound), _price_bucket(bound))
                for name in bounds
                for bound in bounds[name]
            ],
        )
        whole_buckets = (
            self._totals.rows_for(districts.table)
            .filter(~is_boundary)
            .withColumn("amount", col("bucket"))
        )
        totals = drop_outliers(
            union_all(
                [
                    whole_buckets,
                    districts.attach(self._prices.rows_where(is_boundary), "semi"),
                ]
            )
        )
        medians_by_type = compute_weighted_quantiles(
            totals,
            [*DISTRICT_KEYS, "is_rent"],
            {"middle": 0.5},
            lambda buckets: drop_outliers(
                self._prices.rows_for(buckets.select("bucket", *DISTRICT_KEYS))
            ),
        )
        medians = (
            union_all([districts.table, medians_by_type])
            .groupBy(*DISTRICT_KEYS)
            .agg(
                expr("max(total) FILTER (WHERE NOT is_rent) AS sale_listings"),
                expr("max(total) FILTER (WHERE is_rent) AS rental_listings"),
                expr("max(middle) FILTER (WHERE NOT is_rent) AS median_sale_price_rub"),
                expr("max(middle) FILTER (WHERE is_rent) AS median_monthly_rent_rub"),
            )
        )
        return with_yield_and_score(medians)


def _price_bucket(price: float) -> int:
    shift = max(int(price).bit_length() - _BUCKET_BITS, 0)
    return min(int(price), 2**63 - 1) >> shift << shift


def _is_within_bounds(bounds: _Bounds) -> Column:
    return _in_any_range("amount", [(name, *limits) for name, limits in bounds.items()])


def _in_any_range(column: str, ranges: list[tuple]) -> Column:
    """Build a predicate for rows whose ``column`` falls in any of the inclusive (dataset, low, high) ranges."""
    conditions = (
        (col("dataset") == name) & col(column).between(low, high)
        for name, low, high in ranges
    )
    return reduce(or_, conditions, lit(False))
