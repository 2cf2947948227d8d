"""Incrementally maintain the stored rentals table and its monthly summary from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from flatlens.frames import union_all
from flatlens.functions.dates import year_month_label
from flatlens.markets import RENTALS, THOUSANDS
from flatlens.operators.cleaning import is_valid, compute_trim_bounds
from flatlens.operators.marts import with_display_unit
from flatlens.operators.repeats import deduplicate_rows
from flatlens.operators.statistics import compute_weighted_quantiles
from flatlens.sources import files
from flatlens.sources.schemas import SOURCE_COLUMNS
from flatlens.sources.scratch import checkpoint_table, scratch_scope, staged
from flatlens.streaming.feed import (
    UPDATE_ORDER,
    as_initial_upserts,
    filter_supported_updates,
    is_upsert,
)
from flatlens.streaming.job import StreamJob, batch_job, load_or_fit_bounds
from flatlens.streaming.merge_table import INITIAL_LOAD_BATCH_ID, CountTable, MergeTable

_MEASURES = [RENTALS.price, RENTALS.unit_price, "total_area"]


def merge_feed(rentals: DataFrame, feed: DataFrame, job_dir: str) -> StreamJob:
    """Store ``rentals`` and merge in the change feed: upsert new or changed listings and delete withdrawn ones.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot restore a listing.
    """
    table = MergeTable(
        rentals.sparkSession, files.join(job_dir, "rentals"), ["id"], UPDATE_ORDER
    )
    if not table.exists():
        table.replace(
            as_initial_upserts(deduplicate_rows(rentals)), INITIAL_LOAD_BATCH_ID
        )

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        table.merge(
            table.latest(filter_supported_updates(updates).drop("received_at")),
            batch_id,
        )

    def read_listings() -> DataFrame:
        return (
            table.read()
            .filter(is_upsert())
            .select(*SOURCE_COLUMNS[RENTALS.table], "update_id")
        )

    return batch_job(job_dir, feed, merge_batch, read_listings)


def refresh_monthly_rents(
    rentals: DataFrame, feed: DataFrame, job_dir: str
) -> StreamJob:
    """Store the monthly summary of ``rentals`` and update it incrementally from the change feed."""
    monthly_rents = MonthlyRents(rentals, job_dir)
    return batch_job(job_dir, feed, monthly_rents.apply, monthly_rents.read)


class MonthlyRents:
    """Monthly rent summary. Each batch rewrites only the months with inserted, updated or deleted listings.

    A narrow index, sorted by id, stores each listing's month and measures. A second table, sorted by month, stores
    value counts. A batch reads only the affected ids from the index and the affected months from the counts.

    Outlier bounds are computed once from the initial rentals. Updating them would make every batch affect every month.
    """

    def __init__(self, rentals: DataFrame, job_dir: str):
        spark = rentals.sparkSession
        self._index = MergeTable(
            spark, files.join(job_dir, "listings"), ["id"], UPDATE_ORDER, indexed=True
        )
        self._values = CountTable(
            spark, files.join(job_dir, "values"), ["year_month", "measure", "amount"]
        )
        self._months = MergeTable(spark, files.join(job_dir, "months"), ["year_month"])
        with scratch_scope(spark):
            versions = _with_month(as_initial_upserts(rentals))
            snapshot = deduplicate_rows(
                versions, keep=["id", *UPDATE_ORDER, *_MEASURES, "year_month"]
            )
            snapshot = snapshot if self._index.exists() else staged(snapshot)
            valid = snapshot.dropna(subset="year_month")
            self._bounds = load_or_fit_bounds(
                spark,
                job_dir,
                RENTALS,
                lambda: compute_trim_bounds(valid, RENTALS.price),
            )
            if not self._index.exists():
                counts = checkpoint_table(
                    self._counts(snapshot.withColumn("weight", lit(1).cast("long")))
                )
                self._values.replace(counts, INITIAL_LOAD_BATCH_ID)
                self._months.merge(_summarize_months(counts), INITIAL_LOAD_BATCH_ID)
                self._index.replace(snapshot, INITIAL_LOAD_BATCH_ID)

    def read(self) -> DataFrame:
        """Return the summary for months with at least one listing."""
        return with_display_unit(
            self._months.read().filter("listings_count > 0"), "monthly_rent", THOUSANDS
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. The index is written last because a retry needs the old index to compute deltas."""
        versions = _with_month(filter_supported_updates(updates)).select(
            "id", *UPDATE_ORDER, *_MEASURES, "year_month"
        )
        changes = self._index.effects(versions)
        deltas = checkpoint_table(self._counts(changes))
        if not self._months.has(batch_id) and not deltas.isEmpty():
            self._values.merge(deltas, batch_id)
            affected_months = deltas.select("year_month").distinct()
            summary = _summarize_months(
                checkpoint_table(self._values.rows_for(affected_months))
            )
            # A month with no remaining listings gets a row of nulls, which ``read`` filters out.
            self._months.merge(
                affected_months.join(summary, "year_month", "left"), batch_id
            )
        self._index.merge(changes.filter("weight > 0").drop("weight"), batch_id)

    def _counts(self, versions: DataFrame) -> DataFrame:
        inliers = versions.dropna(subset="year_month").filter(self._bounds.hold())
        return self._values.latest(
            inliers.unpivot(["year_month", "weight"], _MEASURES, "measure", "amount")
        )


def _with_month(versions: DataFrame) -> DataFrame:
    """Add ``year_month``: the posting month for valid upserts, null otherwise."""
    month = year_month_label(col("date_posted"))
    return versions.withColumn(
        "year_month", when(is_upsert() & is_valid(RENTALS), month)
    )


def _summarize_months(counts: DataFrame) -> DataFrame:
    keys = ["year_month", "measure"]
    means = counts.groupBy(keys).agg(expr("sum(amount * weight) / sum(weight) AS mean"))
    medians = compute_weighted_quantiles(
        counts.filter("measure <> 'total_area'"), keys, {"middle": 0.5}
    )
    agg_exprs = ["max(total) AS listings_count"]
    for measure in (RENTALS.price, RENTALS.unit_price):
        agg_exprs.append(
            f"max(mean) FILTER (WHERE measure = '{measure}') AS avg_{measure}"
        )
        agg_exprs.append(
            f"max(middle) FILTER (WHERE measure = '{measure}') AS median_{measure}"
        )
    agg_exprs.append("max(mean) FILTER (WHERE measure = 'total_area') AS avg_area")
    summary = (
        union_all([means, medians]).groupBy("year_month").agg(*map(expr, agg_exprs))
    )
    date_exprs = [
        "bigint(left(year_month, 4)) AS listing_year",
        "bigint(right(year_month, 2)) AS listing_month",
    ]
    return summary.selectExpr(*date_exprs, *summary.columns[1:], "year_month")
