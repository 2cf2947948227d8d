"""Streaming job entry points. Each processes all available input and returns the table it maintains.

By default, the stored sources are replayed in several micro-batches. With ``landing_dir``, a job instead reads the
Parquet files in ``landing_dir/SOURCE``. Rerun a job with the same ``output_dir`` to resume it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import map_concurrently, run_concurrently
from flatlens.markets import MARKETS, RENTALS, RESALES, SALE_MARKETS, Market
from flatlens.models.learners import Learner
from flatlens.models.store import ModelStore
from flatlens.models.tasks import PRICE, RENT, Task
from flatlens.models.training import ListingModel
from flatlens.operators.cleaning import TrimBounds, compute_market_trim_bounds
from flatlens.operators.investment import mortgage_rates
from flatlens.plans.workbench import ModelContext
from flatlens.sources import files
from flatlens.sources.raw import read_source
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming import feed, history, listings, rentals, stock, yields
from flatlens.streaming.arrivals import replay_source, read_folder_stream
from flatlens.streaming.job import load_or_fit_bounds

_CHANGE_FEED_SOURCE = "rental_updates"


class _StreamJobContext:
    """Provides the state directory and input streams for a streaming job."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        landing_dir: str | None,
    ):
        self.folder = Warehouse(spark, output_dir).path("streams", name)
        self._spark = spark
        self._data_dir = data_dir
        self._landing_dir = landing_dir

    def stream(self, source: str) -> DataFrame:
        if self._landing_dir:
            return read_folder_stream(
                self._spark, files.join(self._landing_dir, source), source
            )
        return replay_source(self._spark, self._data_dir, source, self.folder)

    def streams(self, markets: Sequence[Market]) -> dict[Market, DataFrame]:
        return map_concurrently(
            self._spark, lambda market: self.stream(market.table), markets
        )


def rental_updates_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into the stored rentals."""
    job = _StreamJobContext("merged_rentals", spark, data_dir, output_dir, landing_dir)
    return rentals.merge_feed(
        read_source(spark, data_dir, RENTALS.table),
        job.stream(_CHANGE_FEED_SOURCE),
        job.folder,
    ).catch_up()


def rental_listing_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track every version of each rental with its validity period and end reason (SCD Type 2)."""
    job = _StreamJobContext("rental_history", spark, data_dir, output_dir, landing_dir)
    return history.track_history(
        read_source(spark, data_dir, RENTALS.table),
        job.stream(_CHANGE_FEED_SOURCE),
        job.folder,
    ).catch_up()


def rentals_by_month_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Refresh the monthly rent table from the change feed, rewriting only the months affected by each batch."""
    job = _StreamJobContext("monthly_rents", spark, data_dir, output_dir, landing_dir)
    initial_rentals = read_source(spark, data_dir, RENTALS.table)
    return rentals.refresh_monthly_rents(
        initial_rentals, job.stream(_CHANGE_FEED_SOURCE), job.folder
    ).catch_up()


def stream_listing_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Validate and deduplicate incoming resale listings, writing invalid ones to the job's quarantine."""
    job = _StreamJobContext(
        "validated_resales", spark, data_dir, output_dir, landing_dir
    )
    return listings.validate_listings(
        job.stream(RESALES.table), RESALES, job.folder
    ).catch_up()


def stream_sales_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Aggregate incoming sales into monthly counts and means, using outlier bounds from the stored sources."""
    job = _StreamJobContext("monthly_sales", spark, data_dir, output_dir, landing_dir)

    def get_trim_bounds(market: Market) -> TrimBounds:
        return load_or_fit_bounds(
            spark,
            job.folder,
            market,
            lambda: compute_market_trim_bounds(
                read_source(spark, data_dir, market.table), market
            ),
        )

    streams_by_market, bounds_by_market = run_concurrently(
        spark,
        lambda: job.streams(SALE_MARKETS),
        lambda: map_concurrently(spark, get_trim_bounds, SALE_MARKETS),
    )
    return listings.track_sales_by_month(
        streams_by_market, bounds_by_market, job.folder
    ).catch_up()


def stream_district_yield(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Compute each district's exact gross yield and score over all listings ingested so far."""
    job = _StreamJobContext("district_yields", spark, data_dir, output_dir, landing_dir)
    return yields.track_district_yield(job.streams(MARKETS), job.folder).catch_up()


def stream_live_rental_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track the count and mean rent of active listings per district, using only the change feed."""
    job = _StreamJobContext("live_stock", spark, data_dir, output_dir, landing_dir)
    return stock.track_active_inventory(
        job.stream(_CHANGE_FEED_SOURCE), job.folder
    ).catch_up()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track daily counts of redelivered, late and invalid updates in the change feed."""
    job = _StreamJobContext("feed_quality", spark, data_dir, output_dir, landing_dir)
    return feed.track_feed_quality(
        job.stream(_CHANGE_FEED_SOURCE), job.folder
    ).catch_up()


def stream_investment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    learner: Learner | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Score each valid change feed upsert using the models in ``warehouse_dir`` or those saved on the first run."""
    job = _StreamJobContext("scored_rentals", spark, data_dir, output_dir, landing_dir)
    context = ModelContext(spark, data_dir, learner, warehouse_dir, output_dir)
    store = ModelStore(spark, job.folder)
    sales = context.listings(PRICE)

    def get_model(task: Task) -> ListingModel:
        if warehouse_dir:
            return context.model(task)
        if not store.has_model(task):
            context.model(task).save(spark, store.path(task))
        return store.load(task)

    updates, rates, *models = run_concurrently(
        spark,
        lambda: job.stream(_CHANGE_FEED_SOURCE),
        lambda: mortgage_rates(sales),
        lambda: get_model(PRICE),
        lambda: get_model(RENT),
    )
    return feed.score_incoming_listings(updates, rates, *models, job.folder).catch_up()
