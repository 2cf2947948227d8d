"""Incrementally maintain each district's active rental inventory from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flatlens.frames import union_all
from flatlens.markets import DISTRICT_KEYS, RENTALS
from flatlens.operators.cleaning import is_valid
from flatlens.operators.joins import Lookup
from flatlens.sources import files
from flatlens.sources.scratch import checkpoint_table
from flatlens.streaming.feed import UPDATE_ORDER, filter_supported_updates, is_upsert
from flatlens.streaming.job import StreamJob, batch_job
from flatlens.streaming.merge_table import MergeTable


def track_active_inventory(feed: DataFrame, job_dir: str) -> StreamJob:
    """Track the count, mean rent and latest change time of active listings per district."""
    inventory = ActiveInventory(feed.sparkSession, job_dir)
    return batch_job(
        job_dir, ActiveInventory.narrowed(feed), inventory.apply, inventory.read
    )


class ActiveInventory:
    """Per-district aggregates of active listings. A listing is active if its latest update is a valid upsert.

    Each batch looks up only its own ids, subtracts their old versions from the district totals and adds the new ones.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self._listings = MergeTable(
            spark, files.join(job_dir, "listings"), ["id"], UPDATE_ORDER, indexed=True
        )
        self._districts = MergeTable(
            spark, files.join(job_dir, "districts"), DISTRICT_KEYS
        )

    @staticmethod
    def narrowed(feed: DataFrame) -> DataFrame:
        """Filter the feed to supported updates and select the columns that ``apply`` needs."""
        is_live = (is_upsert() & is_valid(RENTALS)).alias("is_live")
        return filter_supported_updates(feed).select(
            "id", *UPDATE_ORDER, *DISTRICT_KEYS, RENTALS.price, is_live
        )

    def read(self) -> DataFrame:
        """Return the aggregates for districts with at least one active listing."""
        return (
            self._districts.read()
            .filter("live_listings > 0")
            .selectExpr(
                *DISTRICT_KEYS,
                "live_listings",
                "double(rent_sum) / live_listings AS avg_monthly_rent_rub",
                "last_changed_at",
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Listings are written last because a retry needs the old ones to compute deltas."""
        changes = self._listings.effects(updates)
        new_versions = changes.filter("weight > 0").drop("weight")
        if not self._districts.has(batch_id):
            self._districts.merge(
                self._changed_districts(changes, new_versions), batch_id
            )
        self._listings.merge(new_versions, batch_id)

    def _changed_districts(
        self, changes: DataFrame, new_versions: DataFrame
    ) -> DataFrame:
        deltas = (
            changes.filter("is_live")
            .dropna(subset=DISTRICT_KEYS)
            .selectExpr(
                *DISTRICT_KEYS,
                "weight AS live_listings",
                f"CAST({RENTALS.price} * weight AS decimal(38)) AS rent_sum",
                "if(weight > 0, changed_at, null) AS last_changed_at",
                "if(weight < 0, changed_at, null) AS last_leaver",
            )
        )
        previous = (
            [self._districts.rows_for(deltas.select(*DISTRICT_KEYS))]
            if self._districts.exists()
            else []
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("live_listings", "rent_sum")]
        max_exprs = [
            F.max(name).alias(name) for name in ("last_changed_at", "last_leaver")
        ]
        districts = checkpoint_table(
            union_all([deltas, *previous])
            .groupBy(*DISTRICT_KEYS)
            .agg(*sum_exprs, *max_exprs)
        )

        # Unlike a sum, a max is not invertible, so rescan a district's listings when its latest one is retracted.
        max_retracted = col("last_leaver").eqNullSafe(col("last_changed_at"))
        stale_keys = districts.filter(
            max_retracted & (col("live_listings") > 0)
        ).select(*DISTRICT_KEYS)
        districts = districts.withColumn(
            "last_changed_at", when(~max_retracted, col("last_changed_at"))
        )
        if not stale_keys.isEmpty():
            active = Lookup(stale_keys, DISTRICT_KEYS).attach(
                self._listings.read(pending=new_versions).filter("is_live"), "semi"
            )
            timestamps = active.selectExpr(
                *DISTRICT_KEYS, "changed_at AS last_changed_at"
            )
            districts = (
                union_all([districts, timestamps])
                .groupBy(*DISTRICT_KEYS)
                .agg(*sum_exprs, *max_exprs)
            )
        return districts.drop("last_leaver")
