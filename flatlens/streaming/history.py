"""SCD Type 2 history of rental listings: every version with its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from flatlens.frames import union_all
from flatlens.markets import RENTALS
from flatlens.operators.ranking import with_preceding_aggregate
from flatlens.operators.repeats import (
    FINGERPRINT_COLUMN,
    deduplicate_rows,
    with_fingerprint,
)
from flatlens.sources import files
from flatlens.sources.schemas import SOURCE_COLUMNS
from flatlens.sources.scratch import checkpoint_table
from flatlens.streaming.feed import (
    UPDATE_ORDER,
    as_initial_upserts,
    filter_supported_updates,
    is_upsert,
)
from flatlens.streaming.job import StreamJob, batch_job
from flatlens.streaming.merge_table import INITIAL_LOAD_BATCH_ID, MergeTable

# Updates are identified by ``update_id``. Initial versions have none, so they are identified by row fingerprint.
_KEYS = ["id", "update_id", FINGERPRINT_COLUMN]


def track_history(rentals_df: DataFrame, feed: DataFrame, folder: str) -> StreamJob:
    """Load ``rentals_df`` as the initial versions, and add a version for each upsert in the feed.

    Withdrawals are stored but not returned, since they must close any earlier version that arrives late.
    Each batch reads only the affected listings, and writes only new versions and those whose end has changed.
    """
    table = MergeTable(
        rentals_df.sparkSession, files.join(folder, "versions"), _KEYS, indexed=True
    )
    if not table.exists():
        initial_df = as_initial_upserts(with_fingerprint(deduplicate_rows(rentals_df)))
        table.replace(
            initial_df.selectExpr(
                "*", "changed_at AS valid_to", "string(null) AS ended_by"
            ),
            INITIAL_LOAD_BATCH_ID,
        )

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint_table(
            deduplicate_rows(filter_supported_updates(updates_df).drop("received_at"))
        )
        table.merge(
            _changed_versions(
                checkpoint_table(table.rows_for(updates_df.select("id"))), updates_df
            ),
            batch_id,
        )

    def read_versions() -> DataFrame:
        version_columns = [
            "update_id",
            "changed_at AS valid_from",
            "valid_to",
            "ended_by",
        ]
        return (
            table.read()
            .filter(is_upsert())
            .selectExpr(*SOURCE_COLUMNS[RENTALS.table], *version_columns)
        )

    return batch_job(folder, feed, merge_batch, read_versions)


def _changed_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    new_df = updates_df.join(
        existing_df.filter("update_id IS NOT NULL"), "update_id", "anti"
    ).withColumn("is_new", lit(True))
    event = when(col("update_id").isNotNull(), struct(*UPDATE_ORDER, "change_type"))
    events_df = checkpoint_table(
        union_all([existing_df, new_df]).withColumn("ending", event)
    )
    # In newest-first order, the minimum over the preceding rows is the next update, which closes the version.
    versions_df = with_preceding_aggregate(
        events_df,
        ["id"],
        [*map(desc, UPDATE_ORDER), FINGERPRINT_COLUMN],
        "ending",
        F.min,
    )
    changed_df = versions_df.filter(
        "is_new OR NOT (valid_to <=> ending.changed_at AND ended_by <=> ending.change_type)"
    )
    end_columns = {
        "valid_to": col("ending.changed_at"),
        "ended_by": col("ending.change_type"),
    }
    return changed_df.withColumns(end_columns).select(existing_df.columns)
