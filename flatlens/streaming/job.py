"""Helpers to start a streaming job's queries and process its backlog."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flatlens.markets import Market
from flatlens.operators.cleaning import TrimBounds
from flatlens.sources import files
from flatlens.sources.scratch import scratch_scope

# State grows without bound when there is no watermark, so store it on disk (RocksDB) instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Named streaming queries that checkpoint under one folder, plus a reader for their output table."""

    spark: SparkSession
    folder: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``. Session config overrides defaults."""
        defaults = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        for key, value in defaults.items():
            self.spark.conf.set(key, value)
        try:
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=files.join(self.folder, "checkpoints", name)
                )
                for name, writer in self.writers.items()
            ]
        finally:
            for key in defaults:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the output table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def append_job(folder: str, streams: Mapping[str, DataFrame]) -> StreamJob:
    """Append each stream exactly once to the Parquet table of the same name. The first table is the job's result."""
    result_name, result_stream = next(iter(streams.items()))
    spark = result_stream.sparkSession
    writers = {
        name: stream.writeStream.format("parquet").option(
            "path", files.join(folder, name)
        )
        for name, stream in streams.items()
    }
    return StreamJob(
        spark,
        folder,
        writers,
        lambda: spark.read.schema(result_stream.schema).parquet(
            files.join(folder, result_name)
        ),
    )


def batch_job(
    folder: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each batch's new or changed rows to ``process_batch``, which must be idempotent to handle restarts."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return StreamJob(stream.sparkSession, folder, {"batches": writer}, read_result)


def load_or_fit_bounds(
    spark: SparkSession, folder: str, market: Market, fit: Callable[[], TrimBounds]
) -> TrimBounds:
    """Load a market's outlier bounds, fitting and saving them on the first run so that restarts use the same values."""
    path = files.join(folder, "bounds", f"{market.table}.json")
    if not files.exists(spark, path):
        files.create_json(spark, path, asdict(fit()))
    return TrimBounds(**files.read_json(spark, path))
