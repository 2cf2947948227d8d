"""Streaming sources: read a Parquet landing folder or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from flatlens import settings
from flatlens.errors import BadInputError, MissingInputError
from flatlens.frames import nan_to_null
from flatlens.sources import files
from flatlens.sources.journal import Journal
from flatlens.sources.raw import read_source, require_source_path
from flatlens.sources.schemas import SOURCE_COLUMNS, get_source_ddl


def read_folder_stream(
    spark: SparkSession, folder: str, source: str, min_batches: int = 1
) -> DataFrame:
    """Stream Parquet files from a landing folder using the source's declared schema.

    A backlog is split into size-limited micro-batches, roughly ``min_batches`` of them or more.
    """
    if not files.exists(spark, folder):
        raise MissingInputError(f"The landing folder of {source}, {folder}, is absent.")
    batch_bytes = settings.max_batch_bytes(spark)
    if min_batches > 1:
        batch_bytes = min(
            batch_bytes, files.size_in_bytes(spark, folder) // min_batches + 1
        )
    reader = spark.readStream.schema(get_source_ddl(source)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return nan_to_null(reader.parquet(folder).select(*SOURCE_COLUMNS[source]))


def replay_source(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job_folder: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a stored source as a stream of micro-batches to backfill a job.

    Each file is ingested once. A rerun picks up new files and raises an error if an ingested file has changed.
    Parquet sources with the declared types and at least ``min_batches`` files are streamed in place. Other sources
    are first staged in that form under the job's folder, with the data unchanged and without a shuffle.
    """
    path = require_source_path(spark, data_dir, source)
    landing = files.join(job_folder, "replayed", source)
    journal = Journal(spark, f"{landing}-journal")
    file_versions = files.get_file_versions(spark, [path])
    state = journal.latest() or {
        "taken": {},
        "copies": 0,
        "in_place": len(file_versions) >= min_batches
        and _is_parquet_with_declared_schema(spark, path, source),
    }
    if changed := [
        name
        for name, version in file_versions.items()
        if state["taken"].get(name, version) != version
    ]:
        raise BadInputError(
            f"{changed[0]} has changed since this job took it; add rows as new files, or start afresh."
        )
    if file_versions.keys() - state["taken"].keys():
        if not state["in_place"]:
            new_df = read_source(spark, data_dir, source, skip=state["taken"])
            writer = new_df.write.option(
                "maxRecordsPerFile", math.ceil(new_df.count() / min_batches)
            )
            writer.parquet(
                files.claim_output_path(
                    spark, files.join(landing, f"copy={state['copies']}")
                ),
                mode="overwrite",
            )
        journal.record(
            state
            | {"taken": state["taken"] | file_versions, "copies": state["copies"] + 1}
        )
    return read_folder_stream(
        spark, path if state["in_place"] else landing, source, min_batches
    )


def _is_parquet_with_declared_schema(
    spark: SparkSession, path: str, source: str
) -> bool:
    return path.endswith(".parquet") and SOURCE_COLUMNS[source].items() <= set(
        spark.read.parquet(path).dtypes
    )
