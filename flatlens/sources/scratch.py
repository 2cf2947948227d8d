"""Scratch storage for intermediate results, in the shared folder set by ``spark.checkpoint.dir``.

The data survives executor loss, so a failure retries a task instead of recomputing the whole lineage.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flatlens.session import is_local
from flatlens.sources import files

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}
_setup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, only a local session falls back to a temporary folder."""
    context = spark.sparkContext
    with _setup_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = _register_exit_cleanup(
                spark, f"file:{tempfile.mkdtemp(prefix='flatlens-')}"
            )
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's staging folder, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    parent = get_checkpoint_folder(spark)
    with _setup_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = _register_exit_cleanup(
                spark, files.join(parent, f"flatlens-{uuid4().hex}")
            )
    return _application_folders[app_id]


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    return _register_scope_cleanup(
        files.join(get_application_folder(spark), uuid4().hex)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged or checkpointed in the block on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def _register_exit_cleanup(spark: SparkSession, new_path: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, new_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_path


def _register_scope_cleanup(folder: str) -> str:
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def staged(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later passes benefit from column pruning."""
    spark = df.sparkSession
    path = files.join(new_scratch_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and row order. Intended for tables that are read in full."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_scope_cleanup(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df
