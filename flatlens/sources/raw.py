"""Read raw sources from a data directory, each stored as ``NAME.parquet`` or ``NAME.csv`` (a file or a directory)."""

import hashlib
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import map_concurrently
from flatlens.errors import MissingInputError
from flatlens.sources import files
from flatlens.sources.csv_files import read_csv
from flatlens.sources.schemas import RAW_SOURCES, SOURCE_COLUMNS

# Callback that writes malformed records under a table name, e.g. ``Layer.write``.
Quarantine = Callable[[str, DataFrame], object]


def find_source(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a source, or None if it is not in ``data_dir``."""
    paths = (files.join(data_dir, f"{name}.{suffix}") for suffix in ("parquet", "csv"))
    return next((path for path in paths if files.exists(spark, path)), None)


def require_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a source, raising ``MissingInputError`` if it does not exist."""
    path = find_source(spark, data_dir, name)
    if path is None:
        raise MissingInputError(
            f"Source {name} is absent: {data_dir} holds neither {name}.parquet nor {name}.csv."
        )
    return path


def compute_sources_digest(
    spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_SOURCES
) -> str:
    """Compute a hash that changes whenever a source file is added, removed or rewritten."""
    versions = files.get_file_versions(
        spark, [require_source_path(spark, data_dir, name) for name in names]
    )
    return hashlib.sha256(repr(sorted(versions.items())).encode()).hexdigest()[:32]


def read_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    quarantine: Quarantine | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Read a source and conform it to its declared schema, excluding the files in ``skip``.

    Malformed CSV records are passed to ``quarantine`` as ``NAME_malformed``, or raise an error if it is not provided.
    """
    path = require_source_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return conform_to_schema(
            files.exclude_files(spark.read.parquet(path), skip), name
        )
    return conform_to_schema(
        read_csv(
            spark, path, quarantine and partial(quarantine, f"{name}_malformed"), skip
        ),
        name,
    )


def read_sources(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = RAW_SOURCES,
    quarantine: Quarantine | None = None,
) -> dict[str, DataFrame]:
    """Read several sources concurrently and return them keyed by name."""
    return map_concurrently(
        spark, lambda name: read_source(spark, data_dir, name, quarantine), names
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match the named source's schema, as downstream operators expect.

    NaN and values that cannot be cast become null.
    """
    expected_types = SOURCE_COLUMNS[name]
    actual_types = dict(df.dtypes)
    missing_columns = [
        column for column in expected_types if column not in actual_types
    ]
    if missing_columns:
        raise MissingInputError(
            f"Source {name} lacks the column(s) {', '.join(missing_columns)}."
        )
    return df.selectExpr(
        *(
            _cast_expr(column, actual_types[column], expected_type)
            for column, expected_type in expected_types.items()
        )
    )


def _cast_expr(column: str, actual_type: str, expected_type: str) -> str:
    expr = column
    if (actual_type, expected_type) == ("string", "bigint"):
        # Tools without a nullable integer type write 1987 as 1987.0.
        expr = f"regexp_replace({expr}, '[.]0*$', '')"
    if actual_type != expected_type:
        expr = f"try_cast({expr} AS {expected_type})"
    if expected_type == "double":
        expr = f"nanvl({expr}, null)"
    return f"{expr} AS {column}"
