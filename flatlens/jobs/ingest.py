"""Ingest CSV files into typed tables with strict line-level validation."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatlens.frames import create_small_dataframe, union_with_source
from flatlens.markets import MARKETS
from flatlens.operators import csv_lines
from flatlens.sources import files
from flatlens.sources.csv_records import read_records
from flatlens.sources.raw import find_source, read_source
from flatlens.sources.scratch import scratch_scope, staged
from flatlens.sources.warehouse import Warehouse

LISTING_SOURCES = tuple(market.table for market in MARKETS)
_LINES = "listing_csv_lines"


def read_lines(
    spark: SparkSession, input_dir: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read the unparsed lines table if present; otherwise read each ``DATASET.csv``, optionally limited to ``datasets``."""
    names = [
        match[1]
        for name in files.list_entry_names(spark, input_dir)
        if (match := re.fullmatch(r"([^._].*)\.csv", name))
    ]
    csv_paths = {
        name: files.join(input_dir, f"{name}.csv")
        for name in sorted(names)
        if datasets is None or name in datasets
    }
    if csv_paths and not find_source(spark, input_dir, _LINES):
        return read_records(spark, csv_paths).drop("is_header")
    return read_source(spark, input_dir, _LINES)


def csv_listing_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three typed listing tables and quarantine malformed lines; return each loaded line's main fields."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        validated_df = staged(
            csv_lines.validate_lines(read_lines(spark, input_dir, LISTING_SOURCES))
        )
        warehouse.raw.write_all(
            {
                market.table: csv_lines.parse_with_declared_schema(
                    validated_df, market.table
                )
                for market in MARKETS
            }
        )
        warehouse.quarantine.write(
            "malformed_lines", csv_lines.malformed_lines(validated_df)
        )
    loaded_dfs = {
        market.table: warehouse.raw.read(market.table).withColumnRenamed(
            market.price, "amount_rub"
        )
        for market in MARKETS
    }
    columns = "id date_posted district metro_station complex_name total_area floor furnished amount_rub".split()
    return union_with_source("dataset", loaded_dfs).select(
        "line_id", "dataset", *columns
    )


def csv_inferred_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV source into a typed table using schema inference; return all values in long format.

    Column names come from the header. Each column gets the narrowest type that fits all its values, so casting loses
    no data. Lines that do not match their header are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    schemas = defaultdict(list)
    with scratch_scope(spark):
        lines_df = read_lines(spark, input_dir)
        for column in sorted(csv_lines.infer_schema(lines_df).collect()):
            schemas[column.dataset].append(column)
        validated_df = staged(
            csv_lines.validate_field_counts(
                lines_df, {name: len(columns) for name, columns in schemas.items()}
            )
        )
        typed_dfs = {
            _sanitize_table_name(name): csv_lines.parse_with_inferred_schema(
                validated_df, name, schemas[name]
            )
            for name in schemas
        }
        warehouse.inferred.write_all(typed_dfs)
        warehouse.quarantine.write(
            "unloaded_lines", csv_lines.malformed_lines(validated_df)
        )
    unpivoted_dfs = {
        name: csv_lines.unpivot_to_cells(
            warehouse.inferred.read(_sanitize_table_name(name)), schemas[name]
        )
        for name in schemas
    }
    return union_with_source(
        "dataset",
        unpivoted_dfs
        or {"": create_small_dataframe(spark, [], csv_lines.CELL_COLUMNS)},
    )


def _sanitize_table_name(dataset: str) -> str:
    """Return the dataset name if it is path-safe; otherwise return a slug with a hash suffix to avoid collisions."""
    if re.fullmatch("[a-z0-9][a-z0-9_]{0,99}", dataset):
        return dataset
    slug = "_".join(re.findall("[a-z0-9]+", dataset.lower()))[:60] or "table"
    return f"{slug}-{hashlib.sha256(dataset.encode()).hexdigest()[:16]}"
