"""Helpers for building small source tables in tests. All listings are synthetic."""

import csv
import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatlens.sources.raw import conform_to_schema
from flatlens.sources.schemas import SOURCE_COLUMNS, get_source_ddl

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_VALID_LISTING = {
    "id": "A1",
    "date_posted": "2024-03-15",
    "district": "Riverside",
    "okrug": "North",
    "total_area": 50.0,
    "rooms": 2,
    "floor": 3,
    "total_floors": 9,
    "price_rub": 10_000_000,
    "price_per_sqm": 200_000,
    "monthly_rent_rub": 50_000,
    "rent_per_sqm": 1000,
}


def make_arrow_source(name, rows):
    """Build an Arrow source table in which each row overrides the defaults of a valid listing."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in SOURCE_COLUMNS[name].items()
        ]
    )
    return pa.Table.from_pylist([_VALID_LISTING | row for row in rows], schema)


def make_csv_line(name, **overrides):
    """Format a valid listing with the given overrides as a CSV line, without quoting or escaping."""
    return ",".join(
        str((_VALID_LISTING | overrides).get(column, ""))
        for column in SOURCE_COLUMNS[name]
    )


def make_source_df(spark, name, rows):
    return conform_to_schema(
        spark.createDataFrame(make_arrow_source(name, rows), get_source_ddl(name)), name
    )


def write_sources(data_dir, **tables):
    """Write every source to ``data_dir`` as Parquet. Sources not provided are written as empty tables."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            make_arrow_source(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_landing_file(landing_dir, name, rows):
    """Add a new Parquet file for a source to the landing directory."""
    table_dir = Path(landing_dir) / name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_source(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def update(update_id, listing_id, minute, change_type="upsert", delay=0, **fields):
    event_time = datetime(2026, 1, 1) + timedelta(minutes=minute)
    timestamps = {
        "changed_at": event_time,
        "received_at": event_time + timedelta(seconds=delay),
    }
    return {
        "update_id": update_id,
        "id": listing_id,
        "change_type": change_type,
        **timestamps,
        **fields,
    }


def _corrupt_row(row):
    """Inject key skew and nulls. Seeding by row keeps redelivered updates identical, as the feed guarantees."""
    rng = random.Random(repr(row))
    non_nullable = {
        "id",
        "station_name",
        "update_id",
        "changed_at",
        "received_at",
        "change_type",
    }
    if "id" in row and rng.random() < 0.33:
        row = row | {"okrug": "Hot Okrug", "district": "Hot District"}
    if "id" in row and rng.random() < 0.05:
        row = row | {"id": "HOT"}
    return row | {
        column: None
        for column in row
        if column not in non_nullable and rng.random() < 0.01
    }


def write_dirty_sources(data_dir, output_dir):
    rng = random.Random(7)
    for name in SOURCE_COLUMNS:
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        if name != "listing_csv_lines":
            rows = [_corrupt_row(row) for row in rows]
            rows += rng.choices(rows, k=len(rows) // 20) + rows[:1] * (len(rows) // 10)
            rng.shuffle(rows)
        table_dir = Path(output_dir) / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )
    return str(output_dir)


def read_csv_rows(table_dir):
    """Read a CSV table's rows in file order, using a parser independent of Spark."""
    rows = []
    for path in sorted(Path(table_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
