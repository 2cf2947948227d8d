"""Incremental jobs must match a full rebuild, at a cost proportional to the size of the change."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatlens.jobs.increment import clean_layer_increment
from flatlens.jobs.ingest import csv_listing_ingest
from flatlens.plans.sql import load_query_definitions
from flatlens.sources import files
from flatlens.streaming.rentals import MonthlyRents
from flatlens.streaming.stock import ActiveInventory
from flatlens.streaming.yields import DistrictYields
from tests.building import override_spark_conf, make_source_df, update
from tests.comparing import assert_same_rows, column

SQL = load_query_definitions()
ROWS = 600_000


@contextmanager
def assert_incremental_io(spark, folder):
    """Assert that the block reads less than 25% and writes less than 5% of the folder's Parquet bytes."""

    def get_io_bytes():
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return counters.getLong("bytesRead"), counters.getLong("bytesWritten")

    bytes_stored = sum(path.stat().st_size for path in folder.rglob("*.parquet"))
    initial_io = get_io_bytes()
    # Vectored reads would bypass the counters, and a large read-ahead buffer would inflate them for files this small.
    hadoop_conf = files.resolve_hadoop_path(spark, str(folder))[0].getConf()
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    hadoop_conf.set("io.file.buffer.size", "4096")
    with override_spark_conf(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield
    hadoop_conf.set("io.file.buffer.size", original_buffer_size)
    bytes_read, bytes_written = (
        after - before for after, before in zip(get_io_bytes(), initial_io)
    )
    assert 0 < bytes_read < bytes_stored / 4 and 0 < bytes_written < bytes_stored / 20


def test_active_inventory_applies_small_batch_incrementally(spark, tmp_path):
    inventory = ActiveInventory(spark, str(tmp_path))
    history_df = spark.range(ROWS).selectExpr(
        "string(id * 7919 % 1000003) AS id",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id) AS changed_at",
        "xxhash64(id) AS update_id",
        "'North' AS okrug",
        "if(id % 2 = 0, 'Riverside', 'Hill') AS district",
        "1000L AS monthly_rent_rub",
        "true AS is_live",
    )
    inventory.apply(history_df, 0)
    updates_df = make_source_df(
        spark,
        "rental_updates",
        [update(n, str(n * 7919), n, monthly_rent_rub=1000) for n in range(10)],
    )
    with assert_incremental_io(spark, tmp_path):
        inventory.apply(ActiveInventory.narrowed(updates_df), 1)
    assert_same_rows(
        inventory.read().drop("okrug").collect(),
        [
            ("Riverside", ROWS // 2 + 5, 1000.0, datetime(2026, 1, 1, 0, 9)),
            ("Hill", ROWS // 2 - 5, 1000.0, datetime(2025, 1, 7, 22, 39, 59)),
        ],
    )


def test_monthly_rents_apply_small_batch_incrementally(spark, tmp_path):
    column_exprs = {
        "id": "string(n)",
        "date_posted": "string(add_months(date '1900-01-10', int(n % 1000)))",
        "total_area": "20 + pmod(xxhash64(n), 99991) / 1000",
    }
    rentals_df = (
        spark.range(ROWS).toDF("n").join(make_source_df(spark, "rentals", [{}]))
    )
    monthly_rents = MonthlyRents(
        rentals_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ),
        str(tmp_path),
    )
    updates_df = make_source_df(
        spark, "rental_updates", [update(n, str(n * 1000), n) for n in range(10)]
    )
    with assert_incremental_io(spark, tmp_path):
        monthly_rents.apply(updates_df, 0)
    changed_df = (
        monthly_rents.read()
        .where(f"listings_count <> {ROWS // 1000}")
        .select("year_month", "listings_count")
    )
    assert_same_rows(
        changed_df.collect(), [("1900-01", ROWS // 1000 - 10), ("2024-03", 10)]
    )


def test_district_yields_apply_small_batch_incrementally(spark, tmp_path):
    def make_sales_df(start, end, district_expr):
        return spark.range(start, end).selectExpr(
            "'secondary_market' AS dataset",
            "'North' AS okrug",
            f"md5(string({district_expr})) AS district",
            "bigint(1e6 * exp(pmod(xxhash64(id), 1000003) / 1e5)) AS price",
        )

    yields = DistrictYields(spark, str(tmp_path))
    history_df = make_sales_df(0, ROWS, "id % 50")
    new_sales_df = make_sales_df(-10, 0, 7)
    yields.apply(history_df, 0)
    with assert_incremental_io(spark, tmp_path):
        yields.apply(new_sales_df, 1)
    prices_pdf = (
        history_df.union(new_sales_df).select("district", "price").toArrow().to_pandas()
    )
    trimmed_prices = prices_pdf[
        prices_pdf["price"].between(*prices_pdf["price"].quantile([0.01, 0.99]))
    ].groupby("district")["price"]
    assert_same_rows(
        yields.read()
        .select("district", "sale_listings", "median_sale_price_rub")
        .collect(),
        [
            (district, len(prices), float(prices.median()))
            for district, prices in trimmed_prices
        ],
    )
