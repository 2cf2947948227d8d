"""Stage 3: build the clean layer that all downstream stages read."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.concurrency import map_concurrently
from flatlens.jobs.manifests import cleaning_report
from flatlens.markets import CLEAN_TABLES, NEW_BUILDS, RENTALS, RESALES
from flatlens.operators.cleaning import (
    clean_district_index,
    clean_listings,
    union_sales,
)
from flatlens.sources.raw import read_sources, compute_sources_digest
from flatlens.sources.scratch import scratch_scope
from flatlens.sources.warehouse import TableSize, Warehouse


def get_current_lineage(
    spark: SparkSession, input_dir: str, table_name: str
) -> str | None:
    """Return the lineage digest a clean listing table would record if built from the current sources."""
    markets = CLEAN_TABLES.get(table_name)
    return markets and compute_sources_digest(
        spark, input_dir, [market.table for market in markets]
    )


def clean_layer_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned listings, combined sales, district index and metro stations, and report table sizes."""
    warehouse = Warehouse(spark, output_dir)
    clean_layer = warehouse.clean

    def write_table(name: str, df: DataFrame) -> TableSize:
        return clean_layer.write(name, df, lineage_by_table.get(name))

    with scratch_scope(spark):
        lineage_by_table = map_concurrently(
            spark,
            lambda name: get_current_lineage(spark, input_dir, name),
            CLEAN_TABLES,
        )
        raw_dfs = read_sources(spark, input_dir, quarantine=warehouse.quarantine.write)
        builders = {
            "secondary_clean": lambda: clean_listings(raw_dfs[RESALES.table], RESALES),
            "rentals_clean": lambda: clean_listings(raw_dfs[RENTALS.table], RENTALS),
            "new_builds_clean": lambda: clean_listings(
                raw_dfs[NEW_BUILDS.table], NEW_BUILDS
            ),
            "district_monthly_clean": lambda: clean_district_index(
                raw_dfs["district_prices_monthly"]
            ),
            "metro_stations_clean": raw_dfs["metro_stations"].distinct,
        }
        sizes = map_concurrently(
            spark, lambda name: write_table(name, builders[name]()), builders
        )
    sales_df = union_sales(
        clean_layer.read("secondary_clean"), clean_layer.read("new_builds_clean")
    )
    sizes["sales_clean"] = write_table("sales_clean", sales_df)
    del sizes["metro_stations_clean"]
    return warehouse.reports.store("cleaning_report", cleaning_report(spark, sizes))
