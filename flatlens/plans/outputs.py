"""Helpers that write a query result to the warehouse before returning it."""

from pyspark.sql import DataFrame

from flatlens.frames import round_doubles
from flatlens.sources.scratch import checkpoint_table
from flatlens.sources.warehouse import Warehouse


def materialize_and_write_report(
    name: str, report: DataFrame, output_dir: str | None
) -> DataFrame:
    """Checkpoint a report to avoid recomputation, then write and return it unchanged."""
    report = checkpoint_table(report)
    Warehouse(report.sparkSession, output_dir).reports.write(name, report)
    return report


def materialize_and_publish_summary(
    name: str, summary: DataFrame, output_dir: str | None
) -> DataFrame:
    """Checkpoint a summary to avoid recomputation, publish a rounded copy to the dashboard and return it unrounded."""
    summary = checkpoint_table(summary)
    Warehouse(summary.sparkSession, output_dir).dashboard.write(
        name, round_doubles(summary)
    )
    return summary
