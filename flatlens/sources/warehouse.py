"""Job output storage: Parquet layers for downstream stages, CSV layers for analysts and dashboards."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from flatlens.concurrency import map_concurrently
from flatlens.errors import MissingInputError
from flatlens.frames import quote_identifier
from flatlens.sources import files, scratch
from flatlens.sources.csv_files import read_exported_csv, write_csv

_MANIFEST_FILE = "_table.json"

# The ``section`` partition that every incremental write overwrites.
CHANGING = "changing"


@dataclass(frozen=True)
class TableSize:
    """Table size metrics collected on write. ``missing_values`` is set only if the layer enables ``counts_nulls``."""

    rows: int
    columns: int
    missing_values: int | None = None


@dataclass(frozen=True)
class Layer:
    """A folder of tables in one format, ``parquet`` or ``csv``.

    A manifest with the schema and size is written after each table's data. Tables without a manifest are never
    read, so a partial write cannot be mistaken for a complete table.
    """

    spark: SparkSession
    folder: str
    file_format: str
    counts_nulls: bool = False

    def path(self, name: str) -> str:
        """Return the folder that contains a table's files."""
        return files.join(self.folder, f"{name}.{self.file_format}")

    def write(self, name: str, df: DataFrame, origin: str | None = None) -> TableSize:
        """Overwrite the named table and return its size. Sort order is preserved across part files."""
        observation = Observation()
        metrics = ["count(1) AS rows"]
        if self.counts_nulls:
            non_null_count_sql = " + ".join(
                f"count({quote_identifier(column)})" for column in df.columns
            )
            metrics.append(
                f"count(1) * {len(df.columns)} - ({non_null_count_sql}) AS missing_values"
            )
        observed_df = df.observe(observation, *map(expr, metrics))
        if self.file_format == "csv":
            write_csv(observed_df, self.path(name))
        else:
            observed_df.write.parquet(
                files.claim_output_path(self.spark, self.path(name)), mode="overwrite"
            )
        size = TableSize(columns=len(df.columns), **observation.get)
        manifest = {
            "schema": df.schema.jsonValue(),
            "size": asdict(size),
            "origin": origin,
        }
        files.create_json(
            self.spark, files.join(self.path(name), _MANIFEST_FILE), manifest
        )
        return size

    def write_sections(
        self,
        name: str,
        sections: Mapping[str, DataFrame],
        origin: str,
        full_refresh: bool,
    ) -> None:
        """Overwrite the given ``section`` partitions of a Parquet table, or the whole table if ``full_refresh``.

        ``sections`` must include ``CHANGING``. That partition holds the manifest, so it is overwritten first.
        """
        root = files.claim_output_path(self.spark, self.path(name))
        changing_df = sections[CHANGING]
        if full_refresh:
            changing_df.withColumn("section", lit(CHANGING)).limit(0).write.parquet(
                root, "overwrite", "section"
            )
        for section, section_df in {CHANGING: changing_df, **sections}.items():
            section_df.write.parquet(
                files.join(root, f"section={section}"), mode="overwrite"
            )
        size = TableSize(
            self.spark.read.schema(changing_df.schema).parquet(root).count(),
            len(changing_df.columns),
        )
        manifest = {
            "schema": changing_df.schema.jsonValue(),
            "size": asdict(size),
            "origin": origin,
        }
        files.create_json(
            self.spark,
            files.join(root, f"section={CHANGING}", _MANIFEST_FILE),
            manifest,
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableSize]:
        """Write several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back from the written files."""
        self.write(name, df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a fully written table using the schema in its manifest."""
        schema = StructType.fromJson(self._receipt(name)["schema"])
        if self.file_format == "csv":
            return read_exported_csv(self.spark, self.path(name), schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*map(quote_identifier, schema.names))
        )

    def size(self, name: str) -> TableSize:
        """Return a fully written table's size from its manifest, without scanning the data."""
        return TableSize(**self._receipt(name)["size"])

    def origin(self, name: str) -> str | None:
        """Return the table's recorded provenance, or None if none was recorded or the write is incomplete."""
        return (self._find_receipt(name) or {}).get("origin")

    def _find_receipt(self, name: str) -> dict | None:
        paths = (
            files.join(self.path(name), folder, _MANIFEST_FILE)
            for folder in ("", f"section={CHANGING}")
        )
        return next(
            (
                files.read_json(self.spark, path)
                for path in paths
                if files.exists(self.spark, path)
            ),
            None,
        )

    def _receipt(self, name: str) -> dict:
        manifest = self._find_receipt(name)
        if manifest is None:
            raise MissingInputError(
                f"{self.path(name)} is absent or unfinished; run the stage that writes it."
            )
        return manifest


class Warehouse:
    """The layout of output layers under one root folder. Without a folder, outputs last until the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = folder or scratch.new_scratch_folder(spark)
        self.raw = Layer(spark, self.path("raw"), "parquet")
        self.inferred = Layer(spark, self.path("inferred"), "parquet")
        self.clean = Layer(spark, self.path("clean"), "parquet", counts_nulls=True)
        self.quarantine = Layer(spark, self.path("quarantine"), "parquet")
        self.summaries = Layer(spark, self.path("summaries"), "parquet")
        self.reports = Layer(spark, self.path("reports"), "csv")
        self.dashboard = Layer(spark, self.path("dashboard"), "csv")
        self.exports = Layer(spark, self.path("exports"), "csv")

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return files.join(self.folder, *parts)

    def model_path(self, name: str) -> str:
        """Return the folder of a saved model."""
        return self.path("models", name)
