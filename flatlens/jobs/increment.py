"""Incrementally load CSV batches into the clean layer. The result equals a full rebuild from the sources and all batches.

New prices shift the outlier bounds, so existing rows may also be restored or removed. The job therefore retains every
distinct valid row, including outliers, and stores each clean table in partitions. Rows priced well inside the bounds
are stable (``settled``) and written once. Each batch rewrites only the partition with the few rows near a bound, from a
small table of unstable (``unsettled``) rows, so it reads only the prices and fingerprints of the remaining rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod, xxhash64

from flatlens.concurrency import map_concurrently
from flatlens.frames import union_with_source
from flatlens.jobs.ingest import LISTING_SOURCES, read_lines
from flatlens.markets import CLEAN_TABLES, MARKETS, Market
from flatlens.operators import csv_lines
from flatlens.operators.cleaning import (
    TRIM_QUANTILES,
    TrimBounds,
    union_sales,
    filter_valid_listings,
)
from flatlens.operators.distributions import describe_column
from flatlens.operators.features import add_features
from flatlens.operators.joins import Lookup
from flatlens.operators.repeats import (
    FINGERPRINT_COLUMN,
    deduplicate_rows,
    with_fingerprint,
)
from flatlens.operators.statistics import summarize
from flatlens.sources import files
from flatlens.sources.journal import Journal
from flatlens.sources.raw import read_sources, compute_sources_digest
from flatlens.sources.scratch import scratch_scope, staged
from flatlens.sources.warehouse import CHANGING, Layer, Warehouse

# Prices between these quantiles are treated as stable until an outlier bound moves into the range.
_STABLE_QUANTILE_RANGE = (0.03, 0.97)
_INGESTED_LINES_TABLE = "lines"


def clean_layer_increment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_batches: int = 3,
) -> DataFrame:
    """Load new CSV listings into the clean layer and report the rows added, restored and removed.

    Files are ingested in up to ``max_batches`` batches, and the four listing tables are up to date after each. Every
    line is ingested exactly once, so reruns and resumed runs are idempotent. Changed raw sources trigger a full rebuild.
    """
    warehouse = Warehouse(spark, output_dir)
    layer = _IncrementalLayer(
        spark, warehouse, compute_sources_digest(spark, input_dir, LISTING_SOURCES)
    )
    with scratch_scope(spark):
        if layer.step < 0:
            layer.advance(
                read_sources(
                    spark, input_dir, LISTING_SOURCES, warehouse.quarantine.write
                )
            )
        layer.publish()
        pending_df = layer.not_taken(read_lines(spark, input_dir, LISTING_SOURCES))
        batch_id_expr = pmod(xxhash64("dataset", "file_name"), lit(max_batches))
        validated_df = staged(
            csv_lines.validate_lines(pending_df).withColumn("delivery", batch_id_expr)
        )
        for batch_id in sorted(validated_df.agg(collect_set("delivery")).first()[0]):
            layer.take(
                validated_df.filter(col("delivery") == batch_id).drop("delivery")
            )
            layer.publish()
    return warehouse.reports.store("increment_report", layer.report())


class _IncrementalLayer:
    """Incremental load state: all valid rows so far, in one table per market and step. Step 0 holds the raw sources.

    A step's tables are written before it is committed to the journal, and the journal alone determines the clean tables.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, sources_digest: str):
        self._spark = spark
        self._warehouse = warehouse
        self._sources = sources_digest
        self._kept = Layer(
            spark, warehouse.path("increments", sources_digest), "parquet"
        )
        self._journal = Journal(spark, files.join(self._kept.folder, "journal"))
        state = self._journal.latest() or {"step": -1, "markets": {}}
        self.step = state["step"]
        self._markets = state["markets"]

    def not_taken(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines not yet ingested, each with a fingerprint of its file, line number and text."""
        hashed_df = with_fingerprint(
            lines_df, ["dataset", "file_name", "line_no", "line_text"]
        )
        return (
            hashed_df.join(
                self._read(_INGESTED_LINES_TABLE, range(1, self.step + 1)),
                FINGERPRINT_COLUMN,
                "anti",
            )
            if self.step
            else hashed_df
        )

    def take(self, validated_df: DataFrame) -> None:
        """Ingest a batch of validated lines as a new step, quarantining the malformed ones."""
        self._kept.write(
            f"{_INGESTED_LINES_TABLE}-{self.step + 1}",
            validated_df.select(FINGERPRINT_COLUMN),
        )
        malformed_df = csv_lines.malformed_lines(validated_df.drop(FINGERPRINT_COLUMN))
        self._warehouse.quarantine.write(
            f"delivery_{self.step + 1}_malformed", malformed_df
        )
        self.advance(
            {
                name: csv_lines.parse_with_declared_schema(validated_df, name).drop(
                    "line_id"
                )
                for name in LISTING_SOURCES
            }
        )

    def advance(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        """Process each market's new raw rows and commit them as a new step."""
        states = map_concurrently(
            self._spark,
            lambda market: self._add(market, raw_dfs[market.table]),
            MARKETS,
        )
        self.step, self._markets = self.step + 1, {
            market.table: states[market] for market in MARKETS
        }
        self._journal.record({"step": self.step, "markets": self._markets})

    def publish(self) -> None:
        """Update the clean tables to the latest committed step."""
        map_concurrently(self._spark, self._publish, CLEAN_TABLES)

    def report(self) -> DataFrame:
        """Summarize the changes to each market's clean rows between the first and latest steps."""
        return union_with_source(
            "dataset", {market.table: self._account(market) for market in MARKETS}
        )

    def _add(self, market: Market, raw_df: DataFrame) -> dict:
        step = self.step + 1
        new_df = with_fingerprint(
            deduplicate_rows(filter_valid_listings(raw_df, market))
        )
        if step:
            existing_df = self._read(market.table, range(step)).select(
                FINGERPRINT_COLUMN
            )
            new_df = new_df.join(
                Lookup(new_df.select(FINGERPRINT_COLUMN), [FINGERPRINT_COLUMN]).attach(
                    existing_df, "semi"
                ),
                FINGERPRINT_COLUMN,
                "anti",
            )
        self._kept.write(
            f"{market.table}-{step}",
            new_df.select(*raw_df.columns, FINGERPRINT_COLUMN, lit(step).alias("step")),
        )

        valid_df = self._read(market.table, range(step + 1))
        low, high = bounds = list(
            describe_column(valid_df, market.price, *TRIM_QUANTILES).quantiles
        )
        state = self._markets.get(market.table) or {
            "first_bounds": bounds,
            "settled": [None, None],
            "loaded_rows": 0,
        }
        stable_bounds = state["settled"]
        since_step = state.get("settled_since", step)
        if None in stable_bounds or stable_bounds[0] < low or stable_bounds[1] > high:
            stable_bounds = list(
                describe_column(
                    valid_df, market.price, *_STABLE_QUANTILE_RANGE
                ).quantiles
            )
            since_step = step
        unclassified_df = (
            valid_df
            if since_step == step
            else self._read(market.table, range(step, step + 1))
        )
        self._kept.write(
            f"{market.table}-unsettled-{step}",
            unclassified_df.filter(~TrimBounds(market.price, *stable_bounds).hold()),
        )
        loaded_count = state["loaded_rows"] + raw_df.count() if step else 0
        return state | {
            "bounds": bounds,
            "settled": stable_bounds,
            "settled_since": since_step,
            "loaded_rows": loaded_count,
        }

    def _publish(self, table_name: str) -> None:
        markets = CLEAN_TABLES[table_name]
        clean_layer = self._warehouse.clean

        def get_lineage(step: int) -> str:
            return f"{self._sources} + {step}, settled {[self._markets[market.table]['settled'] for market in markets]}"

        def build_partition(read_rows: Callable[[Market], DataFrame]) -> DataFrame:
            market_dfs = []
            for market in markets:
                trimmed_df = read_rows(market).filter(self._within(market, "bounds"))
                market_dfs.append(
                    add_features(trimmed_df.drop(FINGERPRINT_COLUMN, "step"), market)
                )
            return union_sales(*market_dfs) if len(market_dfs) > 1 else market_dfs[0]

        if (stored_lineage := clean_layer.origin(table_name)) != get_lineage(self.step):
            full_refresh = stored_lineage != get_lineage(self.step - 1)
            steps = range(0 if full_refresh else self.step, self.step + 1)
            stable_df = build_partition(
                lambda market: self._read(market.table, steps).filter(
                    self._within(market, "settled")
                )
            )
            partitions = {
                CHANGING: build_partition(self._unsettled),
                f"settled-{self.step}": stable_df,
            }
            clean_layer.write_sections(
                table_name, partitions, get_lineage(self.step), full_refresh
            )

    def _unsettled(self, market: Market) -> DataFrame:
        """Return valid rows outside the stable range. Legacy layers store these separately only from their next step."""
        if (since_step := self._markets[market.table].get("settled_since")) is None:
            return self._read(market.table, range(self.step + 1)).filter(
                ~self._within(market, "settled")
            )
        return self._read(f"{market.table}-unsettled", range(since_step, self.step + 1))

    def _account(self, market: Market) -> DataFrame:
        state = self._markets[market.table]
        is_initial = col("step") == 0
        was_included = is_initial & self._within(market, "first_bounds")
        is_included = self._within(market, "bounds")
        metrics = {
            "loaded_rows": lit(state["loaded_rows"]).cast("long"),
            "rows_before": count_if(was_included),
            "rows_added": count_if(is_included & ~is_initial),
            "rows_restored": count_if(is_included & is_initial & ~was_included),
            "rows_removed": count_if(was_included & ~is_included),
            "rows_after": count_if(is_included),
            **{
                name: lit(bound).cast("double")
                for name, bound in zip(("low_rub", "high_rub"), state["bounds"])
            },
        }
        return summarize(self._read(market.table, range(self.step + 1)), [], metrics)

    def _within(self, market: Market, bounds_key: str) -> Column:
        return TrimBounds(market.price, *self._markets[market.table][bounds_key]).hold()

    def _read(self, name: str, steps: range) -> DataFrame:
        schema = self._kept.read(f"{name}-{steps[0]}").schema
        return self._spark.read.schema(schema).parquet(
            *(self._kept.path(f"{name}-{step}") for step in steps)
        )
