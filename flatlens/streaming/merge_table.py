"""A keyed, merge-on-read Parquet table that applies atomic batch upserts without rewriting unchanged rows."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from flatlens.errors import MissingInputError
from flatlens.frames import sql_string_literal, union_all
from flatlens.operators.joins import Lookup
from flatlens.sources import files
from flatlens.sources.journal import Journal
from flatlens.sources.scratch import checkpoint_table

# Batch ID of the initial load; streaming batch IDs start at 0.
INITIAL_LOAD_BATCH_ID = -1

_BATCH_COLUMN = "_batch"
_PARTS = ("snapshot", "changes")

# Changes are compacted into the snapshot once they reach this fraction of its size, which keeps the amortized
# rewrite cost per changed row constant.
_COMPACTION_RATIO = 0.25

# Superseded files are retained for this many more commits, since readers may still be using them.
_GRACE_COMMITS = 8

# In files sorted by key, Parquet page statistics let a filter skip pages that do not contain its keys. Pages are
# kept small for this, and dictionary encoding is disabled because the dictionary would have to be read in full.
_INDEXED_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": False,
}

# Above this many comparisons, predicate pushdown costs more than it saves.
_MAX_PUSHDOWN_VALUES = 200


class MergeTable:
    """A snapshot plus subsequent change batches. Each changed key resolves to its row with the highest version.

    Rows are versioned by ``version_columns``, or by batch ID if none are given. A batch's files are written before
    they are recorded in the journal, so commits are atomic even if the job is interrupted. Replaying a committed
    batch ID changes nothing. An ``indexed`` table is stored in key order to speed up ``rows_for``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version_columns: Sequence[str] = (),
        max_changes: int = 16,
        indexed: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._max_changes = max_changes
        self._indexed = indexed
        self._keys = list(keys)
        self._version = list(version_columns) or [_BATCH_COLUMN]
        self._journal = Journal(spark, files.join(folder, "journal"))
        self._own_files: set[str] = set()
        self._recent_commits: deque[set[str]] = deque(maxlen=_GRACE_COMMITS)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.has(INITIAL_LOAD_BATCH_ID)

    def has(self, batch: int) -> bool:
        """Return whether the batch has already been committed."""
        manifest = self._journal.latest()
        return manifest is not None and manifest["batch"] >= batch

    def note(self) -> Any:
        """Return the commit metadata stored by the last ``merge``."""
        return (self._journal.latest() or {}).get("note")

    def read(self, pending: DataFrame | None = None) -> DataFrame:
        """Read the table as of its last commit, optionally previewing a merge of ``pending`` rows."""
        return self._rows(lambda df: df, pending)

    def rows_where(self, condition: Column) -> DataFrame:
        """Return the rows whose keys satisfy a condition, which is pushed down to the file scan."""
        return self._rows(lambda df: df.filter(condition))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which must hold leading key columns of non-null strings or integers.

        Small key sets are pushed down as a filter to skip pages. Large ones touch most pages anyway, so use a semi join.
        """
        keys_df, limit = keys_df.distinct(), _MAX_PUSHDOWN_VALUES // len(
            keys_df.columns
        )
        if len(key_rows := keys_df.take(limit + 1)) <= limit:
            predicates = (
                " AND ".join(
                    f"{name} = {_sql_literal(value)}"
                    for name, value in row.asDict().items()
                )
                for row in key_rows
            )
            return self.rows_where(expr(" OR ".join(predicates) or "false"))
        lookup = Lookup(keys_df, keys_df.columns)
        return self._rows(lambda df: lookup.attach(df, "semi"))

    def effects(self, rows: DataFrame) -> DataFrame:
        """Preview the changelog of merging versioned rows: ``weight`` is 1 for applied rows, -1 for replaced rows."""
        incoming_df = checkpoint_table(
            self.latest(rows).selectExpr("*", "1L AS weight")
        )
        version = struct(*self._version)
        if not self.exists():
            return incoming_df
        existing_df = checkpoint_table(
            self.rows_for(incoming_df.select(self._keys)).selectExpr(
                "*", "-1L AS weight"
            )
        )
        candidates_df = incoming_df.join(
            existing_df.groupBy(self._keys).agg(F.max(version).alias("_rival")),
            self._keys,
            "left",
        )
        matched_df = existing_df.join(
            incoming_df.select(*self._keys, version.alias("_rival")), self._keys
        )
        upserts_df = candidates_df.filter(
            col("_rival").isNull() | (version > col("_rival"))
        )
        return checkpoint_table(
            upserts_df.unionByName(matched_df.filter(version < col("_rival"))).select(
                incoming_df.columns
            )
        )

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the table with ``rows``. Duplicate keys are retained until a change to that key is merged."""
        if self._is_new(rows, batch):
            self._commit(
                _empty_manifest(rows, batch)
                | {"snapshot": [self._write(_with_batch_id(rows, batch))]}
            )

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch of rows whose keys are known to be new."""
        if self._is_new(rows, batch):
            manifest = self._journal.latest() or _empty_manifest(rows, batch)
            self._commit(
                manifest
                | {
                    "batch": batch,
                    "snapshot": [
                        *manifest["snapshot"],
                        self._write(_with_batch_id(rows, batch)),
                    ],
                }
            )

    def merge(self, rows: DataFrame, batch: int, note: Any = None) -> None:
        """Upsert a batch of changed rows, storing a small JSON ``note`` as metadata in the same commit."""
        if self._is_new(rows, batch):
            manifest = (self._journal.latest() or _empty_manifest(rows, batch)) | {
                "batch": batch,
                "note": note,
            }
            manifest["changes"].append(self._write(_with_batch_id(rows, batch)))
            self._commit(
                self._compacted(manifest)
                if len(manifest["changes"]) > self._max_changes
                else manifest
            )

    def unused_paths(self) -> list[str]:
        """Return unreferenced data folders. Those written by earlier runs are not deleted automatically."""
        manifest = self._state()
        pieces = files.list_entry_names(self._spark, files.join(self._folder, "data"))
        return self._paths(
            sorted(set(pieces) - {*manifest["snapshot"], *manifest["changes"]})
        )

    def latest(self, rows: DataFrame) -> DataFrame:
        """Return the highest-version row for each key. Each task shuffles only its local top row per key."""
        newest_first = Window.partitionBy(self._keys).orderBy(*map(desc, self._version))
        return (
            rows.withColumn("_place", row_number().over(newest_first))
            .filter("_place = 1")
            .drop("_place")
        )

    def _is_new(self, rows: DataFrame, batch: int) -> bool:
        """Return whether the batch is new. Replays are still evaluated so that stateful queries commit their state."""
        if not self.has(batch):
            return True
        rows.write.format("noop").mode("append").save()
        return False

    def _state(self) -> dict:
        manifest = self._journal.latest()
        if manifest is None:
            raise MissingInputError(
                f"No batch has reached the table at {self._folder} yet."
            )
        return manifest

    def _rows(
        self,
        apply_filter: Callable[[DataFrame], DataFrame],
        pending: DataFrame | None = None,
    ) -> DataFrame:
        manifest = self._state()
        snapshot, changes = (
            (
                [apply_filter(self._read(manifest, manifest[part]))]
                if manifest[part]
                else []
            )
            for part in _PARTS
        )
        if pending is not None:
            changes.append(_with_batch_id(pending, manifest["batch"] + 1))
        if not changes:
            return snapshot[0].drop(_BATCH_COLUMN)
        current_df = (
            self._changed(snapshot[0], union_all(changes))
            if snapshot
            else self.latest(union_all(changes))
        )
        return current_df.drop(_BATCH_COLUMN)

    def _changed(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        version_column = self._version[0]
        changed_keys = Lookup(
            changes.groupBy(self._keys).agg(F.max(version_column).alias("_newest")),
            self._keys,
            match_nulls=True,
        )
        # A snapshot row can only take precedence if it is at least as new as a change. Skip files with no such rows.
        candidates_df = snapshot.filter(
            col(version_column) >= _min_as_literal(changed_keys.table, "_newest")
        )
        resolved_df = self.latest(
            changed_keys.attach(candidates_df, "semi").unionByName(changes)
        )
        return changed_keys.attach(snapshot, "anti").unionByName(resolved_df)

    def _compacted(self, manifest: dict) -> dict:
        def get_sizes(part: str) -> list[int]:
            return [
                files.size_in_bytes(self._spark, path)
                for path in self._paths(manifest[part])
            ]

        sizes = get_sizes("changes")
        if sum(sizes) >= _COMPACTION_RATIO * sum(get_sizes("snapshot")):
            changes_df = self._read(manifest, manifest["changes"])
            snapshot = manifest["snapshot"]
            merged_df = (
                self._changed(self._read(manifest, snapshot), changes_df)
                if snapshot
                else self.latest(changes_df)
            )
            return manifest | {"snapshot": [self._write(merged_df)], "changes": []}
        # Skip leading change batches larger than all later ones combined, keeping write amplification logarithmic.
        start_index = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_piece = self._write(
            self.latest(self._read(manifest, manifest["changes"][start_index:]))
        )
        return manifest | {
            "changes": [*manifest["changes"][:start_index], compacted_piece]
        }

    def _paths(self, pieces: Sequence[str]) -> list[str]:
        return [files.join(self._folder, "data", piece) for piece in pieces]

    def _read(self, manifest: dict, pieces: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *self._paths(pieces)
        )

    def _write(self, rows: DataFrame) -> str:
        piece = uuid4().hex
        (path,) = self._paths([piece])
        if self._indexed:
            rows = rows.repartitionByRange(*self._keys).sortWithinPartitions(self._keys)
        rows.write.options(**_INDEXED_WRITE_OPTIONS if self._indexed else {}).parquet(
            path
        )
        self._own_files.add(path)
        return piece

    def _commit(self, manifest: dict) -> None:
        """Commit a manifest, then delete files written by this instance that no recent commit references."""
        entry_path = self._journal.record(manifest)
        self._own_files.add(entry_path)
        self._recent_commits.append(
            {entry_path, *self._paths(manifest["snapshot"] + manifest["changes"])}
        )
        for path in self._own_files.difference(*self._recent_commits):
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._own_files.remove(path)


class CountTable(MergeTable):
    """An indexed table of ``weight`` totals per key. Merged weights, positive or negative, are added to the totals."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, folder, keys, max_changes=max_changes, indexed=True)

    def latest(self, rows: DataFrame) -> DataFrame:
        """Sum the weights for each key, dropping keys whose total is zero."""
        return (
            rows.groupBy(self._keys)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight <> 0")
        )

    def _changed(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self.latest(snapshot.unionByName(changes))


def _empty_manifest(rows: DataFrame, batch: int) -> dict:
    return {
        "batch": batch,
        "schema": _with_batch_id(rows, batch).schema.jsonValue(),
        "snapshot": [],
        "changes": [],
    }


def _sql_literal(value: str | int) -> str:
    return sql_string_literal(value) if isinstance(value, str) else f"{value:d}L"


def _with_batch_id(rows: DataFrame, batch: int) -> DataFrame:
    return rows.withColumn(_BATCH_COLUMN, lit(batch).cast("long"))


def _min_as_literal(table: DataFrame, column: str) -> Column:
    """Return a column's minimum as a literal. It is collected as a string to avoid Python time zone conversion."""
    min_value = table.agg(F.min(column).cast("string")).first()[0]
    return lit(min_value).cast(table.schema[column].dataType)
