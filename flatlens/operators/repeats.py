"""Deduplicate rows that are equal in every column. Nulls compare equal, and strings are compared exactly.

Each task aggregates its own duplicates before the shuffle, so a heavily duplicated row does not cause skew. Callers
that need only some columns list them in ``keep``. The remaining columns are still part of the deduplication key, but
are shuffled as a 16-byte fingerprint regardless of their size.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from flatlens.frames import quote_identifier

# Holds the first 128 bits of a SHA-256 hash, chosen to resist collisions even on adversarial input.
FINGERPRINT_COLUMN = "_fingerprint"


def count_row_occurrences(
    df: DataFrame, keep: Collection[str] | None = None
) -> DataFrame:
    """Return each distinct row, or its ``keep`` columns, with its occurrence count in ``copies``."""
    counts_df = _pack_dedup_key(df, keep).groupBy("row").agg(count("*").alias("copies"))
    return counts_df.select("row.*", "copies").drop(FINGERPRINT_COLUMN)


def deduplicate_rows(df: DataFrame, keep: Collection[str] | None = None) -> DataFrame:
    """Return each distinct row, or its ``keep`` columns, once. Rows that share only an id are not duplicates."""
    return _pack_dedup_key(df, keep).distinct().select("row.*").drop(FINGERPRINT_COLUMN)


def with_fingerprint(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Add ``FINGERPRINT_COLUMN``, a hash of the given columns (all columns by default)."""
    return df.selectExpr(
        "*",
        _fingerprint_expr(
            [field for field in df.dtypes if columns is None or field[0] in columns]
        ),
    )


def _pack_dedup_key(df: DataFrame, keep: Collection[str] | None) -> DataFrame:
    """Pack each row into one struct, which Spark hashes and compares faster than many separate keys."""
    fields = [
        quote_identifier(name) for name in df.columns if keep is None or name in keep
    ]
    if columns_to_hash := [
        (name, data_type)
        for name, data_type in df.dtypes
        if quote_identifier(name) not in fields
    ]:
        fields.append(_fingerprint_expr(columns_to_hash))
    return df.selectExpr(f"struct({', '.join(fields)}) AS row")


def _fingerprint_expr(columns: list[tuple[str, str]]) -> str:
    serialized_values = ", ".join(
        f"coalesce({_serialize_value_expr(quote_identifier(name), data_type)}, '')"
        for name, data_type in columns
    )
    return f"unhex(substr(sha2(concat_ws(',', {serialized_values}), 256), 1, 32)) AS {FINGERPRINT_COLUMN}"


def _serialize_value_expr(column: str, data_type: str) -> str:
    """Build a SQL expression that serializes a value as a non-empty, self-delimiting string."""
    if data_type in ("float", "double"):
        # XXH64 is injective on a single 64-bit value (except that -0.0 hashes as 0.0) and much faster than decimal formatting.
        return f"nvl2({column}, hex(xxhash64(double({column}))), null)"
    if data_type.startswith(("array", "struct", "map")):
        return f"to_json({column})"
    if data_type.startswith(("string", "binary")):
        return f"octet_length({column}) || ':' || string({column})"
    return f"string({column})"
