"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from flatlens.frames import temp_column_name
from flatlens.llm.arrays import iter_chunk_slices, sizes_to_offsets

BLOCK_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(
        substring(sha2(coalesce(col("text").cast("string"), lit("")), 256), 1, 32)
    )


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and the text digest. It sorts by id, with null ids last."""
    unsigned_id = col("doc_id").cast("long").bitwiseXOR(lit(-(2**63)))
    sort_prefix = coalesce(lpad(F.hex(unsigned_id), 18, "0"), lit("F" * 18))
    # Spark adds no null filter for a non-nullable join key, so inner and outer joins on it can reuse a shuffle.
    return coalesce(concat(unhex(sort_prefix), text_digest()), lit(b""))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield size-bounded slices of whole texts, so a task's working memory scales only with its longest text."""
    return iter_chunk_slices(
        sizes_to_offsets(pc.binary_length(texts).to_numpy()), block_bytes
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    block_bytes=BLOCK_BYTES
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to each block of ``sanitized_text`` in an Arrow UDF."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(batch.field(0), block_bytes):
                yield func(*batch[block].flatten())

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(sanitized_text(), *extra_cols)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
