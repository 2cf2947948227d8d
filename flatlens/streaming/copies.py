"""Streaming deduplication with no limit on the number of duplicates or how late they arrive."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from flatlens.frames import union_with_source
from flatlens.operators.repeats import FINGERPRINT_COLUMN, with_fingerprint


def deduplicate_streams(
    streams: Mapping[str, DataFrame], keep: Sequence[str] | None = None
) -> DataFrame:
    """Union streams, tagged by ``dataset``, and drop exact duplicates within each stream.

    The state store holds fingerprints instead of full rows. ``keep`` limits the columns shuffled and returned.
    """
    union_df = union_with_source(
        "dataset", {name: with_fingerprint(stream) for name, stream in streams.items()}
    )
    keys = ["dataset", FINGERPRINT_COLUMN]
    return deduplicate_by_key(
        union_df if keep is None else union_df.select(*keys, *keep), keys
    ).drop(FINGERPRINT_COLUMN)


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are duplicates.

    Spark's streaming deduplication has no map-side step, so a producer that keeps resending one row would overload a
    single task. To avoid this skew, each task first deduplicates within every Arrow batch (10,000 rows by default).
    Only the key columns are sent to Python, and one boolean per row is returned.
    """
    keys = list(keys)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def is_first_occurrence(batch: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(batch).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(
            np.bincount(first_rows["_row_min"].to_numpy(), minlength=len(batch)) > 0
        )

    return stream.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(struct(*keys))
    ).dropDuplicates(keys)
