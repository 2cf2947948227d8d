"""Size thresholds for choosing between direct and distributed execution plans. They do not affect results."""

from pyspark.sql import SparkSession

MAX_TASK_VALUES = "spark.flatlens.maxTaskValues"
MAX_BROADCAST_BYTES = "spark.flatlens.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.flatlens.maxBatchBytes"


def max_task_values(spark: SparkSession) -> int:
    """Return the maximum number of values a task may hold for a single key."""
    return int(spark.conf.get(MAX_TASK_VALUES, str(5_000_000)))


def max_window_rows(spark: SparkSession) -> int:
    """Return the maximum rows per window partition. Each row costs a task about as much as ten scalar values."""
    return max_task_values(spark) // 10


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes read per source in a micro-batch. A larger file is processed in its own batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(64 * 1024**3)))
