"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job exceeds the default codegen cache size of 100 classes, and later steps reuse those classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    name: str = "flatlens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving ``spark-submit`` master, memory, checkpoint directory and SQL settings."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=_STARTUP_CONFIG | (settings or {}))
        .getOrCreate()
    )
    # The JVM does not JIT-compile methods over 8,000 bytes, and scoring with two models at once would generate one.
    defaults = {"spark.sql.codegen.hugeMethodLimit": 8000}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
