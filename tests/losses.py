"""Simulate executor loss by repeatedly unregistering shuffle output while a query runs."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from tests.comparing import assert_same_rows

# An injected loss may only affect output that is no longer needed, but Spark aborts a stage after four consecutive
# failures. Start with a long interval and shorten it only until a loss triggers recomputation.
_SECONDS_BETWEEN_LOSSES = (1.0, 0.3, 0.1, 0.0)


def assert_recovers_from_shuffle_loss(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    """Assert that losing shuffle output triggers task retries without changing the query result."""
    expected, baseline_task_count = _collect_with_task_count(query, spark, data_dir)
    assert expected
    for interval_seconds in _SECONDS_BETWEEN_LOSSES:
        with _inject_shuffle_loss(spark, interval_seconds):
            result, task_count = _collect_with_task_count(query, spark, data_dir)
        assert_same_rows(result, expected)
        if task_count > baseline_task_count:
            return
    raise AssertionError("No loss made Spark repeat a task, so nothing was shown.")


def _collect_with_task_count(
    query: Callable, spark: SparkSession, data_dir: str
) -> tuple[list[Row], int]:
    scheduler = spark.sparkContext._jsc.sc().taskScheduler()
    start_task_id = scheduler.nextTaskId()
    return query(spark, data_dir).collect(), scheduler.nextTaskId() - start_task_id


@contextmanager
def _inject_shuffle_loss(
    spark: SparkSession, interval_seconds: float
) -> Iterator[None]:
    """Repeatedly unregister all shuffle output from a background thread, at most once per job."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def remove_shuffle_outputs() -> None:
        while not stop_event.wait(0.01):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                affected_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                stop_event.wait(interval_seconds)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
