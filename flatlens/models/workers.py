"""Reduce per-task Python worker overhead for training jobs that run thousands of short tasks."""

import gc
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def freeze_gc_after_imports() -> None:
    """Exclude imported libraries from post-task garbage collection, which can take longer than the task itself.

    Call this before reading any rows. Later calls are no-ops unless substantially more has been imported.
    """
    if len(gc.get_objects()) > gc.get_freeze_count() // 4:
        gc.collect()
        gc.freeze()
