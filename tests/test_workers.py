"""Test that garbage collection skips imported libraries but still collects objects that tasks create later."""

import gc
import weakref

from flatlens.models.workers import freeze_gc_after_imports


def test_objects_created_after_first_freeze_are_still_collected():
    class ReferenceCycle:
        def __init__(self):
            self.itself = self

    tracked_count = len(gc.get_objects())
    try:
        freeze_gc_after_imports()
        assert len(gc.get_objects()) < tracked_count / 10
        cycle = ReferenceCycle()
        cycle_ref = weakref.ref(cycle)
        freeze_gc_after_imports()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
