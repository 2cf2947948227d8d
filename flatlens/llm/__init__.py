"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
