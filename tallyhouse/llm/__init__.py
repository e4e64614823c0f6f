"""Operators that prepare a text corpus for training a language model.

Spark handles partitioning and shuffling. Within each task, NumPy processes rows in bounded-size
slices. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle by value to ship the code with each task, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(tallyhouse)
