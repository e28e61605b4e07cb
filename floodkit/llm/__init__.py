"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a function on DataFrames, with its parameters
spelled out, and a thin job ``(spark, root) -> DataFrame`` that applies it to the
corpus tables in the folder ``root``.
"""

import sys

from pyspark import cloudpickle

# Send this package's functions to executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
