"""Operators that turn raw documents into training data for language models.

Inputs are DataFrames with ``doc_id`` (bigint) and ``text`` columns. A *word* is a run of characters
other than space and U+0009 to U+000D, and null text is treated as an empty string. Operators that
add columns preserve all rows and other columns, and overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
