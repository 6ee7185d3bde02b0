"""Corpus preprocessing for language model training: filtering, deduplication, privacy, scoring and packing.

A corpus is a DataFrame with `doc_id` (long) and `text` columns. Unless an operator documents otherwise, null text is
treated as empty, other columns are ignored regardless of name, every input row produces its own result (including
duplicates and rows with a null ID), and an empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
