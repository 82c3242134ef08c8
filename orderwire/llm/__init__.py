"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in an input directory.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
