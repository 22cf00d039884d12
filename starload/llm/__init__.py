"""Operators for preparing language-model training text: filtering, deduplication, tokenizing and packing."""

import sys

from pyspark import cloudpickle

# Jobs carry this package's functions to the executors, which need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
