"""Operators that prepare text corpora for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
