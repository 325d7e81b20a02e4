"""Operators that turn raw text into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
