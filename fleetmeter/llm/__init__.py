"""Operators that turn raw documents, web pages and conversations into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
