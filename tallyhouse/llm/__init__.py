"""Operators that prepare a corpus for training language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
