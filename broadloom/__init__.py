"""Spark jobs for reshaping, dimensionality reduction and prediction on very wide sparse matrices."""

import sys

from pyspark import cloudpickle

from broadloom.matrix import Blocking, Features, Matrix, RawMatrix

__all__ = ["Blocking", "Features", "Matrix", "RawMatrix"]

# Pickle task functions by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
