"""Groundswell detects trends in a stream of scored discussion events using PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
