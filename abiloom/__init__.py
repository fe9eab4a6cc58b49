"""Turn raw smart-contract event logs into typed, analysis-ready tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
