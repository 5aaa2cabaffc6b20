"""Standardize multi-agency passenger counts into stop-level transit ridership with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers used in tasks by value, so executors don't need stopflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
