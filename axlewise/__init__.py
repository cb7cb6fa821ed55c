"""Batch and streaming analytics for vehicle telemetry on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
