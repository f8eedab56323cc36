"""Hourly weather data on Spark, from archive responses and message streams to tables, reports and models."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
