"""Spark jobs that turn supplier invoices into clean line-item tables, sheets and purchase reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
