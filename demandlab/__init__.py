"""Demand forecasting on Spark: from raw inventory exports to monitored forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with the task.
# Executors need NumPy and PyArrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
