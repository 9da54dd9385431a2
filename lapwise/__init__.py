"""Lap-timing analytics for motor racing, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy and SQLite helpers used in tasks are serialised with the task.
# Executors then do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
