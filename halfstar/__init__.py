"""Analysis and prediction of star ratings with PySpark.

``sources`` reads and writes data, ``functions`` provides column expressions, ``operators`` and
``models`` work on DataFrames, and ``plans`` and ``streaming`` combine them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy routines used in tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
