"""Build validated tables and reports from landed files, and training data from raw text, on stock Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
