"""Prepare country-by-year indicator panels and cluster them hierarchically on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
