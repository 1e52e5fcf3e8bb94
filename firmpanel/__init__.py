"""Firm-level panel data on Spark: business-register snapshots, statements and state support."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so executors need only PySpark,
# PyArrow, pandas and NumPy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
