"""Moments, tag rankings, TF-IDF, linear regression and hyperplane LSH search on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy routines that run inside tasks are serialized with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
