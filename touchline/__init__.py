"""touchline: football results analytics on Apache Spark.

Readers for a results feed, curated match tables, running match features,
scaling and correlation, team clustering and home-win classifiers, all as
Spark DataFrame jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas-backed
# steps) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
