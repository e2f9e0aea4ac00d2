"""spendguard: budget and expense analytics on Spark.

Budgets are spending limits per user, category and period; expenses are what users spent.
The library imports and validates budgets, applies change requests in bulk, filters and
summarises budgets, converts currencies, and compares every budget with actual spending to
report whether it is under control, approaching its limit or exceeded, in batch or as a stream.
Every operator is a function from DataFrames to DataFrames built from Spark's own expressions.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

__version__ = "0.1.0"

# Functions that run inside Spark tasks travel with their code, so workers need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
