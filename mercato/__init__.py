"""mercato: Spark jobs for a multi-tenant shop.

Sales, customer, product and stock reports; bulk order processing (stock
reservation, idempotent retries, payments, cancellations, outbox events);
tenant scoping, audit and price history; data-quality checks; and
Structured Streaming jobs that keep snapshots and stock totals current.

Every operator is a function from DataFrames to DataFrames.  Jobs that take
``(spark, root)`` read the raw tables under ``root`` and return a DataFrame.
"""

__all__ = ["session"]

import sys

from pyspark import cloudpickle

# The few steps that run in Python workers (ordered folds) are shipped with
# each task, so executors need no separate install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
