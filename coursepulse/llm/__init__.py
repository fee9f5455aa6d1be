"""Preparation of text for language-model training: deduplication, filters, redaction, sharding and tokens.

Each module holds one operator over DataFrames of documents and the job ``job(spark, root)`` that
applies it to ``<root>/documents.parquet``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so the workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
