"""Batch jobs of the platform.

Each job has two layers: a DataFrame-in, DataFrame-out function that holds the logic and composes
with ``DataFrame.transform``, and a ``(spark, root)`` entry point that reads the platform's tables
from the folder ``root`` and runs it. Where a job's result can be stated in SQL, the module keeps
that statement beside the code as a ``*_SQL`` constant; the tests run it on DuckDB and compare.
"""
