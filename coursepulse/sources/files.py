"""Readers for text and delimited files, as the platform's exports arrive.

* ``read_text_lines`` – one row per line of one or more text files.
* ``read_csv_positional`` – headerless CSV typed by position with a declared schema; fields past
  the declared ones are ignored.
* ``read_csv_header`` – CSV with a header line; every column is a string.
* ``read_csv_inferred`` – CSV with a header and inferred types (costs an extra pass; opt in).

Paths may be globs (``views-*.csv``) or folders; all matching files form one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, in a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_positional(spark: SparkSession, path: str | list[str], ddl: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless CSV typed by position; the CSV reader honours quotes, so a quoted comma stays in its field.

    In the default ``PERMISSIVE`` mode fields past the declared ones are dropped, missing fields and
    fields that do not parse as their type are null. ``FAILFAST`` fails the read on any such row,
    extra fields included.
    """
    return spark.read.schema(ddl).option("header", "false").option("mode", mode).csv(path)


def read_csv_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with a header; all columns are strings."""
    return spark.read.option("header", "true").csv(path)


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with a header and types inferred from the data."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
