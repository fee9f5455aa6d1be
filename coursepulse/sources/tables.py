"""Declared schemas and readers for the platform's Parquet tables.

Every table is read with its schema declared up front, so no job pays for schema discovery and a
file with drifted types fails at the scan instead of deep inside a job. A table lives at
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "course_titles": "course_id INT, title STRING",
    "course_chapters": "chapter_id INT, course_id INT",
    "chapter_views": "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP",
    "view_ticks": "tick BIGINT, course_key INT",
    "view_records": (
        "topic STRING, kafka_partition INT, record_offset BIGINT, record_ts TIMESTAMP, payload BINARY"
    ),
    "log_feed": "received_at TIMESTAMP, line STRING",
    "subtitle_lines": "source_file STRING, line_no INT, line STRING",
    "exam_results": "student_id BIGINT, subject STRING, year INT, score DOUBLE, grade STRING",
    "grade_bands": "subject STRING, grade STRING, min_score INT",
    "house_sales": (
        "id BIGINT, date STRING, price DOUBLE, bedrooms INT, bathrooms DOUBLE, sqft_living INT, "
        "sqft_lot INT, floors DOUBLE, waterfront INT, view INT, condition INT, grade INT, "
        "sqft_above INT, sqft_basement INT, yr_built INT, yr_renovated INT, zipcode INT, lat DOUBLE, "
        "long DOUBLE, sqft_living15 INT, sqft_lot15 INT"
    ),
    "subscriber_months": (
        "customer_id BIGINT, observation_date DATE, payment_method_type STRING, country STRING, "
        "rebill_period_in_months INT, firstSub INT, age INT, all_time_views INT, "
        "last_month_views INT, next_month_views INT, is_cancelled BOOLEAN"
    ),
    "free_trials": (
        "country STRING, rebill_period INT, payments_made INT, chapter_access_count INT, "
        "seconds_watched INT"
    ),
    "gym_competitors": (
        "CompetitorID BIGINT, Gender STRING, Age INT, Height INT, Weight INT, NoOfReps INT"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one platform table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    Watched are ``<root>/<name>.parquet``, which may be a file or a folder of part files, and files
    or folders named ``<name>-*.parquet``; each trigger takes up to ``files_per_trigger`` new files. A file source remembers the files it
    has read in the query's checkpoint, so a restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
