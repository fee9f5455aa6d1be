"""Suggestions of courses for misspelt names.

Comparing every name with every title would grow with the product of both. Instead each title is cut into
one piece more than the edits allowed. Whatever the edits, one piece stays whole in the misspelt name, moved by
no more places than there are edits. So a name is compared only with the titles that share such a piece with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.plans.records import plain_name, watch_time_by_name
from coursepulse.sources.tables import read_table

MOST_EDITS = 2


def digits(text: Column) -> Column:
    """The digits 0-9 of a text, in order."""
    return F.regexp_replace(text, "[^0-9]", "")


def _piece_start(length: Column, number: Column | int, pieces: int) -> Column:
    return F.floor(length * number / pieces).cast("int")


def similar_names(names: DataFrame, titles: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of different ``name`` and ``title`` with at most ``most_edits`` edits and the same digits, with their ``edits``.

    An edit inserts, deletes or replaces one character. Both columns hold distinct, filled texts.
    """
    pieces = most_edits + 1
    each = lambda *values: F.explode(F.array(*[F.lit(v) for v in values]))
    moves = range(-most_edits, most_edits + 1)

    cut = titles.select("title", digits(F.col("title")).alias("digits"), F.length("title").alias("length"), each(*range(pieces)).alias("number"))
    start, end = (_piece_start(F.col("length"), F.col("number") + step, pieces) for step in (0, 1))
    cut = cut.withColumn("piece", F.substring("title", start + 1, end - start))

    sought = names.select("name", digits(F.col("name")).alias("digits"), each(*moves).alias("longer"))
    sought = sought.withColumn("length", F.length("name") + F.col("longer")).where("length > 0")
    sought = sought.select("name", "digits", "length", each(*range(pieces)).alias("number"))
    sought = sought.select("*", each(*moves).alias("move")).where((start + F.col("move") >= 0) & (end + F.col("move") <= F.length("name")))
    sought = sought.select("name", "digits", "length", "number", F.substring("name", start + F.col("move") + 1, end - start).alias("piece"))

    near = sought.distinct().join(cut, ["digits", "length", "number", "piece"]).select("name", "title").distinct()
    edits = F.levenshtein("name", "title", most_edits)
    return near.withColumn("edits", edits).where("edits > 0")


def suggested_courses(records: DataFrame, titles: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Each name of the view topic that is no title, with the course it most likely means and its watch time.

    That is the one course whose title takes the fewest edits. Course and edits are null if no title is near
    enough, or if several courses are equally near.
    """
    courses = titles.select("course_id", plain_name(F.col("title")).alias("title")).where("title <> ''")
    watched = watch_time_by_name(records).where("name is not null")
    unknown = watched.join(courses, F.col("name") == F.col("title"), "left_anti")
    near = similar_names(unknown.select("name"), courses.select("title").distinct(), most_edits).join(courses, "title")
    by_edits = near.groupBy("name", "edits").agg(F.count(F.lit(1)).alias("courses"), F.min("course_id").alias("course_id"))
    best = by_edits.groupBy("name").agg(F.min_by(F.struct("course_id", "edits", "courses"), "edits").alias("best"))
    one = best.where("best.courses = 1").select("name", "best.course_id", "best.edits")
    return unknown.join(one, "name", "left").select("name", "course_id", "edits", "seconds_watched")


def course_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Which course each misspelt name in the view topic means."""
    return suggested_courses(read_table(spark, root, "view_records"), read_table(spark, root, "course_titles"))


COURSE_NAME_MATCHES_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, record_offset, payload FROM view_records),
t AS (SELECT course_id, lower(trim(title, chr(32) || chr(9))) AS title FROM course_titles),
n AS (
    SELECT lower(trim(try(decode(payload)), chr(32) || chr(9))) AS name, CAST(5 * count(*) AS BIGINT) AS seconds_watched
    FROM r GROUP BY 1
),
u AS (SELECT * FROM n WHERE name <> '' AND name NOT IN (SELECT title FROM t)),
p AS (
    SELECT name, course_id, levenshtein(name, title) AS edits FROM u JOIN t
    ON abs(length(name) - length(title)) <= 2 AND regexp_replace(name, '[^0-9]', '', 'g') = regexp_replace(title, '[^0-9]', '', 'g')
    WHERE title <> ''
),
b AS (SELECT *, min(edits) OVER (PARTITION BY name) AS fewest FROM p WHERE edits <= 2),
one AS (SELECT name, min(course_id) AS course_id, min(edits) AS edits FROM b WHERE edits = fewest GROUP BY name HAVING count(*) = 1)
SELECT u.name, one.course_id, CAST(one.edits AS INTEGER) AS edits, u.seconds_watched FROM u LEFT JOIN one USING (name)
"""
