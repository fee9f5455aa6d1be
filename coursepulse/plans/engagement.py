"""Engagement jobs over chapter views: course popularity, watched shares, viewer counts.

The views table is the platform's largest and is skewed: one chapter can hold a tenth of all views
and a crawler account a few percent. Every job here reduces views before it shuffles them:
duplicate (user, chapter) pairs are removed with a map-side partial aggregate, the chapter
catalog is joined by broadcast when its size is proven small, and counts are summed partially
before the shuffle by course, so a hot chapter or course never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.rules import score_points
from coursepulse.functions.time import utc_date, utc_month_start
from coursepulse.operators.joins import join_lookup
from coursepulse.operators.ranking import with_global_position
from coursepulse.sources.tables import read_table

DEFAULT_MATRIX_COURSES: tuple[int, ...] = (1, 2, 3, 4, 5)
# Shares of a course's chapters reported by the cohort drop-off: a quarter, half, three quarters, all.
COHORT_MILESTONES: tuple[tuple[str, float], ...] = (("quarter", 0.25), ("half", 0.5), ("three_quarters", 0.75), ("all", 1.0))
# Relative standard deviation asked of the distinct-viewer sketch (HyperLogLog++).
VIEWER_SKETCH_RSD = 0.01
# Views whose distinct days are found in one task.
VIEWS_PER_TASK = 1_000_000


def course_sizes(chapters: DataFrame) -> DataFrame:
    """Chapters per course: (course_id, chapters_total)."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters_total"))


def course_progress(views: DataFrame, chapters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per user, optional extra keys and course: distinct chapters viewed, chapters in the course, share.

    Repeated (user, chapter) pairs count once; views of chapters missing from the catalog drop out.
    Columns: user_id, *by, course_id, chapters_viewed, chapters_total, proportion_watched.
    """
    pairs = views.select("user_id", "chapter_id", *by).distinct()
    located = join_lookup(pairs, chapters.select("chapter_id", "course_id"), "chapter_id")
    counts = located.groupBy("user_id", *by, "course_id").agg(F.count(F.lit(1)).alias("chapters_viewed"))
    return join_lookup(counts, course_sizes(chapters), "course_id").withColumn(
        "proportion_watched", F.col("chapters_viewed") / F.col("chapters_total")
    )


def score_courses(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Course popularity: each viewer gives points for the share watched; sum per titled course, ranked."""
    progress = course_progress(views, chapters)
    scores = progress.groupBy("course_id").agg(F.sum(score_points(F.col("proportion_watched"))).alias("score"))
    titled = join_lookup(scores, titles.select("course_id", "title"), "course_id")
    ranked = with_global_position(titled, [F.desc("score"), F.asc("course_id")], "rank")
    return ranked.select("course_id", "title", "score", "rank")


def score_courses_monthly(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Course popularity per UTC calendar month of viewing; views without a time are left out."""
    dated = views.where(F.col("viewed_at").isNotNull()).withColumn("month", utc_month_start(F.col("viewed_at")))
    progress = course_progress(dated, chapters, by=("month",))
    scores = progress.groupBy("month", "course_id").agg(
        F.sum(score_points(F.col("proportion_watched"))).alias("score")
    )
    titled = join_lookup(scores, titles.select("course_id", "title"), "course_id")
    return titled.select("month", "course_id", "title", "score")


def watched_share_matrix(views: DataFrame, chapters: DataFrame,
                         courses: Sequence[int] = DEFAULT_MATRIX_COURSES) -> DataFrame:
    """User-by-course matrix of watched share x 100 for the listed courses; column ``course_<id>``."""
    listed = chapters.where(F.col("course_id").isin(*courses))
    wanted = join_lookup(views, listed.select("chapter_id"), "chapter_id", "left_semi")
    progress = course_progress(wanted, listed)
    matrix = (
        progress.groupBy("user_id")
        .pivot("course_id", list(courses))
        .agg(F.max(F.col("proportion_watched") * 100))
    )
    return matrix.select("user_id", *[F.col(str(c)).alias(f"course_{c}") for c in courses])


def chapter_counts(chapters: DataFrame) -> DataFrame:
    """Number of chapters in each course of the catalog."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapter_count"))


def estimate_course_viewers(views: DataFrame, chapters: DataFrame, rsd: float = VIEWER_SKETCH_RSD) -> DataFrame:
    """Approximate distinct viewers per course, from mergeable HyperLogLog++ sketches.

    Each task sketches its own views per course and only sketches cross the shuffle, so the cost
    per course is fixed however many views a hot course has.
    """
    located = join_lookup(views.select("user_id", "chapter_id"), chapters.select("chapter_id", "course_id"), "chapter_id")
    return located.groupBy("course_id").agg(F.approx_count_distinct("user_id", rsd).alias("viewers"))


def chapter_positions(chapters: DataFrame) -> DataFrame:
    """Catalog chapters numbered 1.. within their course in chapter-id order: (chapter_id, course_id, position).

    The window partitions the catalog by course, so each task numbers at most a few dozen rows
    per course; the catalog grows with the number of courses, not with the views.
    """
    w = Window.partitionBy("course_id").orderBy("chapter_id")
    return chapters.select("chapter_id", "course_id", F.row_number().over(w).cast("int").alias("position"))


def completion_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per catalog chapter: how many users viewed it and how many reached it.

    A user reaches the chapter at position p of a course when the furthest chapter they viewed in
    that course sits at p or later; viewers watch in order and stop early, so the drop of
    ``users_reached`` from one position to the next shows where a course loses its audience.
    Every catalog chapter gets a row (zeros when nobody got there); views of unknown chapters and
    repeated views count once or not at all.

    Repeated (user, chapter) pairs are removed map-side, and both counts are partial aggregates,
    so a hot chapter or a crawler account never reaches one task whole. The running total per
    course runs over the catalog's few dozen positions, not over users.
    """
    positions = chapter_positions(chapters)
    pairs = views.select("user_id", "chapter_id").distinct()
    located = join_lookup(pairs, positions, "chapter_id")
    viewed = located.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("users_viewed"))
    furthest = located.groupBy("user_id", "course_id").agg(F.max("position").alias("position"))
    stopped = furthest.groupBy("course_id", "position").agg(F.count(F.lit(1)).alias("stopped"))
    grid = (
        positions.join(viewed, "chapter_id", "left")
        .join(stopped, ["course_id", "position"], "left")
        .fillna(0, ["users_viewed", "stopped"])
    )
    from_here_on = Window.partitionBy("course_id").orderBy(F.desc("position")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return grid.select(
        "course_id", "position", "chapter_id", "users_viewed",
        F.sum("stopped").over(from_here_on).alias("users_reached"),
    )


def weekly_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and UTC week (starting Monday): views and exact distinct viewers.

    Exact repeats of a view count once and views without a time or of unknown chapters drop out.
    Counts are partial at every step: repeats are removed map-side, each (course, week, user)
    collapses to one row per task before the shuffle, and so does each (course, week) after it, so
    a hot course or a crawler account never reaches one task whole.
    """
    dated = views.where(F.col("viewed_at").isNotNull()).dropDuplicates(["user_id", "chapter_id", "viewed_at"])
    located = join_lookup(dated.select("user_id", "chapter_id", "viewed_at"), chapters.select("chapter_id", "course_id"),
                          "chapter_id")
    week = F.trunc(utc_date(F.col("viewed_at")), "week")
    per_user = located.groupBy("course_id", week.alias("week"), "user_id").agg(F.count(F.lit(1)).alias("views"))
    return per_user.groupBy("course_id", "week").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers")
    )


def cohort_drop_off(views: DataFrame, chapters: DataFrame,
                    milestones: tuple[tuple[str, float], ...] = COHORT_MILESTONES) -> DataFrame:
    """Per course and cohort month (UTC month of a user's first dated view of the course): users,
    and users whose distinct chapters viewed reach each milestone share of the course.

    Only dated views count. Each (user, chapter) keeps its first view time in a partial aggregate
    before the shuffle; the catalog is a size-checked broadcast; every later step is a partial
    aggregate keyed by (user, course) and then by (course, cohort).
    """
    firsts = (
        views.where(F.col("viewed_at").isNotNull())
        .groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("first_view"))
    )
    located = join_lookup(firsts, chapters.select("chapter_id", "course_id"), "chapter_id")
    per_user = located.groupBy("user_id", "course_id").agg(
        F.count(F.lit(1)).alias("chapters_viewed"), F.min("first_view").alias("first_view")
    )
    shares = join_lookup(per_user, course_sizes(chapters), "course_id").select(
        "course_id", utc_month_start(F.col("first_view")).alias("cohort"),
        (F.col("chapters_viewed") / F.col("chapters_total")).alias("share"),
    )
    return shares.groupBy("course_id", "cohort").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(F.col("share") >= F.lit(bound)).alias(f"reached_{name}") for name, bound in milestones],
    )


def rewatch_rates(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course: viewers (dated views), viewers who came back to a chapter on a later UTC day,
    their share, and the number of such return days.

    A return day is a UTC day on which a user viewed a chapter they had viewed on an earlier day;
    several views of a chapter on one day count once. Views are dealt by user and chapter, so a hot
    chapter or account never reaches one task whole, into as many tasks as their number asks for:
    the distinct days of a task are held in memory.
    """
    n_tasks = math.ceil(views.count() / VIEWS_PER_TASK) or 1
    days = (
        views.where(F.col("viewed_at").isNotNull())
        .select("user_id", "chapter_id", utc_date(F.col("viewed_at")).alias("day"))
        .repartition(n_tasks, "user_id", "chapter_id")
        .distinct()
    )
    per_chapter = days.groupBy("user_id", "chapter_id").agg((F.count(F.lit(1)) - 1).alias("return_days"))
    located = join_lookup(per_chapter, chapters.select("chapter_id", "course_id"), "chapter_id")
    per_user = located.groupBy("user_id", "course_id").agg(F.sum("return_days").alias("return_days"))
    return per_user.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("return_days") > 0).alias("rewatchers"),
        F.sum("return_days").alias("return_days"),
    ).withColumn("rewatch_share", F.col("rewatchers") / F.col("viewers"))


def daily_activity(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per UTC day: distinct viewers, views (exact repeats once) and distinct courses viewed.

    Views of unknown chapters and views without a time drop out. Each distinct count is a
    two-stage aggregate: rows collapse to (day, user) and (day, course) per task before their
    shuffles, so a crawler account or a hot course adds one row per task and day.
    """
    dated = views.where(F.col("viewed_at").isNotNull()).dropDuplicates(["user_id", "chapter_id", "viewed_at"])
    located = join_lookup(dated.select("user_id", "chapter_id", "viewed_at"), chapters.select("chapter_id", "course_id"),
                          "chapter_id").withColumn("day", utc_date(F.col("viewed_at")))
    per_user = located.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("views"))
    users = per_user.groupBy("day").agg(F.count(F.lit(1)).alias("viewers"), F.sum("views").alias("views"))
    courses = located.select("day", "course_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("courses"))
    return users.join(courses, "day").select("day", "viewers", "views", "courses")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def course_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Rank titled courses by the points their viewers give for the share of chapters watched."""
    return score_courses(*_tables(spark, root, "chapter_views", "course_chapters", "course_titles"))


def course_popularity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Course popularity computed separately for each calendar month of viewing."""
    return score_courses_monthly(*_tables(spark, root, "chapter_views", "course_chapters", "course_titles"))


def user_course_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each course's chapters each user has viewed, the rating behind recommendations."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return course_progress(views, chapters).select(
        "user_id", "course_id", "chapters_viewed", "chapters_total", "proportion_watched"
    )


def user_course_matrix(spark: SparkSession, root: str, courses: Sequence[int] = DEFAULT_MATRIX_COURSES) -> DataFrame:
    """User-by-course matrix of watched share (0-100) for a list of courses."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return watched_share_matrix(views, chapters, courses)


def course_chapter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of chapters in each course of the catalog."""
    return chapter_counts(read_table(spark, root, "course_chapters"))


def approx_course_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewers per course, for dashboards over very large view logs."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return estimate_course_viewers(views, chapters)


def course_completion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per course and chapter position: users who viewed that chapter and users who got that far."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return completion_funnel(views, chapters)


def weekly_course_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Views and exact distinct viewers per course and UTC week."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return weekly_viewers(views, chapters)


def course_drop_off_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Per course and month of first view: users, and users reaching a quarter, half, three
    quarters and all of the course."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return cohort_drop_off(views, chapters)


def course_rewatch_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per course: viewers, viewers returning to a chapter on a later day, their share and return days."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return rewatch_rates(views, chapters)


def daily_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct viewers, views and distinct courses viewed."""
    views, chapters = _tables(spark, root, "chapter_views", "course_chapters")
    return daily_activity(views, chapters)


_SHARE_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views),
sizes AS (SELECT course_id, count(*) AS chapters_total FROM course_chapters GROUP BY course_id),
progress AS (
    SELECT p.user_id, c.course_id, count(*) AS chapters_viewed
    FROM pairs p JOIN course_chapters c ON p.chapter_id = c.chapter_id
    GROUP BY p.user_id, c.course_id
)
SELECT g.user_id, g.course_id, CAST(g.chapters_viewed AS BIGINT) AS chapters_viewed,
       CAST(s.chapters_total AS BIGINT) AS chapters_total,
       g.chapters_viewed / s.chapters_total AS proportion_watched
FROM progress g JOIN sizes s ON g.course_id = s.course_id
"""

USER_COURSE_SHARE_SQL = _SHARE_SQL.strip()

_POINTS = """CASE WHEN proportion_watched > 0.9 THEN 10 WHEN proportion_watched > 0.5 THEN 4
                  WHEN proportion_watched > 0.25 THEN 2 ELSE 0 END"""

COURSE_POPULARITY_SQL = f"""
WITH share AS ({_SHARE_SQL}),
scores AS (SELECT course_id, sum({_POINTS}) AS score FROM share GROUP BY course_id)
SELECT s.course_id, t.title, CAST(s.score AS BIGINT) AS score,
       CAST(row_number() OVER (ORDER BY s.score DESC, s.course_id) AS INTEGER) AS rank
FROM scores s JOIN course_titles t ON s.course_id = t.course_id
"""

COURSE_POPULARITY_MONTHLY_SQL = f"""
WITH dated AS (
    SELECT DISTINCT user_id, chapter_id,
           CAST(date_trunc('month', viewed_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM chapter_views WHERE viewed_at IS NOT NULL
),
sizes AS (SELECT course_id, count(*) AS chapters_total FROM course_chapters GROUP BY course_id),
progress AS (
    SELECT d.month, d.user_id, c.course_id, count(*) AS chapters_viewed
    FROM dated d JOIN course_chapters c ON d.chapter_id = c.chapter_id
    GROUP BY d.month, d.user_id, c.course_id
),
share AS (
    SELECT g.month, g.course_id, g.chapters_viewed / s.chapters_total AS proportion_watched
    FROM progress g JOIN sizes s ON g.course_id = s.course_id
),
scores AS (SELECT month, course_id, sum({_POINTS}) AS score FROM share GROUP BY month, course_id)
SELECT s.month, s.course_id, t.title, CAST(s.score AS BIGINT) AS score
FROM scores s JOIN course_titles t ON s.course_id = t.course_id
"""

USER_COURSE_MATRIX_SQL = f"""
WITH share AS ({_SHARE_SQL})
SELECT user_id,
       max(CASE WHEN course_id = 1 THEN proportion_watched * 100 END) AS course_1,
       max(CASE WHEN course_id = 2 THEN proportion_watched * 100 END) AS course_2,
       max(CASE WHEN course_id = 3 THEN proportion_watched * 100 END) AS course_3,
       max(CASE WHEN course_id = 4 THEN proportion_watched * 100 END) AS course_4,
       max(CASE WHEN course_id = 5 THEN proportion_watched * 100 END) AS course_5
FROM share WHERE course_id IN (1, 2, 3, 4, 5)
GROUP BY user_id
"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, CAST(count(*) AS BIGINT) AS chapter_count FROM course_chapters GROUP BY course_id
"""

COURSE_COMPLETION_FUNNEL_SQL = """
WITH positions AS (
    SELECT chapter_id, course_id,
           CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
    FROM course_chapters
),
located AS (
    SELECT DISTINCT v.user_id, p.chapter_id, p.course_id, p.position
    FROM chapter_views v JOIN positions p ON v.chapter_id = p.chapter_id
),
viewed AS (SELECT chapter_id, count(*) AS users_viewed FROM located GROUP BY chapter_id),
furthest AS (SELECT user_id, course_id, max(position) AS position FROM located GROUP BY user_id, course_id)
SELECT p.course_id, p.position, p.chapter_id, CAST(coalesce(v.users_viewed, 0) AS BIGINT) AS users_viewed,
       CAST((SELECT count(*) FROM furthest f WHERE f.course_id = p.course_id AND f.position >= p.position)
            AS BIGINT) AS users_reached
FROM positions p LEFT JOIN viewed v ON p.chapter_id = v.chapter_id
"""

WEEKLY_COURSE_VIEWERS_SQL = """
WITH v AS (
    SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE viewed_at IS NOT NULL
)
SELECT c.course_id, CAST(date_trunc('week', CAST(v.viewed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT v.user_id) AS BIGINT) AS viewers
FROM v JOIN course_chapters c ON v.chapter_id = c.chapter_id
GROUP BY 1, 2
"""

COURSE_DROP_OFF_BY_COHORT_SQL = """
WITH firsts AS (
    SELECT user_id, chapter_id, min(viewed_at) AS first_view
    FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1, 2
),
sizes AS (SELECT course_id, count(*) AS chapters_total FROM course_chapters GROUP BY course_id),
per_user AS (
    SELECT f.user_id, c.course_id, count(*) AS chapters_viewed, min(f.first_view) AS first_view
    FROM firsts f JOIN course_chapters c ON f.chapter_id = c.chapter_id
    GROUP BY 1, 2
),
shares AS (
    SELECT p.course_id, CAST(date_trunc('month', p.first_view AT TIME ZONE 'UTC') AS DATE) AS cohort,
           p.chapters_viewed / s.chapters_total AS share
    FROM per_user p JOIN sizes s ON p.course_id = s.course_id
)
SELECT course_id, cohort, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE share >= 0.25) AS BIGINT) AS reached_quarter,
       CAST(count(*) FILTER (WHERE share >= 0.5) AS BIGINT) AS reached_half,
       CAST(count(*) FILTER (WHERE share >= 0.75) AS BIGINT) AS reached_three_quarters,
       CAST(count(*) FILTER (WHERE share >= 1.0) AS BIGINT) AS reached_all
FROM shares GROUP BY 1, 2
"""

COURSE_REWATCH_RATES_SQL = """
WITH d AS (
    SELECT DISTINCT user_id, chapter_id, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM chapter_views WHERE viewed_at IS NOT NULL
),
pc AS (SELECT user_id, chapter_id, count(*) - 1 AS return_days FROM d GROUP BY 1, 2),
pu AS (
    SELECT p.user_id, c.course_id, sum(p.return_days) AS return_days
    FROM pc p JOIN course_chapters c ON p.chapter_id = c.chapter_id GROUP BY 1, 2
)
SELECT course_id, CAST(count(*) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE return_days > 0) AS BIGINT) AS rewatchers,
       CAST(sum(return_days) AS BIGINT) AS return_days,
       count(*) FILTER (WHERE return_days > 0) / count(*) AS rewatch_share
FROM pu GROUP BY course_id
"""

DAILY_ACTIVE_VIEWERS_SQL = """
WITH v AS (
    SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE viewed_at IS NOT NULL
)
SELECT CAST(v.viewed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT v.user_id) AS BIGINT) AS viewers,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT c.course_id) AS BIGINT) AS courses
FROM v JOIN course_chapters c ON v.chapter_id = c.chapter_id
GROUP BY 1
"""
