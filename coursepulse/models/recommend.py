"""Course recommendations from a factorisation of watched shares (explicit-rating ALS).

The rating of a (user, course) pair is the share of the course's chapters the user watched,
times 100. ALS partitions users and items into blocks and exchanges factor blocks between them,
so neither the ratings nor the factors pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.operators.ranking import with_global_position
from coursepulse.plans.engagement import course_progress
from coursepulse.sources.tables import read_table

ALS_ITERATIONS = 10
ALS_REGULARISATION = 0.1
ALS_SEED = 42
TOP_N = 5
DEFAULT_USERS: tuple[int, ...] = (7,)


def watched_ratings(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, rating): share of the course's chapters watched, times 100."""
    return course_progress(views, chapters).select(
        "user_id", "course_id", (F.col("proportion_watched") * 100).alias("rating")
    )


@dataclass
class RatingModel:
    """A fitted factorisation, the numbers that stand for user ids in it, and the ratings it was fitted to."""

    als: ALSModel
    users: DataFrame  # user_id, user_number
    ratings: DataFrame  # user_id, user_number, course_id, rating


def fit_ratings(ratings: DataFrame, seed: int = ALS_SEED, blocks: int | None = None) -> RatingModel:
    """Explicit-rating ALS, 10 iterations, regularisation 0.1; unknown users and items score nothing.

    Users and courses are split into ``blocks`` blocks each (default: the cluster's default
    parallelism), so every iteration runs that many tasks per side instead of ALS's fixed ten.
    ALS takes 32-bit ids only, so users are numbered from 1 in the order of their ids. The numbered
    ratings are kept in the shared checkpoint folder: they are computed once for all later steps.
    """
    users = with_global_position(ratings.select("user_id").distinct(), [F.asc("user_id")], "user_number")
    numbered = ratings.join(users, "user_id").select("user_id", "user_number", "course_id", "rating").checkpoint()
    n = blocks or max(1, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(maxIter=ALS_ITERATIONS, regParam=ALS_REGULARISATION, userCol="user_number", itemCol="course_id",
              ratingCol="rating", coldStartStrategy="drop", seed=seed, implicitPrefs=False,
              numUserBlocks=n, numItemBlocks=n)
    return RatingModel(als.fit(numbered), users, numbered)


def _positions(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Flatten ALS recommendation lists and number them by rating, ties by course id."""
    flat = recs.join(users, "user_number").select("user_id", F.explode("recommendations").alias("r")).select(
        "user_id", F.col("r.course_id").alias("course_id"),
        F.col("r.rating").alias("rating"),
    )
    # each user holds at most TOP_N rows here
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("course_id"))
    return flat.withColumn("position", F.row_number().over(w).cast("int")).select("user_id", "position", "course_id", "rating")


@dataclass
class Recommendations:
    recommendations: DataFrame  # user_id, position, course_id, rating, watched
    history: DataFrame  # user_id, course_id, rating: what the requested users watched


def recommend_for_users(model: RatingModel, users: Sequence[int], n: int = TOP_N) -> Recommendations:
    """Top ``n`` courses for the requested users, flagging courses they already watched."""
    requested = model.users.where(F.col("user_id").isin(*users))
    recs = _positions(model.als.recommendForUserSubset(requested, n), requested)
    history = model.ratings.where(F.col("user_id").isin(*users)).select("user_id", "course_id", "rating")
    flagged = recs.join(history.select("user_id", "course_id", F.lit(True).alias("watched")), ["user_id", "course_id"], "left")
    return Recommendations(
        flagged.select("user_id", "position", "course_id", "rating", F.coalesce("watched", F.lit(False)).alias("watched")),
        history,
    )


def recommend_for_all(model: RatingModel, n: int = TOP_N) -> DataFrame:
    """Top ``n`` courses for every user the model knows."""
    return _positions(model.als.recommendForAllUsers(n), model.users)


def predict_ratings(model: RatingModel) -> DataFrame:
    """The model's score next to each observed rating."""
    return model.als.transform(model.ratings).select(
        "user_id", F.col("course_id").cast("int").alias("course_id"), F.col("rating").alias("proportion_watched"), "prediction"
    )


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return watched_ratings(read_table(spark, root, "chapter_views"), read_table(spark, root, "course_chapters"))


def course_recommendations(spark: SparkSession, root: str, users: Sequence[int] = DEFAULT_USERS) -> DataFrame:
    """Five recommended courses for requested users, flagging courses already watched."""
    return recommend_for_users(fit_ratings(_ratings(spark, root)), users).recommendations


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top five course recommendations for every user."""
    return recommend_for_all(fit_ratings(_ratings(spark, root)))


def course_rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating for each observed user-course pair."""
    return predict_ratings(fit_ratings(_ratings(spark, root)))
