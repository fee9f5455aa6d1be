"""K-means segmentation of gym competitors: a sweep over k and a profile of four segments."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.models.features import one_hot_pipeline
from coursepulse.sources.tables import read_table

SWEEP_KS: tuple[int, ...] = tuple(range(2, 9))
PROFILE_K = 4
KMEANS_SEED = 42
KMEANS_MAX_ITER = 100
MEASURES = ("Age", "Height", "Weight", "NoOfReps")


def competitor_features(competitors: DataFrame) -> DataFrame:
    """Competitors with a known gender and their unscaled vector: gender one-hot, then the measures.

    Each distinct gender string is a category; the least frequent one is the dropped slot.
    """
    rows = competitors.where(F.col("Gender").isNotNull())
    pipeline = one_hot_pipeline(["Gender"], numeric_after=list(MEASURES), handle_invalid="error")
    return pipeline.fit(rows).transform(rows).select("CompetitorID", "Gender", *MEASURES, "features")


def fit_kmeans(features: DataFrame, k: int, seed: int = KMEANS_SEED) -> KMeansModel:
    """K-means with k-means|| initialisation, run until centres move less than the tolerance."""
    return KMeans(k=k, seed=seed, maxIter=KMEANS_MAX_ITER, featuresCol="features").fit(features)


def cluster_errors(assigned: DataFrame) -> DataFrame:
    """Per cluster: size and sum of squared distances of its rows to the cluster mean.

    The distances follow from the sum of the vectors and of their squared lengths, in one pass.
    """
    values = vector_to_array("features")
    squares = F.sum(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    sums = assigned.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("size"), vector_to_array(Summarizer.sum(F.col("features"))).alias("total"), squares.alias("squares")
    )
    of_mean = F.aggregate("total", F.lit(0.0), lambda done, x: done + x * x) / F.col("size")
    return sums.select("prediction", "size", F.greatest(F.col("squares") - of_mean, F.lit(0.0)).alias("sse"))


@dataclass
class SweepResult:
    metrics: DataFrame
    models: dict[int, KMeansModel]


def sweep(features: DataFrame, ks: Sequence[int] = SWEEP_KS, parallelism: int = 4) -> SweepResult:
    """For each k: clusters used, smallest and largest size, assignment error and silhouette.

    The feature table is cached while the fits for different k run as concurrent Spark jobs, each
    distributed over the cluster. Only a handful of rows per k comes back.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    evaluator = ClusteringEvaluator(distanceMeasure="squaredEuclidean")

    def fit_and_score(k: int) -> tuple[KMeansModel, tuple]:
        model = fit_kmeans(features, k)
        assigned = model.transform(features)
        clusters = cluster_errors(assigned).collect()
        sizes = [c["size"] for c in clusters]
        return model, (k, len(clusters), min(sizes), max(sizes), sum(c.sse for c in clusters), float(evaluator.evaluate(assigned)))

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(fit_and_score, ks))
    finally:
        features.unpersist()
    metrics = features.sparkSession.createDataFrame(
        [row for _, row in fitted], "k INT, clusters INT, min_size BIGINT, max_size BIGINT, wssse DOUBLE, silhouette DOUBLE"
    )
    return SweepResult(metrics, {row[0]: model for model, row in fitted})


def profile_segments(features: DataFrame, k: int = PROFILE_K) -> DataFrame:
    """Size, mean measures and male share of each k-means segment."""
    assigned = fit_kmeans(features, k).transform(features)
    return assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(c).cast("double").alias(f"mean_{n}") for c, n in zip(MEASURES, ("age", "height", "weight", "reps"))],
        F.avg((F.col("Gender") == F.lit("M")).cast("double")).alias("male_share"),
    )


def segment_sweep(spark: SparkSession, root: str) -> DataFrame:
    """K-means of gym competitors for k from 2 to 8 with sizes, error and silhouette per k."""
    return sweep(competitor_features(read_table(spark, root, "gym_competitors"))).metrics


def competitor_segments(spark: SparkSession, root: str) -> DataFrame:
    """Profile four k-means segments of gym competitors."""
    return profile_segments(competitor_features(read_table(spark, root, "gym_competitors")))
