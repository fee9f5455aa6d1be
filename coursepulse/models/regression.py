"""Regression workflows: house prices, next-month views, and gym repetitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.models.features import hash_split, in_holdout, one_hot_pipeline
from coursepulse.models.metrics import regression_metrics
from coursepulse.models.tuning import tune_regularisation
from coursepulse.session import run_folder
from coursepulse.sources.tables import read_table

PRICE_REG_PARAMS = (0.01, 0.1, 0.5)
PRICE_ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
FORECAST_REG_PARAMS = (0.01, 0.1, 0.3, 0.5, 0.7, 1.0)
FORECAST_ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
HOLDOUT_PERCENT = 10
NULL_CATEGORY = "(none)"

SUBSCRIBER_CATEGORIES = ("payment_method_type", "country", "rebill_period_in_months")
SUBSCRIBER_NUMBERS = ("firstSub", "age", "all_time_views", "last_month_views")


@dataclass
class RegressionReport:
    """A tuned, refitted model with its features and metrics per split."""

    features: PipelineModel
    model: LinearRegressionModel
    metrics: DataFrame  # split, row_count, r2, rmse, reg_param, elastic_net_param

    def coefficients(self) -> list[float]:
        return list(self.model.coefficients.toArray())

    def intercept(self) -> float:
        return float(self.model.intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Append predictions to rows prepared like the training rows."""
        return self.model.transform(self.features.transform(df))

    def save(self, path: str) -> None:
        """Write the model with its category encodings and metrics under ``path``, which must be new."""
        self.features.save(f"{path}/features")
        self.model.save(f"{path}/model")
        self.metrics.write.parquet(f"{path}/metrics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegressionReport:
        """A saved model, ready to score rows in a later job."""
        return cls(PipelineModel.load(f"{path}/features"), LinearRegressionModel.load(f"{path}/model"),
                   spark.read.parquet(f"{path}/metrics"))


def _split_metrics(model, features: PipelineModel, training: DataFrame, holdout: DataFrame,
                   reg: float, enet: float) -> DataFrame:
    rows = []
    for name, part in (("training", training), ("holdout", holdout)):
        scored = model.transform(features.transform(part))
        rows.append(regression_metrics(scored).select(F.lit(name).alias("split"), "*"))
    return rows[0].unionByName(rows[1]).withColumns(
        {"reg_param": F.lit(float(reg)), "elastic_net_param": F.lit(float(enet))}
    )


def tuned_regression(data: DataFrame, pipeline, reg_params, enet_params, train_ratio: float,
                     holdout_percent: int = HOLDOUT_PERCENT, split_columns=None) -> RegressionReport:
    """Hold out a reproducible share, tune on the rest, refit, and report both splits."""
    training, holdout = hash_split(data, holdout_percent, split_columns)
    features = pipeline.fit(training)
    tuned = tune_regularisation(
        LinearRegression(featuresCol="features", labelCol="label"), features.transform(training),
        RegressionEvaluator(metricName="r2"), reg_params, enet_params, train_ratio,
    )
    metrics = _split_metrics(tuned.model, features, training, holdout, tuned.reg_param, tuned.elastic_net_param)
    return RegressionReport(features, tuned.model, metrics)


def house_price_rows(houses: DataFrame) -> DataFrame:
    """Price label and the price model's inputs, with the above-ground share of living area."""
    ratio = F.try_divide(F.col("sqft_above").cast("double"), F.col("sqft_living").cast("double"))
    cols = ["bedrooms", "bathrooms", "sqft_living", "above_ratio", "floors", "condition", "grade", "zipcode", "waterfront"]
    return (
        houses.withColumn("above_ratio", ratio)
        .withColumn("label", F.col("price").cast("double"))
        .select("id", "date", "label", *cols)
        .dropna(subset=cols)
    )


def fit_price_model(houses: DataFrame) -> RegressionReport:
    """Tuned linear model of house price; 10% reproducible holdout, 80/20 tuning split on R2."""
    rows = house_price_rows(houses)
    pipeline = one_hot_pipeline(
        ["condition", "grade", "zipcode"],
        numeric_before=["bedrooms", "bathrooms", "sqft_living", "above_ratio", "floors"],
        numeric_after=["waterfront"],
    )
    return tuned_regression(rows, pipeline, PRICE_REG_PARAMS, PRICE_ELASTIC_NET_PARAMS, 0.8)


def subscriber_rows(subscribers: DataFrame) -> DataFrame:
    """Uncancelled subscriber months with nulls filled: numbers become 0, a null payment type its own category."""
    kept = subscribers.where(F.col("is_cancelled") == F.lit(False))
    numbers = ["rebill_period_in_months", *SUBSCRIBER_NUMBERS, "next_month_views"]
    return kept.na.fill(0, numbers).na.fill(NULL_CATEGORY, ["payment_method_type"])


def subscriber_pipeline():
    return one_hot_pipeline(list(SUBSCRIBER_CATEGORIES), numeric_after=list(SUBSCRIBER_NUMBERS))


def fit_engagement_forecast(subscribers: DataFrame) -> RegressionReport:
    """Tuned linear forecast of next month's views for uncancelled subscribers."""
    rows = subscriber_rows(subscribers).withColumn("label", F.col("next_month_views").cast("double"))
    return tuned_regression(rows, subscriber_pipeline(), FORECAST_REG_PARAMS, FORECAST_ELASTIC_NET_PARAMS, 0.9)


@dataclass
class LeastSquaresReport:
    features: PipelineModel
    model: LinearRegressionModel
    predictions: DataFrame


def fit_repetitions(competitors: DataFrame) -> LeastSquaresReport:
    """Ordinary least squares of repetitions on age, height, weight and one-hot gender."""
    rows = competitors.where(F.col("Gender").isNotNull()).withColumn("label", F.col("NoOfReps").cast("double"))
    features = one_hot_pipeline(["Gender"], numeric_before=["Age", "Height", "Weight"], handle_invalid="error").fit(rows)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal").fit(
        features.transform(rows)
    )
    predictions = model.transform(features.transform(rows)).select("CompetitorID", "NoOfReps", "prediction")
    return LeastSquaresReport(features, model, predictions)


def price_model(spark: SparkSession, root: str) -> DataFrame:
    """Tuned linear model of house price, with training and holdout metrics."""
    return fit_price_model(read_table(spark, root, "house_sales")).metrics


def price_with_saved_model(houses: DataFrame, path: str) -> DataFrame:
    """Price house sales with a saved model. ``holdout`` marks rows that were kept from its training."""
    rows = house_price_rows(houses).withColumn("holdout", in_holdout(HOLDOUT_PERCENT, house_price_rows(houses).columns))
    scored = RegressionReport.load(houses.sparkSession, path).score(rows)
    return scored.select("id", "date", F.col("label").alias("price"), F.col("prediction").alias("predicted_price"), "holdout")


def house_price_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the house-price model, then price all sales with the saved copy."""
    houses, path = read_table(spark, root, "house_sales"), run_folder(spark, "house_price_model")
    fit_price_model(houses).save(path)
    return price_with_saved_model(houses, path)


def engagement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tuned linear forecast of a subscriber's next-month views, with training and holdout metrics."""
    return fit_engagement_forecast(read_table(spark, root, "subscriber_months")).metrics


def performance_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of repetitions, scored on the same competitors."""
    return fit_repetitions(read_table(spark, root, "gym_competitors")).predictions
