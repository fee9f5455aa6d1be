"""Classification workflows: subscriber inactivity and free-trial conversion."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.rules import binary_label, country_group
from coursepulse.models.features import hash_split
from coursepulse.models.metrics import accuracy, confusion_matrix, label_rates
from coursepulse.models.regression import (
    FORECAST_ELASTIC_NET_PARAMS,
    FORECAST_REG_PARAMS,
    HOLDOUT_PERCENT,
    subscriber_pipeline,
    subscriber_rows,
)
from coursepulse.models.tuning import tune_regularisation
from coursepulse.sources.tables import read_table

TREE_DEPTH = 4
FOREST_SIZE = 20
TRIAL_HOLDOUT_PERCENT = 20
MODEL_SEED = 42
TRIAL_NUMBERS = ("rebill_period", "chapter_access_count", "seconds_watched")


@dataclass
class InactivityReport:
    features: PipelineModel
    model: LogisticRegressionModel
    confusion: DataFrame  # label, prediction, cell_count on the holdout
    reg_param: float
    elastic_net_param: float

    def rates(self) -> DataFrame:
        """Holdout accuracy, true-positive rate per label, and precision for label 1."""
        return label_rates(self.confusion)


def fit_inactivity_model(subscribers: DataFrame) -> InactivityReport:
    """Tuned logistic model of which uncancelled subscribers watch nothing next month (label 1)."""
    rows = subscriber_rows(subscribers).withColumn("label", binary_label(F.col("next_month_views") == 0).cast("double"))
    training, holdout = hash_split(rows, HOLDOUT_PERCENT)
    features = subscriber_pipeline().fit(training)
    tuned = tune_regularisation(
        LogisticRegression(featuresCol="features", labelCol="label"), features.transform(training),
        MulticlassClassificationEvaluator(metricName="accuracy"),
        FORECAST_REG_PARAMS, FORECAST_ELASTIC_NET_PARAMS, 0.9,
    )
    scored = tuned.model.transform(features.transform(holdout))
    return InactivityReport(features, tuned.model, confusion_matrix(scored), tuned.reg_param, tuned.elastic_net_param)


def latest_open_months(subscribers: DataFrame) -> DataFrame:
    """One row per customer from their latest month, if any row of that month is uncancelled."""
    rank = F.struct("observation_date", F.coalesce(~F.col("is_cancelled"), F.lit(False)).alias("open"), F.struct("*").alias("row"))
    latest = subscribers.groupBy("customer_id").agg(F.max(rank).alias("latest"))
    return latest.where("latest.open").select("latest.row.*")


def score_inactivity(subscribers: DataFrame, report: InactivityReport) -> DataFrame:
    """The probability that a customer watches nothing next month, for every current subscriber."""
    rows = report.features.transform(subscriber_rows(latest_open_months(subscribers)))
    return report.model.transform(rows).select("customer_id", "observation_date",
                                               vector_to_array("probability")[1].alias("inactivity_probability"))


def subscriber_inactivity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every current subscriber with the probability of watching nothing next month."""
    subscribers = read_table(spark, root, "subscriber_months")
    return score_inactivity(subscribers, fit_inactivity_model(subscribers))


@dataclass
class TrialReport:
    indexer: PipelineModel
    tree: object
    forest: object
    accuracy: DataFrame  # model, holdout_rows, accuracy

    def rules(self) -> list[tuple[str, int, int, str]]:
        """Readable split rules of both models: (model, tree, line, rule) with names, not indexes."""
        labels = self.indexer.stages[0].labels
        names = ["country_group", *TRIAL_NUMBERS]
        out = []
        for model_name, trees in (("tree", [self.tree]), ("forest", self.forest.trees)):
            for t, tree in enumerate(trees):
                for i, line in enumerate(_readable(tree.toDebugString, names, {0: labels}).splitlines()[1:]):
                    out.append((model_name, t, i, line.rstrip()))
        return out


def _readable(debug: str, names: list[str], categories: dict[int, list[str]]) -> str:
    def categorical(m: re.Match) -> str:
        idx = int(m.group(1))
        values = [v.strip() for v in m.group(3).split(",") if v.strip()]
        labels = categories.get(idx)
        shown = [labels[int(float(v))] if labels and int(float(v)) < len(labels) else v for v in values]
        return f"{names[idx]} {m.group(2)} {{{','.join(shown)}}}"

    text = re.sub(r"feature (\d+) (in|not in) \{([^}]*)\}", categorical, debug)
    return re.sub(r"feature (\d+)", lambda m: names[int(m.group(1))], text)


def trial_rows(trials: DataFrame) -> DataFrame:
    """Trials with their country group and a paid label (1 when at least one payment)."""
    return trials.withColumns({
        "country_group": country_group(F.col("country")),
        "label": binary_label(F.col("payments_made") >= 1).cast("double"),
    })


def fit_trial_models(trials: DataFrame) -> TrialReport:
    """Depth-4 tree and a 20-tree forest on a reproducible 80/20 split, with holdout accuracy."""
    rows = trial_rows(trials)
    training, holdout = hash_split(rows, TRIAL_HOLDOUT_PERCENT, trials.columns)
    indexer = Pipeline(stages=[
        StringIndexer(inputCol="country_group", outputCol="country_group_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["country_group_idx", *TRIAL_NUMBERS], outputCol="features"),
    ]).fit(training)
    train_features = indexer.transform(training)
    tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=MODEL_SEED).fit(train_features)
    forest = RandomForestClassifier(numTrees=FOREST_SIZE, maxDepth=TREE_DEPTH, seed=MODEL_SEED).fit(train_features)
    test_features = indexer.transform(holdout)
    parts = [
        accuracy(m.transform(test_features)).select(F.lit(name).alias("model"), F.col("row_count").alias("holdout_rows"), "accuracy")
        for name, m in (("tree", tree), ("forest", forest))
    ]
    return TrialReport(indexer, tree, forest, parts[0].unionByName(parts[1]))


def inactivity_model(spark: SparkSession, root: str) -> DataFrame:
    """Holdout confusion matrix of the tuned inactivity classifier."""
    return fit_inactivity_model(read_table(spark, root, "subscriber_months")).confusion


def trial_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of a depth-4 tree and a 20-tree forest predicting trial conversion."""
    return fit_trial_models(read_table(spark, root, "free_trials")).accuracy


def trial_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """Readable split rules of the trial-conversion tree and forest, with category names."""
    report = fit_trial_models(read_table(spark, root, "free_trials"))
    return spark.createDataFrame(report.rules(), "model string, tree int, line int, rule string")
