"""Grid tuning on one validation split, over a cached feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame

TUNING_SEED = 42


@dataclass
class Tuned:
    model: Model
    reg_param: float
    elastic_net_param: float
    validation_metrics: list[float]


def tune_regularisation(estimator: Estimator, features: DataFrame, evaluator: Evaluator,
                        reg_params: Sequence[float], elastic_net_params: Sequence[float],
                        train_ratio: float, parallelism: int = 4, seed: int = TUNING_SEED) -> Tuned:
    """Fit every (regParam, elasticNetParam) pair on ``train_ratio`` of ``features``, pick the best
    on the rest by ``evaluator``, and refit it on all of ``features``.

    The feature table is persisted for the duration of the fits (memory, spilling to disk) and
    released afterwards; a lost block is recomputed from its lineage.
    """
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.regParam, list(reg_params))
        .addGrid(estimator.elasticNetParam, list(elastic_net_params))
        .build()
    )
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=train_ratio, parallelism=parallelism, seed=seed)
    features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = tvs.fit(features)
    finally:
        features.unpersist()
    best = fitted.bestModel
    return Tuned(best, best.getRegParam(), best.getElasticNetParam(), list(fitted.validationMetrics))
