"""MLlib estimators with the project's default settings, and tuning helpers.

Defaults follow the published configurations (seed 42 wherever accepted).
Every estimator reads ``features`` and ``label`` columns and trains
distributed; tuning runs settings in parallel with ``parallelism``.
Classifiers also read how many rows each one stands for (see ``condense``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from multiprocessing.pool import ThreadPool
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
SEED = 42
#: How forests are grown, which changes no tree: rows remember the node that they reached instead of
#: passing every tree again for each level, and more nodes are split per pass over the data.
FOREST_GROWTH = {"cacheNodeIds": True, "maxMemoryInMB": 512}
#: Number of rows that a row of condensed training data stands for.
WEIGHT = "weight"


def condense(rows: DataFrame, pieces: int = 100_000) -> DataFrame:
    """``features`` and ``label`` of all rows, equal ones together in few rows with a ``weight``.

    Review-risk features are small counts, a flag and a state, so large orders
    tables hold few different ones, and training on weights fits the same model
    in less time.  No row stands for more than one in ``pieces`` rows (rounded
    up): folds and the bags of a forest are drawn from these.
    """
    size = -(-rows.count() // pieces)
    if size <= 1:
        return rows.withColumn(WEIGHT, F.lit(1.0))
    parts = F.ceil(F.col("n") / size)
    equal = rows.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))
    return equal.select("features", "label", (F.col("n") / parts).alias(WEIGHT), F.explode(F.sequence(F.lit(1), parts))).drop("col")


def logistic_regression(**kw) -> LogisticRegression:
    return LogisticRegression(regParam=0.05, elasticNetParam=0.0, maxIter=100, weightCol=WEIGHT, **kw)


def random_forest_classifier(**kw) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=120, maxDepth=12, seed=SEED, weightCol=WEIGHT, **(FOREST_GROWTH | kw))


def naive_bayes(**kw) -> NaiveBayes:
    """Multinomial; needs non-negative features (the unscaled-centre scaler keeps them so)."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0, weightCol=WEIGHT, **kw)


def linear_svc(**kw) -> LinearSVC:
    return LinearSVC(regParam=0.05, maxIter=100, weightCol=WEIGHT, **kw)


def gbt_classifier(**kw) -> GBTClassifier:
    return GBTClassifier(maxDepth=8, maxIter=60, stepSize=0.1, seed=SEED, weightCol=WEIGHT, **kw)


def decision_tree_classifier(**kw) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=12, maxBins=32, seed=SEED, weightCol=WEIGHT, **kw)


def linear_regression(**kw) -> LinearRegression:
    return LinearRegression(regParam=0.05, elasticNetParam=0.0, maxIter=100, **kw)


def decision_tree_regressor(**kw) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=14, seed=SEED, **kw)


def random_forest_regressor(**kw) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=160, maxDepth=14, seed=SEED, **(FOREST_GROWTH | kw))


def kmeans(k: int = 6, **kw) -> KMeans:
    return KMeans(k=k, maxIter=50, seed=SEED, **kw)


def bisecting_kmeans(k: int = 6, **kw) -> BisectingKMeans:
    return BisectingKMeans(k=k, maxIter=50, seed=SEED, **kw)


def gaussian_mixture(k: int = 6, **kw) -> GaussianMixture:
    return GaussianMixture(k=k, maxIter=50, seed=SEED, **kw)


def als(**kw) -> ALS:
    """Implicit-feedback factorisation; users or items unseen in training predict NaN."""
    params = dict(
        implicitPrefs=True, alpha=40.0, rank=64, regParam=0.05, maxIter=15, seed=SEED,
        userCol="user_idx", itemCol="item_idx", ratingCol="rating", coldStartStrategy="nan",
        nonnegative=False, checkpointInterval=5,
    )
    params.update(kw)
    return ALS(**params)


CLASSIFIERS = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest_classifier,
    "naive_bayes": naive_bayes,
    "linear_svc": linear_svc,
    "gbt": gbt_classifier,
    "decision_tree": decision_tree_classifier,
}
REGRESSORS = {
    "linear_regression": linear_regression,
    "decision_tree_regressor": decision_tree_regressor,
    "random_forest_regressor": random_forest_regressor,
}
CLUSTERERS = {"kmeans": kmeans, "bisecting_kmeans": bisecting_kmeans, "gaussian_mixture": gaussian_mixture}


def weighted_f1() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="f1", weightCol=WEIGHT)


def accuracy() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="accuracy", weightCol=WEIGHT)


def _parallelism(df: DataFrame, parallelism: int | None) -> int:
    """Settings fitted at once: by default as many as the cluster runs tasks in parallel."""
    return parallelism or max(1, df.sparkSession.sparkContext.defaultParallelism)


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], T]], at_once: int) -> list[T]:
    """Results of ``jobs`` in their order, up to ``at_once`` of them running at a time.

    Iterative training mostly waits for short Spark jobs, which leave room for those of others.
    Each job gets a copy of the caller's Spark properties: queries note their
    identifiers there, so threads that shared one copy would trip over each other.
    """
    own = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPool(max(1, min(at_once, len(own)))) as pool:
        return pool.map(lambda job: job(), own, chunksize=1)


def _search(parts: Sequence[tuple[DataFrame, DataFrame]], estimator: Estimator, grid, evaluator, parallelism: int) -> list[float]:
    """Mean score of each setting over the (training, validation) ``parts``."""
    def score(train: DataFrame, validation: DataFrame, params) -> float:
        return evaluator.evaluate(estimator.fit(train, params).transform(validation))

    jobs = [partial(score, *part, params) for part in parts for params in grid]
    scores = side_by_side(parts[0][0].sparkSession, jobs, min(parallelism, len(grid)))
    return [float(mean) for mean in np.mean(np.reshape(scores, (len(parts), len(grid))), axis=0)]


def _best(scores: list[float], evaluator) -> int:
    return int(np.argmax(scores) if evaluator.isLargerBetter() else np.argmin(scores))


def tune_holdout(train: DataFrame, estimator: Estimator, grid, evaluator, train_ratio: float = 0.8,
                 parallelism: int | None = None):
    """80/20 search; returns (fitted TrainValidationSplitModel, [(params, score)])."""
    rows = train.withColumn("_draw", F.rand(SEED)).persist()
    try:
        inside = F.col("_draw") < train_ratio
        scores = _search([(rows.where(inside), rows.where(~inside))], estimator, grid, evaluator, _parallelism(train, parallelism))
    finally:
        rows.unpersist()
    best = estimator.fit(train, grid[_best(scores, evaluator)])
    return TrainValidationSplitModel(best, scores), list(zip(grid, scores))


def tune_kfold(train: DataFrame, estimator: Estimator, grid, evaluator, folds: int = 3,
               parallelism: int | None = None):
    """k-fold search; returns (fitted CrossValidatorModel, [(params, mean score)])."""
    rows = train.withColumn("_fold", F.floor(F.rand(SEED) * folds)).persist()
    try:
        parts = [(rows.where(F.col("_fold") != i), rows.where(F.col("_fold") == i)) for i in range(folds)]
        scores = _search(parts, estimator, grid, evaluator, _parallelism(train, parallelism))
    finally:
        rows.unpersist()
    best = estimator.fit(train, grid[_best(scores, evaluator)])
    return CrossValidatorModel(best, scores), list(zip(grid, scores))


def grid(estimator: Estimator, **values) -> list:
    b = ParamGridBuilder()
    for name, vals in values.items():
        b = b.addGrid(estimator.getParam(name), list(vals))
    return b.build()


def with_features(feature_model: PipelineModel, fitted) -> PipelineModel:
    """One saveable pipeline: the fitted feature stages followed by the fitted model."""
    return PipelineModel(stages=[*feature_model.stages, fitted])


def regression_r2() -> RegressionEvaluator:
    return RegressionEvaluator(metricName="r2")


__all__ = ["Pipeline"]
