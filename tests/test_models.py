"""Trained models beat trivial baselines and respect the metric laws."""

from __future__ import annotations

import threading
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tradelens.operators.models import CLASSIFIERS, condense, grid, random_forest_regressor, tune_holdout, tune_kfold
from tradelens.plans import modeling


def _majority_weighted_f1(spark, root) -> float:
    d = modeling.ModelingData(spark, root)
    _, fs = d.classification_features
    train_major = fs.where(F.col("split") == "train").groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    test = fs.where(F.col("split") == "test")
    p = test.where(F.col("label") == train_major).count() / test.count()
    return 2 * p * p / (1 + p)


def test_review_classifiers_beat_majority(spark, sf001):
    out = {(r["model"], r["split"], r["metric"]): r["value"]
           for r in modeling.train_review_classifiers(spark, sf001).collect()}
    assert all(0.0 <= v <= 1.0 for v in out.values())
    assert len(out) == 6 * 2 * 4
    baseline = _majority_weighted_f1(spark, sf001)
    for model in ("logistic_regression", "gbt"):
        assert out[(model, "test", "weighted_f1")] > baseline


def test_order_value_regressors_beat_mean(spark, sf001):
    out = {(r["model"], r["split"], r["metric"]): r["value"]
           for r in modeling.train_order_value_regressors(spark, sf001).collect()}
    for model in ("linear_regression", "decision_tree_regressor", "random_forest_regressor"):
        for split in ("val", "test"):
            assert out[(model, split, "rmse")] >= out[(model, split, "mae")] >= 0
            assert out[(model, split, "r2")] <= 1
        assert out[(model, "test", "r2")] > 0


def test_segments_and_scores(spark, sf001):
    seg = modeling.train_customer_segments(spark, sf001).collect()
    assert {r["cluster"] for r in seg} <= set(range(6))
    assert all(-1 <= r["silhouette"] <= 1 for r in seg)
    risk = modeling.score_review_risk(spark, sf001)
    bad = risk.where((F.col("prediction") == 1) != (F.col("probability_low") > 0.5)).count()
    assert bad == 0


def test_every_classifier_scores_every_order(spark, sf001):
    scores = modeling.review_risk_by_model(spark, sf001).cache()
    orders = modeling.classification_base(spark, sf001).count()
    assert {r["model"]: r["count"] for r in scores.groupBy("model").count().collect()} == dict.fromkeys(CLASSIFIERS, orders)
    margin = F.col("model") == "linear_svc"
    positive = F.when(margin, F.col("decision_score") > 0).otherwise(F.col("probability_low") > 0.5)
    assert scores.where(positive.isNull() | (positive.cast("int") != F.col("prediction"))).count() == 0
    assert scores.where(margin != F.col("probability_low").isNull()).count() == 0
    assert scores.where(margin == F.col("decision_score").isNull()).count() == 0
    logistic = scores.where("model = 'logistic_regression'").select("order_id", "prediction", "probability_low", "confidence")
    assert sorted(logistic.collect()) == sorted(modeling.score_review_risk(spark, sf001).collect())


def test_comparison_importance_and_value_bands(spark, sf001):
    ranked = modeling.compare_models(spark, sf001).collect()
    trained = {r["model"]: r["value"] for r in modeling.train_review_classifiers(spark, sf001).where(
        "split = 'test' and metric = 'accuracy'").collect()}
    for task in ("classification", "regression", "clustering"):
        rows = sorted((r for r in ranked if r["task"] == task), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) >= 3
        values = [r["value"] for r in rows]
        assert values == sorted(values, reverse=task != "regression")
    assert trained.items() <= {r["model"]: r["value"] for r in ranked}.items()
    weights = modeling.feature_importance(spark, sf001).collect()
    assert {r["model"] for r in weights} == {"random_forest", "gbt", "decision_tree"}
    assert all(0 <= r["importance"] <= 1 and r["rank"] <= 10 and r["feature"] for r in weights)
    bands = modeling.score_order_value(spark, sf001)
    width = bands.select(F.round(F.col("upper_band") - F.col("lower_band"), 6)).distinct().collect()
    assert len(width) == 1 and width[0][0] > 0 and bands.count() == modeling.regression_base(spark, sf001).count()


def test_everyone_gets_a_segment(spark, sf001):
    people = modeling.assign_segments(spark, sf001)
    assert people.count() == modeling.clustering_base(spark, sf001).count()
    assert people.where("segment is null or cluster not between 0 and 5").count() == 0


def test_forest_growth_changes_no_tree(spark):
    rows = [(Vectors.dense(i % 17, i % 5), float(i * i % 101)) for i in range(400)]
    points = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    forest = random_forest_regressor().setNumTrees(5)
    assert forest.getCacheNodeIds()
    plain = forest.copy({forest.cacheNodeIds: False, forest.maxMemoryInMB: 256})
    grown, expected = ([t.toDebugString.partition("\n")[2] for t in f.fit(points).trees] for f in (forest, plain))
    assert grown == expected


class OwnProperties(Evaluator):
    """Scores 1 if a Spark property keeps its value while another thread sets it too."""

    def __init__(self):
        super().__init__()
        self.both = threading.Barrier(2, timeout=60)

    def _evaluate(self, dataset):
        context, name = dataset.sparkSession.sparkContext, threading.current_thread().name
        self.both.wait()
        context.setLocalProperty("tradelens.test", name)
        self.both.wait()
        return float(context.getLocalProperty("tradelens.test") == name)


@pytest.mark.parametrize("tune", [tune_holdout, tune_kfold])
def test_settings_fitted_at_once_share_no_properties(spark, tune):
    points = spark.createDataFrame([(Vectors.dense(i % 3, i % 5), float(i % 2)) for i in range(60)], ["features", "label"])
    bayes = NaiveBayes()
    _, scores = tune(points, bayes, grid(bayes, smoothing=[0.5, 1.0]), OwnProperties(), parallelism=2)
    assert [score for _, score in scores] == [1.0, 1.0]


def test_condensed_rows_stand_for_all(spark):
    rows = [(Vectors.dense(i % 7, i % 2), float(i % 3 == 0)) for i in range(1000)] + [(Vectors.dense(9, 9), 1.0)]
    points = spark.createDataFrame(rows, ["features", "label"])
    few = condense(points, 100).collect()
    weights, expected = Counter(), Counter((tuple(f), label) for f, label in rows)
    for r in few:
        weights[tuple(r["features"]), r["label"]] += r["weight"]
    assert weights == pytest.approx(expected)
    assert len(few) <= 100 + len(expected) and max(r["weight"] for r in few) <= 11
    assert {r["weight"] for r in condense(points, 5000).collect()} == {1.0} and condense(points, 5000).count() == len(rows)


@pytest.mark.parametrize("name", ["logistic_regression", "naive_bayes", "decision_tree"])
def test_condensed_rows_fit_the_same_model(spark, name):
    rows = [(Vectors.dense(i % 7, i % 5), float(i % 7 + i % 5 + i * i % 11 > 9)) for i in range(6000)]
    points = spark.createDataFrame(rows, ["features", "label"])
    plain, condensed = (CLASSIFIERS[name]().fit(condense(points, pieces)).transform(points) for pieces in (6000, 3000))
    chances = [[r["probability"][1] for r in p.orderBy(vector_to_array("features")).select("probability").collect()] for p in (plain, condensed)]
    assert chances[1] == pytest.approx(chances[0], abs=1e-3)
