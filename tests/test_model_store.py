"""Saved models: only complete ones count, other settings are other models, failures publish nothing."""

import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tradelens.operators.evaluate import score_classifier
from tradelens.plans.modeling import ModelingData
from tradelens.sources import model_store

LABELS = ("fine", "risky")


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([(i, float(i % 10), float(i % 10 > 5)) for i in range(200)], "id long, x double, label double")


def fitted(points, last):
    stages = [VectorAssembler(inputCols=["x"], outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), last]
    return Pipeline(stages=stages).fit(points)


def test_scores_with_and_without_probabilities(spark, points, tmp_path):
    for last in (LogisticRegression(), LinearSVC()):
        path = f"{tmp_path}/{type(last).__name__}"
        model = fitted(points, last)
        model_store.save(spark, model, path)
        got = score_classifier(PipelineModel.load(path), points, "id", LABELS).orderBy("id").collect()
        assert got == score_classifier(model, points, "id", LABELS).orderBy("id").collect()
        assert [r["prediction"] for r in got] == [int(i % 10 > 5) for i in range(200)]
        for r in got:
            assert r["prediction_label"] == LABELS[r["prediction"]]
            if isinstance(last, LinearSVC):
                assert r["probability_low"] is None and r["confidence"] is None
                assert (r["decision_score"] > 0) == (r["prediction"] == 1)
            else:
                assert r["decision_score"] is None
                assert r["confidence"] == max(r["probability_low"], 1 - r["probability_low"])


def test_an_interrupted_save_is_repaired(spark, points, sf0001):
    data = ModelingData(spark, sf0001)
    settings = LogisticRegression(maxIter=3)
    name = data.path("models", f"half-{model_store.settings_digest(settings)}")
    spark.createDataFrame([("{}",)], "v string").write.text(f"{name}/metadata")
    fits = []

    def fit():
        fits.append(1)
        return fitted(points, settings)

    data.fitted("half", fit, settings)
    data.fitted("half", fit, settings)
    assert len(fits) == 1
    data.fitted("half", fit, LogisticRegression(maxIter=4))
    assert len(fits) == 2


def test_versions_appear_only_when_complete(spark, points, tmp_path):
    store = model_store.ModelVersions(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.latest("risk", "model")
    model = fitted(points, LogisticRegression())
    assert store.publish("risk", {"model": model, "ids": points.select("id")}) == 1
    with pytest.raises(Exception):
        store.publish("risk", {"model": model, "ids": points.select(F.raise_error(F.lit("stopped half way")).alias("id"))})
    assert store.versions("risk") == [1]
    assert store.publish("risk", {"model": model, "ids": points.select("id")}) == 3
    assert store.versions("risk") == [1, 3]
    assert PipelineModel.load(store.latest("risk", "model")).transform(points).count() == 200
    assert spark.read.parquet(store.latest("risk", "ids")).count() == 200
