"""Model evaluation as aggregates.

Classification metrics come from one (label, prediction) count table: the
data is scanned once and everything after that works on a handful of rows.
The definitions equal MLlib's evaluators (support-weighted precision, recall
and F1; standard precision/recall/MAP/NDCG at k).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _safe_div(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return pred.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """Counts for every (label, prediction) cell of ``classes``, empty cells as 0."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    counts = confusion_counts(pred, label, prediction)
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def per_class_table(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class: actual, predicted and true counts, precision, recall and F1 (0 on empty denominators)."""
    conf = confusion_counts(pred, label, prediction)
    actual = conf.groupBy(F.col("label").alias("c")).agg(F.sum("row_count").alias("actual"))
    predicted = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("row_count").alias("predicted"))
    true = conf.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("row_count").alias("tp"))
    table = actual.join(predicted, "c", "full").join(true, "c", "left").fillna(0, ["actual", "predicted", "tp"])
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("actual"))
    return table.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, in long form (metric, value)."""
    t = per_class_table(pred, label, prediction)
    w = F.col("actual")
    agg = t.agg(
        _safe_div(F.sum("tp"), F.sum("actual")).alias("accuracy"),
        _safe_div(F.sum(w * F.col("precision")), F.sum(w)).alias("weighted_precision"),
        _safe_div(F.sum(w * F.col("recall")), F.sum(w)).alias("weighted_recall"),
        _safe_div(F.sum(w * F.col("f1")), F.sum(w)).alias("weighted_f1"),
    )
    names = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    )


def per_class_metrics(pred: DataFrame, positive: int = 1, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of one class (0 when a denominator is 0), always one row."""
    spark = pred.sparkSession
    t = per_class_table(pred, label, prediction).where(F.col("c") == positive)
    one = spark.range(1).select(F.lit(positive).alias("c"))
    return one.join(t, "c", "left").select(
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def score_classifier(model: PipelineModel, data: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """Class, label text and certainty that a saved two-class pipeline gives every row.

    A model with probabilities predicts 1 where that of class 1 exceeds a half.
    One without has NULL there, and ``decision_score``, its raw score for class
    1 minus that for class 0, decides by its sign.
    """
    scored = model.transform(data)
    nothing = F.lit(None).cast("double")
    if "probability" in scored.columns:
        low = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        confidence, margin, positive = F.greatest(low, 1 - low), nothing, low > 0.5
    else:
        raw = vector_to_array("rawPrediction")
        low, confidence, margin = nothing, nothing, raw[1] - raw[0]
        positive = margin > 0
    return scored.select(
        key, positive.cast("int").alias("prediction"),
        F.when(positive, labels[1]).otherwise(labels[0]).alias("prediction_label"),
        low.alias("probability_low"), confidence.alias("confidence"), margin.alias("decision_score"))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "rows",
        "rmse",
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def rating_metrics(pred: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    p = F.col(prediction).cast("double")
    ok = p.isNotNull() & ~F.isnan(p)
    err = F.when(ok, F.col(label) - p)
    return pred.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("scorable_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def ranking_metrics(recs: DataFrame, truth: DataFrame, user: str, item: str, k: int = 10) -> DataFrame:
    """Precision, recall, MAP and NDCG at k, averaged over users with truth rows.

    ``recs`` holds (user, rank, item) with ranks 1..k; ``truth`` (user, item).
    """
    truth_d = truth.select(user, item).distinct()
    sizes = truth_d.groupBy(user).agg(F.count(F.lit(1)).alias("_m"))
    hits = recs.where(F.col("rank") <= k).join(truth_d, [user, item], "left_semi")
    seq = hits.withColumn("_h", F.row_number().over(Window.partitionBy(user).orderBy("rank")))
    per_hit = seq.groupBy(user).agg(
        F.count(F.lit(1)).alias("_hits"),
        F.sum(F.col("_h") / F.col("rank")).alias("_ap"),
        F.sum(F.lit(1.0) / F.log2(F.col("rank") + 1)).alias("_dcg"),
    )
    per_user = sizes.join(per_hit, user, "left").fillna(0, ["_hits", "_ap", "_dcg"])
    m = F.least(F.col("_m"), F.lit(k))
    idcg = F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("_hits") / F.lit(float(k))).alias("precision_at_10"),
        F.avg(F.col("_hits") / F.col("_m")).alias("recall_at_10"),
        F.avg(F.col("_ap") / m).alias("map_at_10"),
        F.avg(F.col("_dcg") / idcg).alias("ndcg_at_10"),
    )


def silhouette(assignments: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Squared-Euclidean silhouette (MLlib, distributed)."""
    return ClusteringEvaluator(
        featuresCol=features, predictionCol=prediction, metricName="silhouette", distanceMeasure="squaredEuclidean"
    ).evaluate(assignments)


def residuals(pred: DataFrame, key: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Label minus prediction for every row (no sampling)."""
    return pred.select(key, F.col(label), F.col(prediction), (F.col(label) - F.col(prediction)).alias("residual"))
