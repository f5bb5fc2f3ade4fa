"""Operators on small made-up tables with answers worked out by hand."""

from math import log2, sqrt

import pytest
from pyspark.sql import functions as F

from tradelens.operators import clean, evaluate, features, models, quality, segments, splits, stats
from tradelens.sources import raw, sinks


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def orders(spark):
    """Ten training orders, four for validation, two for testing."""
    rows = [(i, "train", f"p{i}", float(i), int(i == 3)) for i in range(1, 11)]
    rows += [(11, "val", "p1", None, 0), (12, "val", "p99", 50.0, 1), (13, "val", None, None, 0), (14, "val", "p10", 1.0, 1)]
    rows += [(15, "test", "p98", None, 0), (16, "test", "p2", 2.0, 1)]
    return spark.createDataFrame([*rows[:4], (5, "train", None, None, 0), *rows[5:]],
                                 "order_id int, split string, person string, weight double, label int")


def test_split_summary(orders):
    assert rows_of(splits.split_summary(orders, ["weight", "label"])) == [
        ("test", 2, 12.5, 1), ("train", 10, 62.5, 1), ("val", 4, 25.0, 2)]


def test_people_of_the_training_orders_leave_the_other_splits(orders):
    left = splits.drop_train_overlap(orders, "person").where("split <> 'train'")
    assert sorted(r["order_id"] for r in left.collect()) == [12, 13, 15]
    assert splits.drop_train_overlap(orders, "person").where("split = 'train'").count() == 10


def test_gaps_are_filled_with_training_medians(orders):
    filled = splits.impute_from_train(orders, ["weight"])
    assert {r["weight"] for r in filled.where("order_id in (5, 11, 13, 15)").collect()} == {6.0}
    assert filled.where("order_id = 12").first()["weight"] == 50.0


def test_oversampling_balances_the_labels(spark):
    train = spark.range(4000).select("id", (F.col("id") % 10 == 0).cast("int").alias("label"))
    made = splits.oversample_minority(train, "label")
    counts = {r["label"]: r["count"] for r in made.groupBy("label").count().collect()}
    assert counts[0] == 3600 and 3200 < counts[1] < 4000
    assert made.where("label = 1 and id % 10 <> 0").count() == 0
    one_class = train.where("label = 0")
    assert splits.oversample_minority(one_class, "label").count() == 3600


def test_medians_fill_gaps_without_a_job_while_planning(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 5.0, 4), (3, None, 9), (4, 7.0, 2)], "id int, a double, b int").cache()
    spark.sparkContext.setJobGroup("planning", "planning")
    filled = clean.impute_median(df, ["a", "b"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert rows_of(filled) == [(1, 1.0, 4), (2, 5.0, 4), (3, 5.0, 9), (4, 7.0, 2)]
    assert "ubquery" not in filled.select("id")._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(clean.impute_median(df.where("id > 9"), ["a"])) == []


def test_states_are_indexed_by_frequency(spark):
    train = spark.createDataFrame([(s,) for s in "SP SP SP RJ RJ MG BA".split()], "state string")
    model = features.index_category("state", "index").fit(train)
    others = spark.createDataFrame([("SP",), ("RJ",), ("BA",), ("MG",), ("AC",), (None,)], "state string")
    assert [r["index"] for r in model.transform(others).collect()] == [0, 1, 2, 3, 4, 4]


def test_tokens(spark):
    told = spark.createDataFrame([("Ótimo! produto a 10/10, x",), ("",), ("--",)], "text string")
    assert [r["t"] for r in features.tokenizer("text", "t").transform(told).collect()] == [["timo", "produto", "10", "10"], [], []]


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 0, 0), (5, 1, 1)], "id int, label int, prediction int")


def test_confusion_matrix_has_empty_cells(predictions):
    assert rows_of(evaluate.confusion_matrix(predictions)) == [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 3)]


def test_residuals(predictions):
    assert rows_of(evaluate.residuals(predictions, "id")) == [(1, 1, 1, 0), (2, 1, 0, 1), (3, 1, 1, 0), (4, 0, 0, 0), (5, 1, 1, 0)]


def test_rating_metrics_skip_what_has_no_prediction(spark):
    rated = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0), (5.0, None), (5.0, float("nan"))], "rating double, prediction double")
    assert rows_of(evaluate.rating_metrics(rated)) == [(4, 2, sqrt(2.5))]
    assert rows_of(evaluate.rating_metrics(rated.where("prediction is null"))) == [(1, 0, None)]


def test_ranking_metrics(spark):
    recs = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 1, "q"), ("c", 1, "x")], "u string, rank int, i string")
    truth = spark.createDataFrame([("a", "x"), ("a", "z"), ("a", "z"), ("b", "x"), ("d", "x")], "u string, i string")
    got = evaluate.ranking_metrics(recs, truth, "u", "i", 10).first()
    ideal = 1 + 1 / log2(3)
    assert got[0] == 3 and tuple(got[1:]) == pytest.approx((0.2 / 3, 1 / 3, (1 + 2 / 3) / 2 / 3, (1 + 1 / 2) / ideal / 3))


def test_chi_square(spark):
    cells = {("SP", 0): 30, ("SP", 1): 10, ("RJ", 0): 10, ("RJ", 1): 30}
    rows = [(state, label) for (state, label), n in cells.items() for _ in range(n)] + [(None, 1), ("SP", None)]
    got = stats.chi_square_test(spark.createDataFrame(rows, "state string, low int"), "state", ["low"]).first()
    assert got["target"] == "low" and got["statistic"] == pytest.approx(4 * 10**2 / 20) and got["degrees_of_freedom"] == 1
    assert got["p_value"] < 0.001 and got["reject_independence"]


def test_column_and_quantile_profiles(spark):
    items = spark.createDataFrame([(float(i), None if i % 4 else "x") for i in range(1, 101)], "price double, comment string")
    assert rows_of(quality.column_profile({"items": items, "none": items.limit(0)})) == [
        ("items", "comment", "string", "text", 75, 100, 0.75), ("items", "price", "double", "numeric", 0, 100, 0.0),
        ("none", "comment", "string", "text", 0, 0, 0.0), ("none", "price", "double", "numeric", 0, 0, 0.0)]
    assert rows_of(quality.quantile_profile({"items": items}, [("items", "price")])) == [("items", "price", 25.0, 50.0, 75.0, 99.0)]


def test_segment_summary(spark):
    people = spark.createDataFrame([(0, 10.0, 1, 5), (0, None, 3, 7), (2, 4.0, 1, None)],
                                   "cluster int, monetary_value double, frequency_orders int, recency_days int")
    assert rows_of(segments.segment_summary(people)) == [(0, 2, 10.0, 2.0, 6.0), (2, 1, 4.0, 1.0, None)]


def test_tuning_finds_the_setting_that_fits(spark):
    from pyspark.ml.feature import VectorAssembler

    data = spark.range(300).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 * 3).cast("double").alias("label"))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(data)
    line = models.linear_regression()
    grid = models.grid(line, regParam=[1000.0, 0.0])
    for tuned, scores in (models.tune_holdout(data, line, grid, models.regression_r2()), models.tune_kfold(data, line, grid, models.regression_r2())):
        assert [round(s, 3) for _, s in scores][1] == 1.0 and scores[0][1] < 0.5
        assert tuned.bestModel.coefficients[0] == pytest.approx(3)


def test_exports(spark, tmp_path):
    df = spark.createDataFrame([("a", ["x", "y"], ' say "hi", '), ("b", [], None)], "k string, items array<string>, note string")
    sinks.export_table(df, f"{tmp_path}/csv")
    assert rows_of(raw.read_csv_text(spark, f"{tmp_path}/csv").fillna("")) == [("a", "x,y", ' say "hi", '), ("b", "", "")]
    sinks.export_table(df, f"{tmp_path}/json", "json")
    assert spark.read.json(f"{tmp_path}/json").where("size(items) = 2").first()["note"] == ' say "hi", '
    with pytest.raises(ValueError):
        sinks.export_table(df, f"{tmp_path}/other", "xml")
