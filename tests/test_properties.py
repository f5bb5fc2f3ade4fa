"""Properties: splits, ranking, quantiles, neighbour recall, repeatability, saved models."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tradelens.functions.quantiles import exact_quantiles_disc, interpolated_quantiles
from tradelens.functions.ranking import dense_index, global_row_number
from tradelens.operators import splits
from tradelens.plans.data import Marketplace
from tradelens.plans.modeling import ModelingData


def test_global_row_number_matches_sort(spark):
    vals = [random.Random(7).randint(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int").repartition(7)
    got = [r["id"] for r in global_row_number(df, [F.col("v"), F.col("id")], "rn").orderBy("rn").collect()]
    assert got == [i for i, _ in sorted(enumerate(vals), key=lambda t: (t[1], t[0]))]


def test_dense_index_is_contiguous_and_sorted(spark):
    keys = ["b", "a", "c", "a", None, "é", "B"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    idx = {r["k"]: r["i"] for r in dense_index(df, "k", "i").collect()}
    assert sorted(idx.values()) == list(range(len(idx)))
    assert [k for k, _ in sorted(idx.items(), key=lambda t: t[1])] == sorted(k for k in set(keys) if k)


@pytest.mark.parametrize("n", [1, 2, 10, 1001])
def test_exact_quantiles_disc(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 40, size=n).tolist()
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    _, got = exact_quantiles_disc(df, "v", [0.7, 0.85])
    s = sorted(vals)
    expect = [s[math.ceil(p * n) - 1] for p in (0.7, 0.85)]
    assert got == expect


def test_interpolated_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", int(v)) for v in rng.integers(0, 30, 101)] + [("b", 5), ("b", 9)]
    hist = spark.createDataFrame(rows, "g string, d int").groupBy("g", "d").agg(F.count(F.lit(1)).alias("c"))
    got = {r["g"]: r for r in interpolated_quantiles(hist, ["g"], "d", "c", {"q1": 0.25, "q3": 0.75}).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["q1"] == pytest.approx(np.quantile(vals, 0.25))
        assert got[g]["q3"] == pytest.approx(np.quantile(vals, 0.75))


def test_hash_split_is_deterministic_and_complete(spark, sf001):
    d = ModelingData(spark, sf001)
    a = splits.split_by_hash(d.clustering_base, F.col("customer_unique_id"))
    b = splits.split_by_hash(d.clustering_base.repartition(5), F.col("customer_unique_id"))
    left = {r["customer_unique_id"]: r["split"] for r in a.collect()}
    right = {r["customer_unique_id"]: r["split"] for r in b.collect()}
    assert left == right and set(left.values()) == {"train", "val", "test"}


def test_time_split_is_disjoint_complete_and_ordered(spark, sf001):
    d = ModelingData(spark, sf001)
    s = d.classification_split
    assert s.count() == d.classification_base.count() == s.select("order_id").distinct().count()
    bounds = {r["split"]: r for r in s.groupBy("split").agg(
        F.min("order_purchase_timestamp").alias("lo"), F.max("order_purchase_timestamp").alias("hi")).collect()}
    assert bounds["train"]["hi"] < bounds["val"]["lo"] and bounds["val"]["hi"] < bounds["test"]["lo"]


def test_random_split_shares(spark, sf001):
    d = Marketplace(spark, sf001)
    out = splits.split_random(d.classification_base, "order_id")
    share = {r["split"]: r["n"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(share.values())
    assert abs(share["train"] / total - 0.7) < 0.03
    again = {r["order_id"]: r["split"] for r in splits.split_random(d.classification_base.repartition(3), "order_id").collect()}
    assert again == {r["order_id"]: r["split"] for r in out.collect()}


def test_master_keeps_grain_on_odd_tables(spark, odd):
    m = Marketplace(spark, odd)
    n = m.orders.count()
    assert m.master.count() == n == m.master.select("order_id").distinct().count()
    assert m.customers.count() == m.customers.select("customer_id").distinct().count()
    assert m.reviews.count() == m.reviews.select("review_id").distinct().count()


def test_saved_scoring_pipeline_reloads_to_same_predictions(spark, sf0001, monkeypatch):
    from tradelens.operators import features, models

    d = ModelingData(spark, sf0001)
    pipe = d.scoring_pipeline("classification", "logistic_regression")
    data = features.prepare(d.classification_base, features.CLASSIFICATION_NUMERICS, None)
    first = {r["order_id"]: r["prediction"] for r in pipe.transform(data).collect()}
    monkeypatch.setattr(models, "with_features", lambda *_: pytest.fail("fitted again instead of loaded"))
    again = ModelingData(spark, sf0001).scoring_pipeline("classification", "logistic_regression")
    assert {r["order_id"]: r["prediction"] for r in again.transform(data).collect()} == first
