"""Recommendation and basket-mining jobs, each ``job(spark, raw_root) -> DataFrame``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import evaluate, patterns, recommend
from tradelens.operators.topk import top_per_group
from tradelens.plans.modeling import ModelingData
from tradelens.sources.sinks import write_dataset

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.2
TOP_N = 10


def _d(spark, root) -> ModelingData:
    return ModelingData(spark, root)


def indexed_interactions(spark, root):
    return _d(spark, root).indexed.select("customer_unique_id", "product_id", "user_idx", "item_idx", "rating")


def recommend_from_history(spark, root):
    d = _d(spark, root)
    return recommend.recommend_from_history(d.interactions, d.baskets, TOP_N)


def bought_together(spark, root):
    return recommend.bought_together(_d(spark, root).baskets, TOP_N)


def eligible_users(spark, root):
    return recommend.eligible_users(_d(spark, root).indexed.where(F.col("split") == "train"))


def _als_recs(d: ModelingData, users: DataFrame) -> DataFrame:
    return recommend.recommend_als(d.als, users, d.item_index, d.catalog, TOP_N)


def recommend_als(spark, root):
    d = _d(spark, root)
    return _als_recs(d, recommend.eligible_users(d.indexed.where(F.col("split") == "train")))


def recommend_for_users(spark, root):
    d = _d(spark, root)
    users = recommend.eligible_users(d.indexed.where(F.col("split") == "train"))
    als_recs = _als_recs(d, users)
    # Only people without a learned factor need results from their history.
    others = d.stored_interactions.join(users, "customer_unique_id", "left_anti")
    history = recommend.recommend_from_history(others, d.baskets, TOP_N)
    return recommend.recommend_for_users(d.customers, als_recs, history)


def recommend_for_items(spark, root):
    d = _d(spark, root)
    vectors = recommend.item_factor_vectors(d.als, d.item_index)
    return recommend.recommend_for_items(vectors, recommend.bought_together(d.baskets, TOP_N), d.products, TOP_N)


def train_als_recommender(spark, root):
    """Held-out rating error and ranking quality of the factorisation model."""
    d = _d(spark, root)
    model = d.als
    rows = []
    for split in ("val", "test"):
        held = d.indexed.where(F.col("split") == split)
        rating = evaluate.rating_metrics(model.transform(held), "rating", "prediction")
        users = held.select("user_idx", "customer_unique_id").distinct()
        recs = recommend.top_products(model, users, TOP_N)
        flat = top_per_group(recs, "user_idx", [F.desc("score"), F.asc("item_idx")], TOP_N)
        ranking = evaluate.ranking_metrics(flat, held.select("user_idx", "item_idx"), "user_idx", "item_idx", TOP_N)
        r, k = rating.first(), ranking.first()
        rows.append((split, r["total_rows"], r["scorable_rows"], r["rmse"], k["precision_at_10"],
                     k["recall_at_10"], k["map_at_10"], k["ndcg_at_10"]))
    out = spark.createDataFrame(rows, "split string, total_rows long, scorable_rows long, rmse double, "
                                      "precision_at_10 double, recall_at_10 double, map_at_10 double, "
                                      "ndcg_at_10 double")
    metrics = [r.asDict() for r in out.collect()]
    d.spark.createDataFrame([(json.dumps(metrics, default=str),)], "metrics string").write.mode("overwrite").json(
        d.path("metrics", "als")
    )
    return out


def resolve_customer_ids(spark, root):
    d = _d(spark, root)
    raw = d.raw("customers")
    ids = raw.select(F.col("customer_id").alias("input_id")).unionByName(
        raw.select(F.col("customer_unique_id").alias("input_id"))
    ).where(F.col("input_id").isNotNull()).distinct()
    return recommend.resolve_customer_ids(ids, d.interactions, d.customers)


# ------------------------------------------------------------ patterns ----


class _Mined:
    def __init__(self, d: ModelingData):
        self.d = d
        self.baskets = d.materialise("baskets", lambda: d.baskets)
        self.n = self.baskets.count()
        self.model = patterns.fit_fpgrowth(self.baskets, MIN_SUPPORT, MIN_CONFIDENCE)

    def itemsets(self) -> DataFrame:
        return patterns.frequent_itemsets(self.model, self.n)

    def rules(self) -> DataFrame:
        return patterns.association_rules(self.model)


def frequent_itemsets(spark, root):
    return _Mined(_d(spark, root)).itemsets()


def association_rules(spark, root):
    return _Mined(_d(spark, root)).rules()


def itemsets_by_category(spark, root):
    d = _d(spark, root)
    return patterns.itemsets_by_category(_Mined(d).itemsets(), d.raw("products"))


def rules_by_category(spark, root):
    d = _d(spark, root)
    return patterns.rules_by_category(_Mined(d).rules(), d.raw("products"))


def filter_itemsets(spark, root):
    return patterns.filter_itemsets(_Mined(_d(spark, root)).itemsets(), 0.001, 2)


def top_rules(spark, root):
    return patterns.top_rules(_Mined(_d(spark, root)).rules(), 0.001, 0.1, 30)


def rules_by_confidence(spark, root):
    return patterns.rules_by_confidence(_Mined(_d(spark, root)).rules())


def mine_basket_rules(spark, root):
    """The mining job: baskets -> itemsets and rules, written with a metrics record."""
    d = _d(spark, root)
    mined = _Mined(d)
    n_itemsets = write_dataset(mined.itemsets(), d.path("patterns", "itemsets"))
    n_rules = write_dataset(mined.rules(), d.path("patterns", "rules"))
    record = {"baskets": mined.n, "itemsets": n_itemsets, "rules": n_rules,
              "min_support": MIN_SUPPORT, "min_confidence": MIN_CONFIDENCE}
    spark.createDataFrame([(json.dumps(record),)], "metrics string").write.mode("overwrite").json(
        d.path("patterns", "metrics")
    )
    return spark.createDataFrame([(mined.n, n_itemsets, n_rules)], "baskets long, itemsets long, rules long")
