"""Requests are filled with values learned from training rows."""

from tradelens.operators import features
from tradelens.plans import modeling


def test_gaps_take_learned_values(spark):
    train = spark.createDataFrame([(1.0, "RJ"), (3.0, "RJ"), (9.0, "MG")], "items_per_order double, customer_state string")
    defaults = features.learn_defaults(train)
    assert defaults == {"items_per_order": 3.0, "customer_state": "RJ", "review_comment_message": ""}
    request = spark.createDataFrame([("7", None), ("x", "BA")], "` Item-Count` string, State string")
    rows = features.conform_features(request, defaults).collect()
    assert [(r["items_per_order"], r["customer_state"], r["order_freight_value"]) for r in rows] == [(7.0, "RJ", None), (3.0, "BA", None)]


def test_orders_conform(spark, sf0001):
    orders = modeling.conform_features(spark, sf0001)
    assert orders.where("customer_state is null or items_per_order is null or order_freight_value is null").count() == 0


def test_orders_conform_from_stored_facts(spark, sf0001):
    files = modeling.conform_features(spark, sf0001).inputFiles()
    assert files and all("/order_facts/" in name for name in files)
