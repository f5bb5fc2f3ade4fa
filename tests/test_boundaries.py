"""Boundary cases of cleaning, the fact table and the reports, on hand-made rows."""

from __future__ import annotations

import pytest

from tests.fixtures import boundary_tables, ts, write_raw
from tradelens.operators import evaluate, segments, splits
from tradelens.plans.data import Marketplace


@pytest.fixture(scope="module")
def m(spark):
    return Marketplace(spark, write_raw(spark, boundary_tables()))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_master_keeps_one_row_per_order_and_takes_best_score(m):
    master = by(m.master, "order_id")
    assert len(master) == 6 and m.master.count() == 6
    assert master["o1"]["review_score"] == 5
    assert master["o1"]["items_per_order"] == 2
    assert master["o1"]["payment_type_set"] == ["credit_card", "voucher"]
    assert master["o6"]["customer_unique_id"] is None


def test_product_cleaning(m):
    prods = by(m.products, "product_id")
    assert prods["pB"]["is_missing_weight"] == 0
    assert prods["pB"]["product_weight_g"] in (300.0, 500.0, 700.0)  # a value present in the column
    assert prods["pC"]["product_category_name"] == "unknown" and prods["pC"]["is_missing_category"] == 1
    assert prods["pB"]["product_photos_qty"] == 0.0
    enriched = {(r["order_id"], r["order_item_id"]): r for r in m.enriched_items.collect()}
    assert enriched[("o1", 1)]["product_category_name_enriched"] == "bed"
    assert enriched[("o4", 3)]["product_category_name_enriched"] == "novo"
    assert enriched[("o2", 1)]["product_category_name_enriched"] == "unknown"


def test_places_are_normalised(m):
    c = by(m.customers, "customer_id")
    assert c["c1"]["customer_city"] == "são  paulo" and c["c1"]["customer_state"] == "SP"
    assert m.customers.count() == 5
    assert m.geolocation.count() == 3


def test_rfm_counts_people_and_uses_any_status_anchor(m):
    rfm = by(m.rfm_delivered, "customer_unique_id")
    assert rfm["u1"]["frequency_orders"] == 2
    # Anchor is the cancelled 2022-06-30 order; u1's last delivered purchase is 2022-04-10.
    assert rfm["u1"]["recency_days"] == 81
    assert "u3" not in rfm


def test_baskets_drop_single_product_orders(m):
    b = by(m.baskets, "order_id")
    assert "o3" not in b  # the same product twice
    assert b["o1"]["items"] == ["pA", "pB"] and b["o4"]["basket_size"] == 3


def test_time_split_keeps_nulls_and_ties_in_train(spark):
    rows = [(f"o{i}", ts(f"2022-01-{i:02d} 00:00:00")) for i in range(1, 21)] + [("onull", None)]
    df = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp")
    out = by(splits.split_by_time(df), "order_id")
    assert out["onull"]["split"] == "train"
    assert out["o14"]["split"] == "train"  # q70 = the 14th of 20 values
    assert out["o15"]["split"] == "val" and out["o17"]["split"] == "val" and out["o18"]["split"] == "test"


def test_no_positive_predictions_give_zero_precision(spark):
    pred = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    r = evaluate.per_class_metrics(pred).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_single_cluster_is_vip(spark):
    s = spark.createDataFrame([(0, 3, 100.0, 2.0, 30.0)],
                              "cluster int, customers long, avg_revenue double, avg_orders double, avg_recency double")
    assert segments.label_segments(s).first()["segment"] == "VIP"
