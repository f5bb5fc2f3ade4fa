"""Retraining keeps versions and reports failures; the churn measures end at the cutoff."""

from datetime import datetime, timedelta

import pytest

from tradelens.operators import churn


NEWEST = datetime(2023, 7, 1, 12)
ORDERS = "customer_unique_id string, order_purchase_timestamp timestamp, order_gmv double, items_per_order int"


def measures(spark, later):
    """Two purchases of "a" (one exactly at the cutoff), one of "b", and whatever came later."""
    cutoff = NEWEST - timedelta(days=180)
    rows = [("a", cutoff, 10.0, 1), ("a", cutoff - timedelta(days=30), None, 3), ("b", cutoff - timedelta(days=400), 5.0, 1),
            (None, cutoff, 1.0, 1), ("b", None, 1.0, 1), ("new", NEWEST, 1.0, 1), *later]
    found = churn.churn_base(spark.createDataFrame(rows, ORDERS)).collect()
    return {r["customer_unique_id"]: r.asDict() for r in found}


def test_churn_measures_do_not_see_past_the_cutoff(spark):
    quiet = measures(spark, [])
    assert set(quiet) == {"a", "b"} and [quiet[p]["churned"] for p in "ab"] == [1, 1]
    assert (quiet["a"]["frequency_orders"], quiet["a"]["recency_days"], quiet["a"]["monetary_value"]) == (2, 0, 10.0)
    assert quiet["a"]["tenure_days"] == 30 and quiet["b"]["recency_days"] == 400 and quiet["b"]["recent_orders"] == 0
    busy = measures(spark, [("a", NEWEST - timedelta(days=180) + timedelta(seconds=1), 999.0, 9), ("b", NEWEST, 999.0, 9)])
    for person in "ab":
        assert busy[person].pop("churned") == 0 and quiet[person].pop("churned") == 1
        assert busy[person] == quiet[person]
