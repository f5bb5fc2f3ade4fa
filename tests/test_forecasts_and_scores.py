"""Demand forecasts, drift, distances and the models of late delivery and unhappy reviews."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tradelens.operators import demand, distances, drift, lateness, sentiment
from tradelens.plans import reports
from tradelens.plans.modeling import ModelingData


def months(first, count):
    return [date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(count)]


def forecast(spark, rows):
    found = demand.forecast_demand(spark.createDataFrame(rows, "category string, month date, n long")).collect()
    return {(r["category"], r["month"]): (r["phase"], r["items_ordered"], r["forecast"]) for r in found}


def test_a_steady_rise_goes_on_and_is_shared_out(spark):
    span = months(date(2022, 1, 1), 18)
    got = forecast(spark, [("a", m, 30 + 3 * k) for k, m in enumerate(span)] + [("b", m, 10 + k) for k, m in enumerate(span)])
    assert len(got) == 12
    for k, month in enumerate(months(date(2023, 4, 1), 6), start=15):
        a, b = got["a", f"{month:%Y-%m}"], got["b", f"{month:%Y-%m}"]
        assert a[2] + b[2] == pytest.approx(40 + 4 * k) and a[2] == pytest.approx(3 * b[2])
        assert a[:2] == (("test", 30 + 3 * k) if k < 18 else ("future", None))


def test_forecasts_of_short_and_falling_histories_are_never_negative(spark):
    got = forecast(spark, [("a", date(2023, 5, 1), 4)])
    assert [got["a", m][1:] for m in ("2023-03", "2023-04", "2023-05")] == [(0, 0.0), (0, 0.0), (4, 0.0)]
    assert [got["a", m][2] for m in ("2023-06", "2023-07", "2023-08")] == [4.0] * 3
    falling = forecast(spark, [("a", m, n) for m, n in zip(months(date(2023, 1, 1), 6), (90, 60, 30, 1, 1, 1))])
    assert all(value[2] >= 0 for value in falling.values())
    assert forecast(spark, []) == {}


def test_forecasts_beat_the_mean_of_all_months(spark, sf001):
    m = ModelingData(spark, sf001)
    first, last = m.orders.join(m.items, "order_id").agg(
        F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    before = (last.year - first.year) * 12 + last.month - first.month - 2
    rows = reports.forecast_category_demand(spark, sf001).where("phase = 'test'").collect()
    monthly = demand.monthly_demand(m.enriched_items, m.orders)
    totals = {r["category"]: r["all"] for r in monthly.groupBy("category").agg(F.sum("n").alias("all")).collect()}
    tested = {}
    for r in rows:
        tested[r["category"]] = tested.get(r["category"], 0) + r["items_ordered"]
    mean = {c: (totals[c] - tested[c]) / before for c in totals}
    error = sum(abs(r["items_ordered"] - r["forecast"]) for r in rows)
    assert error < sum(abs(r["items_ordered"] - mean[r["category"]]) for r in rows)


def test_drift_of_known_distributions(spark):
    rows = [("train", 1.0, "x"), ("train", 250.0, "y"), ("train", None, None), ("val", 250.0, "y"), ("val", 1.0, "x"), ("test", 900.0, "z")]
    df = spark.createDataFrame(rows, "split string, amount double, place string")
    measure = lambda data: {(r["feature"], r["split"]): tuple(r)[2:] for r in
                            drift.feature_drift(data, {"amount": F.col("amount")}, ["place"]).collect()}
    third = pytest.approx(1 / 3)
    assert measure(df) == {(f, s): (third, 0.0, d) for f in ("amount", "place") for s, d in (("val", 0.0), ("test", 1.0))}
    assert measure(df.where("split <> 'val'"))["amount", "val"] == (third, None, None)


def test_distances_are_known_and_symmetric(spark):
    rows = [(0.0, 0.0, 0.0, 180.0), (52.0, 13.0, 52.0, 13.0), (-23.5, -46.6, -3.1, -60.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    there = distances.great_circle_km(*map(F.col, "abcd"))
    back = distances.great_circle_km(*map(F.col, "cdab"))
    got = df.select(there, back).collect()
    assert all(r[0] == r[1] for r in got)
    assert [r[0] for r in got] == [pytest.approx(20015.09, abs=0.01), 0.0, pytest.approx(2689, abs=10), None]


def test_late_delivery_measures_ignore_what_happens_after_the_purchase(spark):
    bought, day = datetime(2023, 5, 1, 9), timedelta(days=1)
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
              "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    lines = spark.createDataFrame([("o", 100.0, 5.0, 20.0), ("o", 300.0, 5.0, 1.0)],
                                  "order_id string, distance_km double, freight_value double, price double")
    customers = spark.createDataFrame([("c", "PX")], "customer_id string, customer_state string")
    payments = spark.createDataFrame([("o", 3)], "order_id string, max_payment_installments int")

    def base(status, delivered):
        orders = spark.createDataFrame([("o", "c", status, bought, delivered, bought + 5 * day)], schema)
        return lateness.late_delivery_base(orders, lines, customers, payments).first().asDict()

    on_time, late, open_order = base("delivered", bought + 5 * day), base("x", bought + 6 * day), base("shipped", None)
    assert [r.pop("is_late") for r in (on_time, late, open_order)] == [0, 1, None]
    assert on_time == late == open_order
    assert (on_time["farthest_km"], on_time["line_count"], on_time["promised_days"]) == (300.0, 2, 5.0)


def test_equal_messages_are_equal_to_the_sentiment_model(spark):
    # Made-up review messages.
    rows = [("a", "Muito  BOM\n", 5), ("b", "muito bom", 0), ("c", " \t", 1), ("d", None, 1), ("e", "\N{THUMBS UP SIGN}", 3)]
    got = sentiment.commented_reviews(spark.createDataFrame(rows, "review_id string, review_comment_message string, review_score int"))
    assert got.where("review_id IN ('a', 'b')").select("text").distinct().count() == 1
    assert {r["review_id"] for r in got.collect()} == {"a", "b", "e"}
