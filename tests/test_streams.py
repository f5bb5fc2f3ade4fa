"""Tables that streams keep: one row per key after restarts, late rows and replays."""

from datetime import datetime, timedelta

import pytest

from tradelens.operators.clean import clean_order_reviews
from tradelens.schemas import RAW_SCHEMAS
from tradelens.streaming import keyed_table, revenue, reviews

START = datetime(2022, 1, 1)


def answer(review, order, hours, score=4):
    """A made-up review row, answered so many hours after the start."""
    at = (START + timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    return (review, order, score, None, None, "2022-01-01 00:00:00", at)


BATCHES = [
    [answer(f"r{i}", f"o{i}", i) for i in range(60)] + [answer("late", "new", 90)],
    [answer(f"r{i}", f"p{i}", 30) for i in range(60)] + [answer("late", "old", 5)],
    [answer("r1", "o1", 1, 9), answer("r70", "o70", 1), ("bad", "o", 3, None, None, "N/A", None)],
]


def test_reviews_table_after_a_restart(spark, tmp_path):
    source, table, seen = f"{tmp_path}/in", f"{tmp_path}/table", []
    for rows in BATCHES:
        spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"]).coalesce(1).write.mode("append").parquet(source)
        seen += rows
        got = reviews.review_latest(spark, source, table, f"{tmp_path}/progress")
        want = clean_order_reviews(spark.createDataFrame(seen, RAW_SCHEMAS["order_reviews"])).select(*got.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        stored = spark.read.parquet(table)
        assert stored.count() == stored.select("review_id").distinct().count()


def test_a_batch_stopped_half_way_is_made_good(spark, tmp_path):
    table, newest = f"{tmp_path}/table", keyed_table.newest("v")
    rows = lambda n, v: spark.createDataFrame([(i, v) for i in range(n)], "k long, v int")
    keyed_table.merge_batch(rows(50, 1), "first", table, "k", newest)
    keyed_table.merge_batch(rows(80, 2), "second", table, "k", newest)
    # As after a stop: one part of the table is gone, and the batch comes again.
    (lost := next(tmp_path.glob("table/_part=*"))).rename(tmp_path / "lost")
    assert spark.read.parquet(table).count() < 80 and not lost.exists()
    keyed_table.merge_batch(rows(80, 2), "second", table, "k", lambda *_: pytest.fail("merged with half a table"))
    keyed_table.merge_batch(rows(3, 0), "third", table, "k", newest)
    assert sorted(map(tuple, spark.read.parquet(table).select("k", "v").collect())) == [(i, 2) for i in range(80)]


def test_monthly_revenue_with_late_orders_lines_and_repeats(spark, tmp_path):
    order = lambda o, at: (o, "c", "delivered", at, None, None, None, None)
    item = lambda o, n, price, freight: (o, n, "p", "s", None, price, freight)
    feb = START + timedelta(days=40)
    steps = [
        ([order("a", START), order("b", feb)], [item("a", 1, 10.0, 1.0), item("late", 1, 7.0, 0.0)],
         {"2022-01": (1, 11.0), "2022-02": (1, 0.0)}),
        ([order("late", START), order("none", None)], [item("a", 2, 5.0, -1.0), item("a", 1, 10.0, 1.0), item("b", 1, 0.0, 4.0)],
         {"2022-01": (2, 23.0), "2022-02": (1, 0.0)}),
        ([order("c", feb)], [item("b", 2, 3.0, 2.0), item("none", 1, 9.0, 9.0)], {"2022-01": (2, 23.0), "2022-02": (2, 9.0)}),
    ]
    for orders, items, want in steps:
        for name, rows in (("shop_orders", orders), ("order_items", items)):
            spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        got = revenue.monthly_revenue_stream(spark, f"{tmp_path}/shop_orders", f"{tmp_path}/order_items", f"{tmp_path}/run")
        assert {r["month"]: (r["order_count"], round(r["gmv"], 6)) for r in got.collect()} == want


def test_revenue_stream_opens_no_more_parts_than_tasks_run_at_once(spark, tmp_path):
    rows = {"shop_orders": [("a", "c", "delivered", START, None, None, None, None)], "order_items": [("a", 1, "p", "s", None, 2.0, 1.0)]}
    for name, row in rows.items():
        spark.createDataFrame(row, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    usual = spark.conf.get(keyed_table.PARTITIONS_CONF)
    spark.conf.set(keyed_table.PARTITIONS_CONF, 40)
    try:
        got = revenue.monthly_revenue_stream(spark, f"{tmp_path}/shop_orders", f"{tmp_path}/order_items", f"{tmp_path}/run")
        assert list(map(tuple, got.collect())) == [("2022-01", 1, 3.0)]
        assert spark.conf.get(keyed_table.PARTITIONS_CONF) == "40"
    finally:
        spark.conf.set(keyed_table.PARTITIONS_CONF, usual)
    parts = [p for p in (tmp_path / "run/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
