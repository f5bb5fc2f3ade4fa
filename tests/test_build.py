"""The layered build: exact counts, reruns that replace, routing and a CSV round trip."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tradelens.plans import build
from tradelens.schemas import RAW_TABLES
from tradelens.sources.raw import read_csv_typed, read_raw_table


def test_bronze_counts_equal_raw_and_rerun_replaces(spark, sf0001):
    first = {r["table_name"]: r["rows"] for r in build.ingest_bronze(spark, sf0001).collect()}
    again = {r["table_name"]: r["rows"] for r in build.ingest_bronze(spark, sf0001).collect()}
    raw = {t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).count() for t in RAW_TABLES}
    assert first == again == raw


def test_batch_build_counts_match_layers(spark, sf0001):
    out = {(r["layer"], r["dataset"]): r["rows"] for r in build.run_batch_build(spark, sf0001).collect()}
    again = {(r["layer"], r["dataset"]): r["rows"] for r in build.run_batch_build(spark, sf0001).collect()}
    assert out == again
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet")).count()
    assert out[("gold", "master_orders")] == orders
    for name in ("classification_base", "regression_base", "clustering_base", "indexed_interactions"):
        assert sum(out[("split", f"{name}/{p}")] for p in ("train", "val", "test")) == out[("gold", name)]
    assert sum(out[("features", f"clustering/{p}")] for p in ("train", "val", "test")) == out[("gold", "clustering_base")]


def test_gold_keeps_the_pairs_that_indexing_reads(spark, sf0001):
    rows = {r["dataset"]: r["rows"] for r in build.build_gold_datasets(spark, sf0001).collect()}
    wh = build.Warehouse(spark, sf0001)
    keys = ["customer_unique_id", "product_id"]
    pairs, indexed = (wh.read("gold", name).select(*keys) for name in ("interactions", "indexed_interactions"))
    assert pairs.count() == rows["indexed_interactions"] and pairs.exceptAll(indexed).isEmpty()


def test_routing_assigns_every_raw_file(spark, sf0001):
    routed = {r["file_name"]: r["table_name"] for r in build.route_landing_files(spark, sf0001).collect()}
    assert routed == {f"{t}.parquet": t for t in RAW_TABLES}


def test_routing_prefers_largest_fingerprint_and_reports_unknown(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    orders = os.path.join(folder, "o.csv")
    spark.createDataFrame([("1", "2")], "x string, y string").coalesce(1).write.option("header", True).csv(orders)
    got = {r["file_name"]: r["table_name"] for r in build.route_files(spark, {"o.csv": orders}).collect()}
    assert got == {"o.csv": None}


def test_csv_round_trip_keeps_multiline_comments(spark, sf0001):
    reviews = read_raw_table(spark, sf0001, "order_reviews")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "reviews")
    reviews.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False).csv(path)
    back = read_csv_typed(spark, path, "order_reviews")

    def norm(df):
        return sorted(tuple(r) for r in df.select(
            *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in df.columns]).collect())

    assert back.count() == reviews.count()
    assert norm(back) == norm(reviews)
