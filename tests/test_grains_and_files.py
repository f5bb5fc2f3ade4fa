"""Period grains, histogram edges, landing files and dataset round trips on small made-up rows."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tradelens.functions.quantiles import exact_quantiles_disc
from tradelens.operators import clean, splits
from tradelens.plans import build
from tradelens.sources import raw, sinks


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("o1", "p1", datetime(2022, 1, 3, 9), 10.0, 5, ["toys"], "boleto"),
        ("o2", "p1", datetime(2022, 1, 5, 9), 20.0, 3, ["toys", "books"], "boleto"),
        ("o3", "p1", datetime(2022, 1, 10, 9), 30.0, None, ["books"], "voucher"),
        ("o4", "p2", None, 40.0, 1, ["toys"], "not_defined"),
    ]
    return spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_purchase_timestamp timestamp, "
                                       "order_gmv double, review_score int, category_set array<string>, payment_type string")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_quantiles_are_values_of_the_data(spark):
    values = sorted(0.1 * i * i for i in range(500))
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantiles_disc(df, "v", [0.1, 0.5, 0.93], buckets=7)[1] == [values[49], values[249], values[464]]


def test_every_known_landing_file_is_ingested(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    sellers = spark.read.parquet(f"{sf0001}/sellers.parquet")
    for name in ("a", "b"):
        sellers.write.parquet(f"{folder}/{name}.parquet")
    spark.range(3).write.parquet(f"{folder}/other.parquet")
    files = {n: f"{folder}/{n}" for n in ("a.parquet", "b.parquet", "other.parquet")}
    routed = rows_of(build.route_landing_files(spark, folder, files).na.fill("none"))
    assert routed == [("a.parquet", "sellers"), ("b.parquet", "sellers"), ("other.parquet", "none")]
    assert build.Warehouse(spark, folder).read("bronze", "sellers").count() == 2 * sellers.count()


def test_datasets_written_and_scanned_again(spark, orders):
    folder = tempfile.mkdtemp(prefix="layer-")
    twice = orders.unionByName(orders)
    assert clean.dedup_rows(twice).count() == 4
    sinks.write_layer({"orders": twice}, folder)
    assert raw.scan_dataset(spark, folder, "orders").count() == 8
    assert raw.scan_dataset(spark, folder, "missing", required=False) is None
    with pytest.raises(raw.MissingInputError):
        raw.scan_dataset(spark, folder, "missing")
    parts = [orders.where(F.col("order_id") == o) for o in ("o1", "o2")]
    assert splits.union_splits(*parts).count() == 2
    orders.select("order_id", "order_gmv").write.option("header", True).csv(os.path.join(folder, "csv"))
    assert dict(raw.scan_csv_inferred(spark, os.path.join(folder, "csv")).dtypes)["order_gmv"] == "double"
