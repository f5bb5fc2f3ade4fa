"""Stored results follow the data, and new reports match small known cases."""

import os
import shutil

from pyspark.sql import functions as F

from tradelens.operators import quality
from tradelens.plans import build, modeling
from tradelens.schemas import RAW_TABLES


def test_new_files_under_the_same_root_give_new_results(spark, sf0001, sf001, tmp_path):
    def copy(source):
        for name in RAW_TABLES:
            shutil.copyfile(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    copy(sf0001)
    before = modeling.split_by_time(spark, str(tmp_path)).count()
    assert modeling.split_by_time(spark, str(tmp_path)).count() == before
    copy(sf001)
    spark.catalog.clearCache()
    assert modeling.split_by_time(spark, str(tmp_path)).count() == modeling.split_by_time(spark, sf001).count() > before


def test_audit_shows_repeated_keys_and_missing_labels(spark, sf0001):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), (None, 3)], "k string, v int")
    row = quality.contract_audit({"x": (df, ["k"], "v"), "empty": (df.where("false"), ["k"], "v")}).collect()
    assert [tuple(r) for r in row] == [("x", 4, 2, 0.25), ("empty", 0, 0, 0.0)]
    audit = build.contract_audit(spark, sf0001)
    assert audit.count() == 5 and audit.where(F.col("row_count") != F.col("distinct_key_count")).count() == 0
