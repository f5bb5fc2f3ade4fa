"""The batch build: raw -> bronze -> silver -> gold -> splits -> features.

Each stage reads what the previous stage wrote (not the in-memory plan), so
a failed stage leaves the earlier layers intact and a rerun overwrites
rather than appends.  Layers live under ``{output root}/warehouse/{key}``.
"""

from __future__ import annotations

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelens.operators import clean, features, marts, quality, splits
from tradelens.operators.features import CLASSIFICATION_NUMERICS, CLUSTERING_NUMERICS, REGRESSION_NUMERICS
from tradelens.plans.data import Marketplace
from tradelens.schemas import RAW_SCHEMAS, RAW_TABLES
from tradelens.sources.model_store import exists
from tradelens.sources.raw import ingest_csv, read_raw_table
from tradelens.sources.sinks import write_dataset
from tradelens.workspace import output_path

SILVER_CLEANERS = {
    "shop_orders": clean.clean_orders,
    "customers": clean.clean_customers,
    "order_items": clean.clean_order_items,
    "order_payments": clean.clean_order_payments,
    "order_reviews": clean.clean_order_reviews,
    "products": clean.clean_products,
    "sellers": clean.clean_sellers,
    "geolocation": clean.clean_geolocation,
    "category_translation": clean.clean_category_translation,
}
GOLD_DATASETS = ("classification_base", "regression_base", "clustering_base", "indexed_interactions", "baskets")


class Warehouse:
    """Layered datasets of one raw-data root."""

    def __init__(self, spark: SparkSession, root: str, overrides=None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        key = hashlib.sha1(root.encode()).hexdigest()[:16]
        self.base = output_path(spark, "warehouse", key)

    def layer(self, name: str, dataset: str) -> str:
        return f"{self.base}/{name}/{dataset}"

    def read(self, name: str, dataset: str) -> DataFrame:
        return self.spark.read.parquet(self.layer(name, dataset))


class SilverMarketplace(Marketplace):
    """A ``Marketplace`` whose clean tables are the written silver datasets."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.wh = wh

    @cached_property
    def orders(self):
        return self.wh.read("silver", "shop_orders")

    @cached_property
    def customers(self):
        return self.wh.read("silver", "customers")

    @cached_property
    def sellers(self):
        return self.wh.read("silver", "sellers")

    @cached_property
    def items(self):
        return self.wh.read("silver", "order_items")

    @cached_property
    def payments(self):
        return self.wh.read("silver", "order_payments")

    @cached_property
    def reviews(self):
        return self.wh.read("silver", "order_reviews")

    @cached_property
    def products(self):
        return self.wh.read("silver", "products")

    @cached_property
    def geolocation(self):
        return self.wh.read("silver", "geolocation")

    @cached_property
    def translation(self):
        return self.wh.read("silver", "category_translation")


# ------------------------------------------------------------- stages ----


def ingest(wh: Warehouse) -> dict[str, int]:
    """Read every raw table with its declared schema and land it unchanged as bronze."""
    return {
        name: write_dataset(read_raw_table(wh.spark, wh.root, name, wh.overrides), wh.layer("bronze", name))
        for name in RAW_TABLES
    }


def silver(wh: Warehouse) -> dict[str, tuple[int, int]]:
    out = {}
    for name in RAW_TABLES:
        bronze = wh.read("bronze", name)
        rows_in = bronze.count()
        rows_out = write_dataset(SILVER_CLEANERS[name](bronze), wh.layer("silver", name))
        out[name] = (rows_in, rows_out)
    return out


def master(wh: Warehouse) -> int:
    m = SilverMarketplace(wh)
    rows = write_dataset(m.master, wh.layer("gold", "master_orders"))
    written = wh.read("gold", "master_orders")
    distinct = written.select("order_id").distinct().count()
    orders = m.orders.count()
    if not (rows == distinct == orders):
        raise RuntimeError(f"master_orders has {rows} rows for {distinct} distinct of {orders} orders")
    return rows


def gold(wh: Warehouse) -> dict[str, int]:
    m = SilverMarketplace(wh)
    m.master = wh.read("gold", "master_orders")  # build on the written fact table
    # Both mappings and the result read the pairs, so they are written once.
    write_dataset(m.interactions, wh.layer("gold", "interactions"))
    indexed, users, items = marts.indexed_interactions(wh.read("gold", "interactions"))
    write_dataset(users, wh.layer("gold", "user_index"))
    write_dataset(items, wh.layer("gold", "item_index"))
    datasets = {
        "classification_base": m.classification_base,
        "regression_base": m.regression_base,
        "clustering_base": m.clustering_base,
        "indexed_interactions": indexed,
        "baskets": m.baskets,
    }
    return {name: write_dataset(df, wh.layer("gold", name)) for name, df in datasets.items()}


def split(wh: Warehouse) -> dict[tuple[str, str], int]:
    rules = {
        "classification_base": lambda df: splits.split_by_time(df),
        "regression_base": lambda df: splits.split_by_time(df),
        "clustering_base": lambda df: splits.split_by_hash(df, F.col("customer_unique_id")),
        "indexed_interactions": lambda df: splits.split_by_hash(df, splits.interaction_key()),
    }
    out = {}
    for name, rule in rules.items():
        labelled = wh.layer("split", f"{name}__labelled")
        write_dataset(rule(wh.read("gold", name)), labelled)
        parts = wh.spark.read.parquet(labelled)
        for part in ("train", "val", "test"):
            out[(name, part)] = write_dataset(
                parts.where(F.col("split") == part).drop("split"), wh.layer("split", f"{name}/{part}")
            )
    return out


FEATURE_SPECS = {
    "classification": ("classification_base", CLASSIFICATION_NUMERICS, "is_low_review", "order_id",
                       features.classification_pipeline),
    "regression": ("regression_base", REGRESSION_NUMERICS, "order_gmv", "order_id", features.regression_pipeline),
    "clustering": ("clustering_base", CLUSTERING_NUMERICS, None, "customer_unique_id", features.clustering_pipeline),
}


def feature_sets(wh: Warehouse) -> dict[tuple[str, str], int]:
    out = {}
    for name, (source, numerics, label, key, pipeline) in FEATURE_SPECS.items():
        parts = {p: features.prepare(wh.read("split", f"{source}/{p}"), numerics, label) for p in ("train", "val", "test")}
        model = pipeline().fit(parts["train"])
        model.write().overwrite().save(wh.layer("models", f"features_{name}"))
        cols = [key, "features"] + (["label"] if label else [])
        for p, df in parts.items():
            out[(name, p)] = write_dataset(model.transform(df).select(*cols), wh.layer("features", f"{name}/{p}"))
    return out


# --------------------------------------------------------------- jobs ----


def ingest_bronze(spark, root):
    counts = ingest(Warehouse(spark, root))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows long")


def ingest_csv_files(spark, folder, files: dict[str, str] | None = None):
    """Land the raw tables from CSV files as an all-text bronze layer, and report what each column holds.

    ``files`` may give the path of single tables; the others are ``{table}.csv`` in ``folder``.
    """
    bronze = ingest_csv(spark, folder, lambda name: Warehouse(spark, folder).layer("bronze", name), files)
    texts = {name: {f.name for f in schema if isinstance(f.dataType, StringType)} for name, schema in RAW_SCHEMAS.items()}
    return reduce(DataFrame.unionByName, (
        quality.text_profile(df, texts[name]).select(F.lit(name).alias("table_name"), "*") for name, df in bronze.items()))


def build_silver(spark, root):
    wh = Warehouse(spark, root)
    ingest(wh)
    counts = silver(wh)
    return spark.createDataFrame([(n, a, b) for n, (a, b) in counts.items()],
                                 "table_name string, rows_in long, rows_out long")


def build_master_orders(spark, root):
    """Writes the fact table (checking one row per order) and returns it as written."""
    wh = Warehouse(spark, root)
    ingest(wh)
    silver(wh)
    master(wh)
    return wh.read("gold", "master_orders")


def build_gold_datasets(spark, root):
    wh = Warehouse(spark, root)
    ingest(wh)
    silver(wh)
    master(wh)
    return spark.createDataFrame(list(gold(wh).items()), "dataset string, rows long")


#: Key and critical column of each model dataset.
GOLD_CONTRACTS = {
    "classification_base": (["order_id"], "is_low_review"),
    "regression_base": (["order_id"], "order_gmv"),
    "clustering_base": (["customer_unique_id"], "monetary_value"),
    "indexed_interactions": (["customer_unique_id", "product_id"], "rating"),
    "baskets": (["order_id"], "items"),
}


def contract_audit(spark, root):
    """Grain and label of the model datasets as they are stored; they are built only if one is absent."""
    wh = Warehouse(spark, root)
    if not all(exists(spark, wh.layer("gold", name) + "/_SUCCESS") for name in GOLD_CONTRACTS):
        build_gold_datasets(spark, root)
    return quality.contract_audit({n: (wh.read("gold", n), *c) for n, c in GOLD_CONTRACTS.items()})


def split_gold_datasets(spark, root):
    wh = Warehouse(spark, root)
    ingest(wh)
    silver(wh)
    master(wh)
    gold(wh)
    return spark.createDataFrame([(d, s, n) for (d, s), n in split(wh).items()],
                                 "dataset string, split string, rows long")


def run_batch_build(spark, root):
    """The whole build from an empty or existing output root; one row per written dataset."""
    wh = Warehouse(spark, root)
    rows = [("bronze", n, c) for n, c in ingest(wh).items()]
    rows += [("silver", n, c) for n, (_, c) in silver(wh).items()]
    rows.append(("gold", "master_orders", master(wh)))
    rows += [("gold", n, c) for n, c in gold(wh).items()]
    rows += [("split", f"{d}/{s}", c) for (d, s), c in split(wh).items()]
    rows += [("features", f"{d}/{s}", c) for (d, s), c in feature_sets(wh).items()]
    return spark.createDataFrame(rows, "layer string, dataset string, rows long")


# ------------------------------------------------------- landing files ----


def _file_columns(spark: SparkSession, path: str) -> list[str]:
    if path.endswith(".csv"):
        return spark.read.option("header", True).csv(path).columns
    return spark.read.parquet(path).columns


def route_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Assign each landing file (name -> path) to the raw table whose fingerprint it covers.

    Column names are trimmed and lower-cased; a file matches a table when it
    holds every fingerprint column; the largest fingerprint wins, ties to the
    table listed first.  Matching is an equi-join on column names.
    """
    header_rows = [(name, c.strip().lower()) for name, path in files.items() for c in _file_columns(spark, path)]
    headers = spark.createDataFrame(header_rows, "file_name string, col string").distinct()
    prints = spark.createDataFrame(
        [(t, i, len(RAW_SCHEMAS[t].fields), f.name.lower()) for i, t in enumerate(RAW_TABLES) for f in RAW_SCHEMAS[t].fields],
        "table_name string, table_order int, width int, col string",
    )
    matched = (
        headers.join(prints, "col")
        .groupBy("file_name", "table_name", "table_order", "width")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == F.col("width"))
        .groupBy("file_name")
        .agg(F.max_by("table_name", F.struct(F.col("width"), -F.col("table_order"))).alias("table_name"))
    )
    names = spark.createDataFrame([(n,) for n in files], "file_name string")
    return names.join(matched, "file_name", "left")


def ingest_files(wh: Warehouse, files: dict[str, list[str]]) -> dict[str, int]:
    """Land all files of each table together as its bronze; tables without a file keep what they have."""
    counts = {}
    for name, paths in files.items():
        parts = [read_raw_table(wh.spark, wh.root, name, {name: path}) for path in paths]
        counts[name] = write_dataset(reduce(DataFrame.unionByName, parts), wh.layer("bronze", name))
    return counts


def route_landing_files(spark, root, files: dict[str, str] | None = None):
    """Route landing files (name -> path) and ingest every file that fits a table.

    Without ``files``, the raw table files of ``root`` are taken.  A file that
    fits no table is reported with a NULL table and holds up no other.
    """
    files = files or {f"{n}.parquet": f"{root.rstrip('/')}/{n}.parquet" for n in RAW_TABLES}
    routed = route_files(spark, files)
    by_table: dict[str, list[str]] = {}
    for row in routed.where("table_name is not null").orderBy("file_name").collect():
        by_table.setdefault(row["table_name"], []).append(files[row["file_name"]])
    ingest_files(Warehouse(spark, root), by_table)
    return routed
