"""Incremental refresh of the order fact table as raw batches arrive.

Raw batches are kept per table in folders named by batch id (a replayed
batch overwrites its own folder).  Only the orders a batch touches - by its
orders, lines, payments and reviews, and the orders of its customers - are
rebuilt from everything received so far; the new fact-table version is the
previous version minus those orders plus the rebuilt rows.  Rebuilding the
same batch twice gives the same rows, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import clean
from tradelens.plans.data import Marketplace
from tradelens.schemas import RAW_TABLES

UPSERT_COLUMNS = ["order_id", "customer_unique_id", "order_status", "order_gmv", "payment_total_value", "review_score"]
ORDER_KEYED = ("shop_orders", "order_items", "order_payments", "order_reviews")


class MasterStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/master")
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame(
                [], "order_id string, customer_unique_id string, order_status string, order_gmv double, "
                    "payment_total_value double, review_score int")
        return self.spark.read.parquet(f"{self.path}/master/v={vs[-1]}")

    def raw(self, table: str) -> str:
        return f"{self.path}/raw/{table}"

    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> DataFrame:
        """Land a raw batch, rebuild the orders it touches and write the next fact-table version."""
        for table in RAW_TABLES:
            if table in batch:
                batch[table].write.mode("overwrite").parquet(f"{self.raw(table)}/batch_id={batch_id}")
        m = Marketplace(self.spark, self.path, overrides={t: self.raw(t) for t in RAW_TABLES})
        touched = None
        for table in ORDER_KEYED:
            if table in batch:
                ids = batch[table].select("order_id")
                touched = ids if touched is None else touched.unionByName(ids)
        if "customers" in batch:
            ids = m.raw("shop_orders").join(batch["customers"].select("customer_id"), "customer_id", "left_semi").select(
                "order_id")
            touched = ids if touched is None else touched.unionByName(ids)
        if "order_reviews" in batch:
            # A re-issued review can move to another order: the order that held it before is touched too.
            moved = m.raw("order_reviews").join(
                batch["order_reviews"].select("review_id").distinct(), "review_id", "left_semi"
            ).select("order_id")
            touched = moved if touched is None else touched.unionByName(moved)
        if touched is None:
            return self.current()
        touched = touched.where(F.col("order_id").isNotNull()).distinct()
        # Rebuild only the touched orders: restrict every order-keyed input before the marts.
        m.orders = clean.clean_orders(m.raw("shop_orders").join(touched, "order_id", "left_semi"))
        m.items = clean.clean_order_items(m.raw("order_items").join(touched, "order_id", "left_semi"))
        m.payments = clean.clean_order_payments(m.raw("order_payments").join(touched, "order_id", "left_semi"))
        review_ids = m.raw("order_reviews").join(touched, "order_id", "left_semi").select("review_id").distinct()
        m.reviews = clean.clean_order_reviews(m.raw("order_reviews").join(review_ids, "review_id", "left_semi"))
        rebuilt = m.master.select(*UPSERT_COLUMNS)
        kept = self.current().join(touched, "order_id", "left_anti")
        nxt = (self.versions() or [0])[-1] + 1
        kept.unionByName(rebuilt).write.mode("overwrite").parquet(f"{self.path}/master/v={nxt}")
        return self.current()
