"""On tables with NULLs, repeated rows and repeated keys, every keyed output stays unique on its key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens.plans import recommending, reports

KEYS = {
    reports.clean_orders: ["order_id"],
    reports.clean_customers: ["customer_id"],
    reports.clean_sellers: ["seller_id"],
    reports.clean_order_items: ["order_id", "order_item_id"],
    reports.clean_order_payments: ["order_id", "payment_sequential"],
    reports.clean_order_reviews: ["review_id"],
    reports.clean_products: ["product_id"],
    reports.enrich_items: ["order_id", "order_item_id"],
    reports.order_item_rollup: ["order_id"],
    reports.order_payment_rollup: ["order_id"],
    reports.order_review_rollup: ["order_id"],
    reports.zip_centroids: ["geolocation_zip_code_prefix"],
    reports.enrich_customer_geo: ["customer_id"],
    reports.master_orders: ["order_id"],
    reports.customer_summary: ["customer_unique_id"],
    reports.rfm_delivered: ["customer_unique_id"],
    reports.customer_behavior: ["customer_unique_id"],
    reports.seller_summary: ["seller_id", "seller_state"],
    reports.interactions_by_count: ["customer_unique_id", "product_id"],
    reports.baskets: ["order_id"],
    reports.state_flow: ["customer_state", "seller_state"],
    reports.product_catalog: ["product_id"],
    reports.revenue_trend: ["grain", "period"],
    reports.delivery_by_state: ["customer_state"],
    reports.purchase_history: ["customer_unique_id", "rank"],
    reports.recent_orders: ["order_id"],
    recommending.bought_together: ["product_id", "rank"],
    recommending.recommend_from_history: ["customer_unique_id", "rank"],
}


@pytest.mark.parametrize("job", list(KEYS), ids=lambda j: j.__name__)
def test_key_is_unique(spark, odd, job):
    df = job(spark, odd)
    keys = KEYS[job]
    dupes = df.groupBy(*[F.col(k) for k in keys]).count().where(F.col("count") > 1).count()
    assert dupes == 0


def test_fact_table_covers_every_order(spark, odd):
    m = reports.master_orders(spark, odd)
    raw = spark.read.parquet(f"{odd}/shop_orders.parquet").select("order_id").distinct().count()
    assert m.count() == raw
