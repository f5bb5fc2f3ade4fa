"""``Marketplace``: the lazily-built tables of one raw-data root.

Each property composes the operators into a logical plan once per instance
and hands back the same ``DataFrame`` on later use, so a job that needs the
fact table and the clean lines builds each plan a single time.  Nothing is
cached in memory: the plans stay lazy and Spark reads only the columns and
rows each final query needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import clean, marts
from tradelens.schemas import RAW_TABLES
from tradelens.sources.raw import read_raw_table


class Marketplace:
    def __init__(self, spark: SparkSession, root: str, overrides: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self._raw: dict[str, DataFrame] = {}
        # Period labels, hours and calendar days are defined in UTC.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    # raw --------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw_table(self.spark, self.root, name, self.overrides)
        return self._raw[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in RAW_TABLES}

    # silver -----------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.raw("shop_orders"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw("customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return clean.clean_sellers(self.raw("sellers"))

    @cached_property
    def items(self) -> DataFrame:
        return clean.clean_order_items(self.raw("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return clean.clean_order_payments(self.raw("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return clean.clean_order_reviews(self.raw("order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw("products"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return clean.clean_geolocation(self.raw("geolocation"))

    @cached_property
    def translation(self) -> DataFrame:
        return clean.clean_category_translation(self.raw("category_translation"))

    def silver(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders,
            "customers": self.customers,
            "order_items": self.items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
            "products": self.products,
            "sellers": self.sellers,
            "geolocation": self.geolocation,
            "category_translation": self.translation,
        }

    # gold -------------------------------------------------------------
    @cached_property
    def enriched_items(self) -> DataFrame:
        return marts.enrich_items(self.items, self.products, self.translation, self.sellers)

    @cached_property
    def item_rollup(self) -> DataFrame:
        return marts.order_item_rollup(self.enriched_items)

    @cached_property
    def payment_rollup(self) -> DataFrame:
        return marts.order_payment_rollup(self.payments)

    @cached_property
    def review_rollup(self) -> DataFrame:
        return marts.order_review_rollup(self.reviews)

    @cached_property
    def city_centroids(self) -> DataFrame:
        return marts.city_centroids(self.geolocation)

    @cached_property
    def customers_geo(self) -> DataFrame:
        return marts.enrich_customer_geo(self.customers, self.city_centroids)

    @cached_property
    def master(self) -> DataFrame:
        return marts.master_orders(
            self.orders, self.customers_geo, self.item_rollup, self.payment_rollup, self.review_rollup
        )

    @cached_property
    def anchor(self):
        """Newest purchase time over all orders: the recency anchor."""
        return marts.latest_purchase(self.orders)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.master, self.anchor)

    @cached_property
    def rfm_delivered(self) -> DataFrame:
        return marts.rfm_delivered(self.master, self.anchor)

    @cached_property
    def catalog(self) -> DataFrame:
        return marts.product_catalog(self.products, self.items)

    @cached_property
    def interactions(self) -> DataFrame:
        return marts.interactions_by_count(self.orders, self.customers, self.items)

    @cached_property
    def baskets(self) -> DataFrame:
        return marts.baskets(self.items)

    @cached_property
    def seller_summary(self) -> DataFrame:
        return marts.seller_summary(self.enriched_items, self.orders, self.customers)

    @cached_property
    def classification_base(self) -> DataFrame:
        return marts.classification_base(self.master)

    @cached_property
    def regression_base(self) -> DataFrame:
        return marts.regression_base(self.master)

    @cached_property
    def clustering_base(self) -> DataFrame:
        return marts.clustering_base(self.master, self.anchor)
