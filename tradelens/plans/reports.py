"""Report jobs: each takes (spark, raw_root) and returns the report as a DataFrame.

The dashboard parameters (date range, states, payment types, keyword,
pattern) are module constants so the scheduled reports are reproducible;
the underlying operators take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import fractional_days
from tradelens.operators import analytics, demand, distances, marts, quality, topk, trends
from tradelens.plans.data import Marketplace
from tradelens.workspace import checkpoint_dir

# Default dashboard filter: purchase dates, buyer states and accepted payment types.
DASHBOARD_START, DASHBOARD_END = "2022-01-01", "2023-06-30"
DASHBOARD_STATES = ("PX", "RQ", "MV")
DASHBOARD_PAYMENT_TYPES = ("credit_card", "debit_card")
# Default explorer filter: purchase dates, inclusive GMV range, categories and states.
EXPLORER_START, EXPLORER_END = "2022-01-01", "2022-12-31"
EXPLORER_GMV = (50.0, 500.0)
EXPLORER_CATEGORIES = ("pantry_reuse", "desk_extra")
EXPLORER_STATES = ("PX", "LT")
# Default catalogue keyword and order-search pattern.
SEARCH_KEYWORD = "Luz"
ORDER_PATTERN = "A0[0-9]F"
# Order measures correlated by the explorer.
CORRELATION_COLUMNS = [
    "order_gmv",
    "order_item_value",
    "order_freight_value",
    "payment_total_value",
    "items_per_order",
    "max_payment_installments",
    "review_score",
    "delivery_days",
]


def _m(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace(spark, root)


def _dashboard_orders(m: Marketplace) -> DataFrame:
    return analytics.filter_orders(
        m.master,
        DASHBOARD_START,
        DASHBOARD_END,
        states=DASHBOARD_STATES,
        payment_types=DASHBOARD_PAYMENT_TYPES,
    )


def _explorer_orders(m: Marketplace) -> DataFrame:
    return analytics.filter_orders_by_value(
        m.master, EXPLORER_START, EXPLORER_END, EXPLORER_GMV, EXPLORER_CATEGORIES, EXPLORER_STATES
    )


# ------------------------------------------------------------ silver ----


def clean_orders(spark, root):
    return _m(spark, root).orders


def clean_customers(spark, root):
    return _m(spark, root).customers


def clean_sellers(spark, root):
    return _m(spark, root).sellers


def clean_order_items(spark, root):
    return _m(spark, root).items


def clean_order_payments(spark, root):
    return _m(spark, root).payments


def clean_order_reviews(spark, root):
    return _m(spark, root).reviews


def clean_products(spark, root):
    return _m(spark, root).products


def clean_geolocation(spark, root):
    return _m(spark, root).geolocation


# -------------------------------------------------------------- gold ----


def enrich_items(spark, root):
    return _m(spark, root).enriched_items


def order_item_rollup(spark, root):
    return _m(spark, root).item_rollup


def order_payment_rollup(spark, root):
    return _m(spark, root).payment_rollup


def order_review_rollup(spark, root):
    return _m(spark, root).review_rollup


def zip_centroids(spark, root):
    return marts.zip_centroids(_m(spark, root).raw("geolocation"))


def city_centroids(spark, root):
    return _m(spark, root).city_centroids


def enrich_customer_geo(spark, root):
    return _m(spark, root).customers_geo


def master_orders(spark, root):
    return _m(spark, root).master


def customer_summary(spark, root):
    return _m(spark, root).customer_summary


def rfm_delivered(spark, root):
    return _m(spark, root).rfm_delivered


def rfm_all_orders(spark, root):
    m = _m(spark, root)
    return marts.rfm_all_orders(m.master, m.anchor)


def customer_behavior(spark, root):
    return marts.customer_behavior(_m(spark, root).master)


def product_summary(spark, root):
    return marts.product_summary(_m(spark, root).enriched_items)


def seller_summary(spark, root):
    return _m(spark, root).seller_summary


def interactions_by_count(spark, root):
    return _m(spark, root).interactions


def interactions_by_spend(spark, root):
    m = _m(spark, root)
    return marts.interactions_by_spend(m.orders, m.customers, m.items)


def baskets(spark, root):
    return _m(spark, root).baskets


def state_flow(spark, root):
    m = _m(spark, root)
    return marts.state_flow(m.orders, m.customers, m.items, m.sellers)


def product_catalog(spark, root):
    return _m(spark, root).catalog


# ------------------------------------------------------------ quality ----


def column_profile(spark, root):
    return quality.column_profile(_m(spark, root).raw_tables())


def table_profile(spark, root):
    return quality.table_profile(_m(spark, root).raw_tables())


def key_profile(spark, root):
    return quality.key_profile(_m(spark, root).raw_tables())


def relationship_profile(spark, root):
    return quality.relationship_profile(_m(spark, root).raw_tables())


def rule_audit(spark, root):
    return quality.rule_audit(_m(spark, root).raw_tables())


def quantile_profile(spark, root):
    return quality.quantile_profile(_m(spark, root).raw_tables())


def timeline_audit(spark, root):
    return quality.timeline_audit(_m(spark, root).raw("shop_orders"))


def join_integrity(spark, root):
    m = _m(spark, root)
    return quality.join_integrity(m.orders, m.master)


def facet_values(spark, root):
    return quality.facet_values(_m(spark, root).master)


def value_ranges(spark, root):
    return analytics.value_ranges(_m(spark, root).master)


# ---------------------------------------------------------- analytics ----


def kpis(spark, root):
    return analytics.kpis(_m(spark, root).master)


def dashboard_monthly_revenue(spark, root):
    """The dashboard: filter orders, then orders and revenue per purchase month."""
    return analytics.monthly_revenue(_dashboard_orders(_m(spark, root)))


def filtered_dashboard_kpis(spark, root):
    return analytics.kpis(_dashboard_orders(_m(spark, root)))


def revenue_trend(spark, root):
    return analytics.revenue_trend(_m(spark, root).master)


def monthly_orders(spark, root):
    return analytics.monthly_orders(_m(spark, root).orders)


def monthly_status(spark, root):
    return analytics.monthly_status(_m(spark, root).orders)


def orders_by_time_part(spark, root):
    return analytics.orders_by_time_part(_m(spark, root).orders)


def status_share(spark, root):
    return analytics.status_share(_m(spark, root).master)


def orders_by_state(spark, root):
    return analytics.orders_by_state(_m(spark, root).master)


def customers_by_state(spark, root):
    return analytics.customers_by_state(_m(spark, root).customers)


def cohort_retention(spark, root):
    m = _m(spark, root)
    return analytics.cohort_retention(m.orders, m.customers)


def sellers_by_state(spark, root):
    m = _m(spark, root)
    return analytics.sellers_by_state(m.sellers, m.seller_summary)


def purchase_frequency(spark, root):
    return analytics.purchase_frequency(_m(spark, root).customer_summary)


def new_vs_returning(spark, root, grain="month"):
    return analytics.new_vs_returning(_m(spark, root).master, grain)


def filtered_new_vs_returning(spark, root):
    return analytics.new_vs_returning(_explorer_orders(_m(spark, root)))


def category_sales(spark, root):
    m = _m(spark, root)
    return analytics.category_sales(m.enriched_items, m.orders)


def category_revenue_trend(spark, root, grain="month"):
    return analytics.category_revenue_trend(_m(spark, root).master, grain)


def payment_mix(spark, root):
    return analytics.payment_mix(_m(spark, root).master)


def payment_type_summary(spark, root):
    return analytics.payment_type_summary(_m(spark, root).payments)


def payment_trend(spark, root, grain="month"):
    m = _m(spark, root)
    return analytics.payment_trend(m.payments, m.orders, grain)


def installment_summary(spark, root):
    m = _m(spark, root)
    return analytics.installment_summary(m.payments, m.orders)


def review_score_distribution(spark, root):
    m = _m(spark, root)
    return analytics.review_score_distribution(m.reviews, m.master)


def review_score_trend(spark, root, grain="month"):
    return analytics.review_score_trend(_m(spark, root).master, grain)


def review_text_coverage(spark, root):
    return analytics.review_text_coverage(_m(spark, root).reviews)


def comment_length_buckets(spark, root):
    return analytics.comment_length_buckets(_m(spark, root).reviews)


def delivery_intervals(spark, root):
    return analytics.delivery_intervals(_m(spark, root).orders)


def delivery_medians(spark, root):
    return analytics.delivery_medians(analytics.delivery_intervals(_m(spark, root).orders))


def delay_distribution(spark, root):
    return analytics.delay_distribution(analytics.delivery_intervals(_m(spark, root).orders))


def delivery_by_state(spark, root):
    return analytics.delivery_by_state(_m(spark, root).master)


def delivery_by_state_sellers(spark, root):
    m = _m(spark, root)
    return analytics.delivery_by_state_sellers(m.orders, m.items, m.sellers)


def seller_scorecard(spark, root):
    m = _m(spark, root)
    return analytics.seller_scorecard(m.orders, m.items, m.review_rollup)


def payment_reconciliation(spark, root):
    m = _m(spark, root)
    return analytics.payment_reconciliation(m.orders, m.item_rollup, m.payment_rollup)


def freight_by_distance(spark, root):
    """How freight cost and delivery time grow with the distance between seller and buyer."""
    m = _m(spark, root)
    return distances.freight_by_distance(
        distances.line_distances(m.items, m.orders, m.customers_geo, m.sellers, m.city_centroids))


def forecast_category_demand(spark, root):
    """Items each category will sell in the next three months, with a test on the last three known ones."""
    m = _m(spark, root)
    # Written once: the forecast reads the monthly counts several times.
    checkpoint_dir(spark)
    return demand.forecast_demand(demand.monthly_demand(m.enriched_items, m.orders).checkpoint())


def explorer_trends(spark, root):
    """Sales by category, new and returning buyers, payment types and review scores per day, week and month."""
    m = _m(spark, root)
    return trends.explorer_trends(m.master, m.payments, m.orders)


def value_histograms(spark, root):
    return analytics.value_histograms(_m(spark, root).master)


def order_size_buckets(spark, root):
    return analytics.order_size_buckets(_m(spark, root).item_rollup)


def order_value_summary(spark, root):
    return analytics.order_value_summary(_m(spark, root).item_rollup)


def basket_size_profile(spark, root):
    return analytics.basket_size_profile(_m(spark, root).baskets)


def filter_orders_by_value(spark, root):
    return _explorer_orders(_m(spark, root)).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", "customer_state", "order_gmv", "category_set"
    )


def order_time_features(spark, root):
    return analytics.order_time_features(_m(spark, root).master)


def correlation_matrix(spark, root):
    days = fractional_days("order_purchase_timestamp", "order_delivered_customer_date")
    measures = _m(spark, root).master.withColumn("delivery_days", days)
    return analytics.correlation_matrix(measures, CORRELATION_COLUMNS)


# -------------------------------------------------------------- top-k ----


def recent_orders(spark, root):
    return topk.recent_orders(_m(spark, root).master, 2000)


def top_categories(spark, root):
    return topk.top_categories(_m(spark, root).master, 10)


def category_extremes(spark, root):
    return topk.category_extremes(_m(spark, root).master, 10)


def purchase_history(spark, root):
    m = _m(spark, root)
    return topk.purchase_history(m.interactions, m.catalog, 50)


def search_products(spark, root):
    return topk.search_products(_m(spark, root).catalog, SEARCH_KEYWORD, 30)


def search_orders(spark, root):
    return topk.search_orders(_m(spark, root).master, ORDER_PATTERN)
