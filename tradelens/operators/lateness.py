"""Orders as they look when they are placed, and whether they came after the promised date."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import fractional_days
from tradelens.operators.features import tabular_pipeline

MEASURES = ["promised_days", "farthest_km", "line_count", "freight_value", "item_value", "installments", "purchase_hour"]


def late_delivery_base(orders: DataFrame, lines: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per dated order: ``is_late`` (NULL without delivery) and measures known at the purchase.

    ``lines`` carry ``distance_km``.  Status, approval, carrier, delivery and review
    play no part in the measures.
    """
    per_order = lines.groupBy("order_id").agg(
        F.max("distance_km").alias("farthest_km"), F.count(F.lit(1)).alias("line_count"),
        F.sum("freight_value").alias("freight_value"), F.sum("price").alias("item_value"))
    paid = payments.select("order_id", F.col("max_payment_installments").alias("installments"))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    known = F.col("order_delivered_customer_date").isNotNull()
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(per_order, "order_id", "left").join(paid, "order_id", "left")
        .select("order_id", "order_purchase_timestamp", "customer_state",
                F.when(known, F.coalesce(late, F.lit(False)).cast("int")).alias("is_late"),
                fractional_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days"),
                F.hour("order_purchase_timestamp").alias("purchase_hour"),
                "farthest_km", F.coalesce("line_count", F.lit(0)).alias("line_count"),
                "freight_value", "item_value", "installments")
    )


def lateness_pipeline() -> Pipeline:
    """Filled and scaled measures and the buyer's state into a logistic model of ``label``."""
    return Pipeline(stages=[*tabular_pipeline(MEASURES).getStages(), LogisticRegression(regParam=0.001, maxIter=100)])
