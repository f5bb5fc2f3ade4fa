"""People's purchases up to a point in time, and whether they bought again after it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = "INTERVAL 180 DAYS"
MEASURES = ["frequency_orders", "recency_days", "monetary_value", "tenure_days", "recent_orders", "items_per_order"]


def churn_base(orders: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """One row per person who bought by the cutoff, ``horizon`` before the newest order: measures and ``churned``.

    The measures use only what was known at the purchases up to the cutoff: no
    delivery, review or later address.  ``churned`` is 1 without an order after it.
    """
    bought = F.col("order_purchase_timestamp")
    known = orders.where(F.col("customer_unique_id").isNotNull() & bought.isNotNull())
    cutoff = known.agg((F.max(bought) - F.expr(horizon)).alias("cutoff"))
    dated = known.join(F.broadcast(cutoff))  # one row
    before = bought <= F.col("cutoff")
    past = lambda value: F.when(before, value)
    day = F.to_date("cutoff")
    return dated.groupBy("customer_unique_id", "cutoff").agg(
        F.count_if(before).alias("frequency_orders"),
        F.date_diff(day, F.to_date(F.max(past(bought)))).alias("recency_days"),
        F.sum(past(F.coalesce("order_gmv", F.lit(0.0)))).alias("monetary_value"),
        F.date_diff(day, F.to_date(F.min(past(bought)))).alias("tenure_days"),
        F.count_if(before & (bought > F.col("cutoff") - F.expr(horizon))).alias("recent_orders"),
        F.avg(past(F.coalesce("items_per_order", F.lit(0)))).alias("items_per_order"),
        (F.count_if(~before) == 0).cast("int").alias("churned"),
    ).where("frequency_orders > 0").drop("cutoff")


def churn_pipeline() -> Pipeline:
    """Scaled measures into a logistic model of ``label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=MEASURES, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=100),
    ])
