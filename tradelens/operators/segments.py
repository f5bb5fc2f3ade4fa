"""Customer segments: per-cluster summaries and names.

Names come from quantiles of the per-cluster means (one row per cluster),
so the thresholds are computed on a table of at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIP, CHURNED, AT_RISK, ACTIVE = "VIP", "Churned", "At Risk", "New / Active"


def segment_summary(assignments: DataFrame, cluster: str = "cluster") -> DataFrame:
    return assignments.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("monetary_value").alias("avg_revenue"),
        F.avg("frequency_orders").alias("avg_orders"),
        F.avg("recency_days").alias("avg_recency"),
    )


def label_segments(summary: DataFrame) -> DataFrame:
    """First match wins: VIP, Churned, At Risk, else New / Active (interpolated quantiles of means)."""
    # The windows span the per-cluster summary (at most k rows), not the customers.
    every = Window.partitionBy(F.lit(1))
    joined = summary.withColumns({
        "rev_q3": F.percentile("avg_revenue", 0.75).over(every),
        "ord_q3": F.percentile("avg_orders", 0.75).over(every),
        "ord_q1": F.percentile("avg_orders", 0.25).over(every),
        "rec_q3": F.percentile("avg_recency", 0.75).over(every),
        "rec_med": F.percentile("avg_recency", 0.5).over(every),
    })
    name = (
        F.when((F.col("avg_revenue") >= F.col("rev_q3")) & (F.col("avg_orders") >= F.col("ord_q3")), VIP)
        .when((F.col("avg_recency") >= F.col("rec_q3")) & (F.col("avg_orders") <= F.col("ord_q1")), CHURNED)
        .when(F.col("avg_recency") >= F.col("rec_med"), AT_RISK)
        .otherwise(ACTIVE)
    )
    return joined.select("cluster", name.alias("segment"))
