"""Monthly demand per category, forecast from the shop's trend and each category's recent share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months before a forecast from which trend and shares are learned, and months that are forecast.
LEARNED, AHEAD = 12, 3


def monthly_demand(enriched_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines ordered per category and month (its first day)."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    return enriched_items.join(bought, "order_id").groupBy(
        F.col("product_category_name_enriched").alias("category"), "month").agg(F.count(F.lit(1)).alias("n"))


def forecast_demand(monthly: DataFrame) -> DataFrame:
    """Six months per category: the last three known ones, forecast as if unknown, and the three that follow.

    A straight line through the shop's monthly totals gives the total to expect,
    which is shared out like the orders of the same months.  Only months before
    the first one forecast are used, at most ``LEARNED``; without any, 0 is forecast.
    ``monthly`` has a row per category and month, so all of this is small.
    """
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    phases = F.array(F.struct(F.lit("test").alias("phase"), F.add_months("last", 1 - AHEAD).alias("start")),
                     F.struct(F.lit("future").alias("phase"), F.add_months("last", 1).alias("start")))
    known = F.greatest(F.months_between("start", "first").cast("int"), F.lit(0))
    starts = ends.select("first", F.inline(phases)).select("phase", "start", F.least(known, F.lit(LEARNED)).alias("w"))

    ago = F.months_between("start", "month").cast("int")
    learned = monthly.join(F.broadcast(starts)).select("category", "phase", "start", "w", "n", ago.alias("ago")).groupBy(
        "category", "phase", "start", "w").agg(*[F.coalesce(F.sum(F.when(F.col("ago").between(1, F.col("w")), x)), F.lit(0)).alias(name)
                                                 for name, x in (("n", F.col("n")), ("n_ago", F.col("n") * F.col("ago")))])
    # Least squares over ago = 1..w; months without orders add nothing to either sum.
    w, middle = F.col("w"), (F.col("w") + 1) / 2
    slope = F.coalesce(F.try_divide(F.col("all_ago") - middle * F.col("all"), w * (w * w - 1) / 12), F.lit(0.0))
    totals = learned.groupBy("phase").agg(F.sum("n").alias("all"), F.sum("n_ago").alias("all_ago"))
    months = F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("step")
    expected = F.greatest(F.try_divide(F.col("all"), w) + slope * (-F.col("step") - middle), F.lit(0.0))
    share = F.try_divide(F.col("n"), F.col("all"))
    forecast = learned.join(F.broadcast(totals), "phase").select("*", months).select(
        "category", "phase", F.add_months("start", F.col("step")).alias("month"),
        F.coalesce(share * expected, F.lit(0.0)).alias("forecast"))

    ordered = F.when(F.col("phase") == "test", F.coalesce("n", F.lit(0)))
    return forecast.join(monthly, ["category", "month"], "left").select(
        "category", F.date_format("month", "yyyy-MM").alias("month"), "phase", ordered.alias("items_ordered"), "forecast")
