"""Sales, buyers, payments and review scores per day, week and month in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import day_label, iso_week_label, month_label

LABELS = {"day": day_label, "week": iso_week_label, "month": month_label}


def _day() -> Column:
    return F.to_date("order_purchase_timestamp").alias("day")


def _periods(day: str) -> Column:
    return F.array(*[F.struct(F.lit(grain).alias("grain"), label(day).alias("period")) for grain, label in LABELS.items()])


def _daily_sales(dated: DataFrame) -> DataFrame:
    """Order value per category (each order counts whole for each of its categories) and review scores, per day."""
    gmv = F.coalesce("order_gmv", F.lit(0.0))
    categories = F.coalesce("category_set", F.array().cast("array<string>"))
    by_category = F.transform(categories, lambda c: F.struct(F.lit("category_gmv").alias("measure"), c.alias("series"), gmv.alias("x")))
    score = F.struct(F.lit("review_score").alias("measure"), F.lit("all").alias("series"), F.col("review_score").cast("double").alias("x"))
    found = dated.select(_day(), F.inline(F.concat(by_category, F.array(score))))
    return found.groupBy("measure", "day", "series").agg(F.sum("x").alias("total"), F.count("x").alias("n"))


def _daily_payments(payments: DataFrame, dated: DataFrame) -> DataFrame:
    known = payments.where(F.col("payment_type") != "not_defined").join(dated.select("order_id", _day()), "order_id")
    return known.groupBy(F.lit("payments").alias("measure"), "day", F.col("payment_type").alias("series")).agg(
        F.count(F.lit(1)).cast("double").alias("total"), F.count(F.lit(1)).alias("n"))


def _buyers(dated: DataFrame) -> DataFrame:
    """Orders of new and returning people: new in the period that holds their first order.

    The window sees one row per person and day, however many orders a person has.
    """
    days = dated.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id", _day()).agg(F.count(F.lit(1)).alias("n"))
    first = days.withColumn("first", F.min("day").over(Window.partitionBy("customer_unique_id")))
    both = F.arrays_zip(_periods("day").alias("now"), _periods("first").alias("start"))
    found = first.select("n", F.inline(both)).select("n", "now.*", F.col("start.period").alias("start"))
    series = F.when(F.col("period") == F.col("start"), "New").otherwise("Returning").alias("series")
    return found.groupBy(F.lit("orders").alias("measure"), "grain", "period", series).agg(F.sum("n").cast("double").alias("value"))


def explorer_trends(master: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per measure, grain, period and series; periods without orders or payments are absent.

    Everything is summed per day first; weeks and months then add up days.
    """
    bought = F.col("order_purchase_timestamp").isNotNull()
    dated = master.where(bought)
    daily = _daily_sales(dated).unionByName(_daily_payments(payments, orders.where(bought)))
    summed = daily.select("measure", "series", "total", "n", F.inline(_periods("day"))).groupBy(
        "measure", "grain", "period", "series").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    value = F.when(F.col("measure") == "review_score", mean).otherwise(F.col("total")).alias("value")
    return summed.select("measure", "grain", "period", "series", value).unionByName(
        _buyers(dated).select("measure", "grain", "period", "series", "value"))
