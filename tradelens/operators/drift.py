"""How far the values of later data have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the value ranges that are added up apart, so that no task sees all values of a feature.
RANGE = 100


def _reached(counts: DataFrame, splits: list[str]) -> DataFrame:
    """Replace the counts of each number by those of all numbers up to it."""
    ranged = counts.withColumn("range", F.floor(F.col("number") / RANGE))
    totals = ranged.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in splits])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("feature", "range", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in splits])
    inside = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.select("feature", "range", *[F.sum(s).over(inside).alias(s) for s in splits])
    return sums.join(before, ["feature", "range"]).select("feature", *[(F.col(s) + F.col(f"{s}_before")).alias(s) for s in splits])


def feature_drift(df: DataFrame, numbers: dict, categories: list[str], trained: str = "train", later=("val", "test")) -> DataFrame:
    """One row per feature and later split: shares of NULLs, and ``drift`` from 0 (same distribution) to 1.

    ``numbers`` maps feature names to columns: their drift is the largest gap
    between both cumulative shares.  For ``categories`` it is half the sum of the
    gaps between the shares of each value.  It is NULL if a side has no values.
    """
    splits = [trained, *later]
    nothing = F.lit(None)
    cells = [(name, value.cast("double"), nothing.cast("string")) for name, value in numbers.items()]
    cells += [(name, nothing.cast("double"), F.col(name)) for name in categories]
    stacked = F.array(*[F.struct(F.lit(f).alias("feature"), n.alias("number"), t.alias("label")) for f, n, t in cells])
    counts = df.select("split", F.inline(stacked)).groupBy("feature", "number", "label").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in splits])
    known = F.col("number").isNotNull() | F.col("label").isNotNull()
    sizes = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in splits],
        *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_known") for s in splits])

    share = lambda s: F.try_divide(F.col(s), F.col(f"{s}_known"))
    gap = {s: F.abs(share(trained) - share(s)) for s in later}
    largest = _reached(counts.where("number IS NOT NULL"), splits).join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        *[F.max(gap[s]).alias(f"{s}_drift") for s in later])
    summed = counts.where("label IS NOT NULL").join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        *[F.least(F.sum(gap[s]) / 2, F.lit(1.0)).alias(f"{s}_drift") for s in later])

    nulls = lambda s: F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_known"), F.col(f"{s}_rows"))
    rows = F.array(*[F.struct(F.lit(s).alias("split"), nulls(trained).alias("train_null_share"), nulls(s).alias("null_share"),
                              F.col(f"{s}_drift").alias("drift")) for s in later])
    return sizes.join(largest.unionByName(summed), "feature", "left").select("feature", F.inline(rows))
