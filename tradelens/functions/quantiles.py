"""Quantiles that stay distributed.

Three kinds are needed:

* ``approx_quantile`` - a value present in the data within a relative rank
  error of ``1 / accuracy`` (``percentile_approx``: a mergeable sketch, so it
  runs map-side and never gathers a column in one task).
* ``exact_quantiles_disc`` - the smallest value ``v`` with at least ``p * n``
  values ``<= v``, by repeated bounded histograms that narrow in on the
  value (every pass distributed, at most a fixed number of rows returned).
* ``interpolated_quantiles`` - linear interpolation between order statistics
  (position ``p * (n - 1)``), computed per group from a (value, count)
  histogram, which is exact and small when values are whole days or similar.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def approx_quantile(c: str | Column, p: float | list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, p, accuracy)


def exact_quantiles_disc(
    df: DataFrame, col: str, probs: list[float], buckets: int = 100_000
) -> tuple[int, list[object]]:
    """Exact lower quantiles of a numeric column (NULLs ignored); returns (n, values).

    The answer for ``p`` is the smallest value with at least ``p * n`` values
    at or below it.  Each pass is one distributed aggregation into at most
    ``buckets`` equal-width value buckets; only the bucket holding the target
    rank is refined in the next pass, and once a bucket holds few enough rows
    its distinct values are counted exactly.  At most ``buckets`` small rows
    reach the driver per pass, whatever the data size.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    head = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(head["n"])
    if n == 0:
        return 0, [None for _ in probs]
    # The rank to reach: ceil(p * n), guarded against binary rounding (0.7 * 20 = 14.000000000000002).
    targets = [max(1, math.ceil(p * n - 1e-9)) for p in probs]
    answers = [_refine(values, head["lo"], head["hi"], t, buckets) for t in targets]
    typed = df.schema[col].dataType
    if typed.typeName() in ("long", "integer", "short", "byte"):
        answers = [int(a) for a in answers]
    return n, answers


def _refine(values: DataFrame, lo: float, hi: float, target: int, buckets: int):
    """Smallest v in [lo, hi] whose count of values <= v reaches ``target``."""
    below, inside = 0, values
    while True:
        if hi == lo:
            return lo
        width = (hi - lo) / buckets
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("long"), F.lit(buckets - 1))
        hist = sorted(
            (int(r["b"]), int(r["c"]))
            for r in inside.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        total = sum(c for _, c in hist)
        if total <= buckets:
            exact = sorted(
                (r["v"], int(r["c"]))
                for r in inside.groupBy("v").agg(F.count(F.lit(1)).alias("c")).collect()
            )
            running = below
            for v, c in exact:
                running += c
                if running >= target:
                    return v
            return exact[-1][0]
        running = below
        for idx, c in hist:
            if running + c >= target:
                below, inside = running, inside.where(b == idx)
                lo, hi = inside.agg(F.min("v"), F.max("v")).first()
                break
            running += c


def interpolated_quantiles(
    histogram: DataFrame,
    group_cols: list[str],
    value_col: str,
    count_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Per-group linear-interpolation quantiles from a (group, value, count) histogram.

    Returns group columns, ``n`` and one column per entry of ``probs``.
    """
    w_order = Window.partitionBy(*group_cols).orderBy(value_col)
    w_group = Window.partitionBy(*group_cols)
    h = histogram.select(*group_cols, value_col, count_col).withColumns(
        {
            "_hi": F.sum(count_col).over(w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum(count_col).over(w_group),
        }
    )
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        k1 = F.floor(pos)
        k2 = F.ceil(pos)
        # Value of the k-th (0-based) order statistic: first value whose running count exceeds k.
        v1 = F.min(F.when(F.col("_hi") > k1, F.col(value_col)))
        v2 = F.min(F.when(F.col("_hi") > k2, F.col(value_col)))
        frac = F.first(pos - k1)
        aggs.append((v1 + (v2 - v1) * frac).cast("double").alias(name))
    return h.groupBy(*group_cols).agg(*aggs)
