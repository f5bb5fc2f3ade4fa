"""Train / validation / test splits and train-only preparation.

Splitters add a ``split`` column (``train``, ``val``, ``test``) instead of
returning three frames, so one plan serves all parts.  Anything learned from
data (quantile cut points, medians, indexers) is learned from train rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.hashing import hash_bucket, split_from_bucket, uniform_from_key
from tradelens.functions.quantiles import exact_quantiles_disc
from tradelens.operators.clean import column_medians


def time_cut_points(df: DataFrame, ts: str, cuts=(0.70, 0.85)) -> list[int]:
    """Exact lower quantiles of the purchase epoch seconds (see ``exact_quantiles_disc``)."""
    seconds = df.select(F.unix_seconds(F.col(ts)).alias("_s"))
    n, qs = exact_quantiles_disc(seconds, "_s", list(cuts))
    if n == 0:
        raise ValueError(f"cannot split by time: no non-NULL {ts}")
    return [int(q) for q in qs]


def split_by_time(df: DataFrame, ts: str = "order_purchase_timestamp", cuts=(0.70, 0.85)) -> DataFrame:
    """Train is <= q70 or NULL, val is (q70, q85], test is > q85; equal times share a split."""
    q70, q85 = time_cut_points(df, ts, cuts)
    s = F.unix_seconds(F.col(ts))
    split = F.when(s.isNull() | (s <= q70), "train").when(s <= q85, "val").otherwise("test")
    return df.withColumn("split", split)


def interaction_key(user_col: str = "user_idx", item_col: str = "item_idx") -> Column:
    return F.concat_ws("_", F.col(user_col).cast("string"), F.col(item_col).cast("string"))


def split_by_hash(df: DataFrame, key: Column) -> DataFrame:
    """Deterministic 14/3/3 split of 20 hash buckets of the key."""
    return df.withColumn("split", split_from_bucket(hash_bucket(key)))


def split_random(df: DataFrame, key: str, weights=(0.7, 0.15, 0.15), seed: int = 42) -> DataFrame:
    """Seeded pseudo-random split, fixed per (seed, key) so reruns and re-layouts agree."""
    total = float(sum(weights))
    u = uniform_from_key(F.col(key), seed)
    a = weights[0] / total
    b = a + weights[1] / total
    return df.withColumn("split", F.when(u < a, "train").when(u < b, "val").otherwise("test"))


def split_summary(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    nulls = sum((F.col(c).isNull().cast("long") for c in numeric_cols), F.lit(0).cast("long"))
    per = df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_numeric_cells"))
    # The window spans the per-split result (three rows), not the data.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.select(
        "split",
        "rows",
        F.round(F.lit(100.0) * F.col("rows") / total, 2).alias("pct"),
        F.col("null_numeric_cells").cast("long"),
    )


def drop_train_overlap(df: DataFrame, key: str) -> DataFrame:
    """Remove held-out rows whose key also occurs in train (NULL keys never match)."""
    train_keys = df.where((F.col("split") == "train") & F.col(key).isNotNull()).select(key).distinct()
    held = df.where(F.col("split") != "train").join(train_keys, key, "left_anti")
    return df.where(F.col("split") == "train").unionByName(held)


def impute_from_train(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs in every split with medians learned on train rows only."""
    medians = column_medians(df.where(F.col("split") == "train"), cols)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(medians[c]).cast(df.schema[c].dataType)) for c in cols}
    )


def oversample_minority(train: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """Keep every label-0 row; replace label-1 rows by a with-replacement sample of expected size n0.

    The minority rows are put in a fixed order within partitions before
    sampling, so the sample is repeatable for the same data and layout.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    majority = train.where(F.col(label) == 0)
    if n1 == 0 or n0 == 0:
        return train
    minority = train.where(F.col(label) == 1).sortWithinPartitions(*train.columns)
    return majority.unionByName(minority.sample(withReplacement=True, fraction=n0 / n1, seed=seed))


def union_splits(*parts: DataFrame) -> DataFrame:
    """Reassemble split parts by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
