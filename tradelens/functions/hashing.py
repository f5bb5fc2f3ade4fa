"""Deterministic split buckets from hashes (no randomness, no dependence on layout)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash buckets 0-13 train, 14-16 val, 17-19 test (a 70/15/15 split in 20 buckets).
SPLIT_BUCKETS = 20
TRAIN_MAX_BUCKET = 13
VAL_MAX_BUCKET = 16


def hash_bucket(key: Column, buckets: int = SPLIT_BUCKETS) -> Column:
    """|Murmur3 hash (seed 42) of the key, widened to 64 bits| mod ``buckets``.

    Widening before ``abs`` keeps ``Integer.MIN_VALUE`` positive.
    """
    return F.abs(F.hash(key).cast("long")) % F.lit(buckets)


def split_from_bucket(bucket: Column) -> Column:
    return (
        F.when(bucket <= TRAIN_MAX_BUCKET, "train")
        .when(bucket <= VAL_MAX_BUCKET, "val")
        .otherwise("test")
    )


def uniform_from_key(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by (seed, key): same on every rerun and layout."""
    h = F.xxhash64(F.lit(seed), key)
    return (h.bitwiseAND(F.lit((1 << 52) - 1))).cast("double") / F.lit(float(1 << 52))
