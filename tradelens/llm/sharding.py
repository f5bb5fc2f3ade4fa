"""Assign rows to shards by jump consistent hashing, with a gapless slot inside each shard.

A shard depends on the row's key and the number of shards alone: there is no
ring table to keep, and when a shard is appended a row either stays where it
is or moves to the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import stored, table

_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in [0, shards) of each 64-bit key, for a whole array at once."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), np.int64)
    jump = np.zeros(len(key), np.int64)
    live = np.arange(len(key))
    while len(live):
        shard[live] = jump[live]
        key[live] = key[live] * _MULTIPLIER + np.uint64(1)
        span = float(1 << 31) / ((key[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[live] = ((shard[live] + 1) * span).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; NULL is a key like any other."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, gapless from 0 per shard.

    Rows are numbered inside the partition that wrote them and moved up by the
    rows of earlier partitions, so no task sees a whole shard, however many
    rows share a key.  Repeated rows each get a slot of their own.  An empty
    table gives an empty result; columns of the input named ``shard``,
    ``grown_shard`` or ``slot`` are replaced.
    """
    placed = stored(
        df.drop("shard", "grown_shard", "slot", "_part", "_at").withColumns({
            "shard": shard_of(F.col(key), shards),
            "grown_shard": shard_of(F.col(key), shards + 1),
            "_part": F.spark_partition_id(),
            "_at": F.monotonically_increasing_id(),
        })
    )
    sizes = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part")
    starts = sizes.select("shard", "_part", (F.sum("_n").over(earlier) - F.col("_n")).alias("_start"))
    inside = Window.partitionBy("shard", "_part").orderBy("_at")
    return (
        placed.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_row"))
        .drop("_part", "_at", "_start", "_row")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of documents by id: size, checksum, shard, slot and the shard if there were nine."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, sf_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
