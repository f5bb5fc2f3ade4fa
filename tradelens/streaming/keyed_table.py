"""A stored table with one row per key, kept up to date by the micro-batches of a stream.

Rows lie in parts by the hash of their key, and a batch rewrites only the parts
that it touches.  The new parts are first written aside.  If a run stops while
they replace the old ones, the replayed batch finds them there and replaces
them again, so no row is lost and none is merged with half a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.clean import latest_per_key
from tradelens.sources.model_store import exists

PARTS = 32
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
#: Makes one row per key of the stored and the new rows; gets the rows and the key columns.
Combine = Callable[[DataFrame, list[str]], DataFrame]


def newest(*order: str) -> Combine:
    """Of the rows with one key, keep the greatest by ``order``."""
    return lambda rows, keys: latest_per_key(rows, keys, list(order))


def total(*amounts: str) -> Combine:
    """Add up the ``amounts`` of each key."""
    return lambda rows, keys: rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))


def merge_batch(batch: DataFrame, name: str, table: str, key: str, combine: Combine, parts: int = PARTS) -> None:
    """Put the rows of a batch into ``table``, where ``combine`` makes one row of those with one ``key``.

    ``name`` tells the batch from all others, and is the same if it is replayed.
    """
    spark, staged = batch.sparkSession, f"{table.rstrip('/')}-staged"
    done = exists(spark, f"{staged}/_SUCCESS") and not spark.read.parquet(staged).where(F.col("_batch") == name).isEmpty()
    if not done:
        # Kept, since it is read twice, and a stream would do all of its work for the batch again.
        batch = batch.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).persist()
        rows, touched = batch, [r["_part"] for r in batch.select("_part").distinct().collect()]  # at most ``parts``
        if not touched:
            batch.unpersist()
            return
        if exists(spark, table):
            rows = rows.unionByName(spark.read.parquet(table).where(F.col("_part").isin(touched)))
        merged = combine(rows, ["_part", key]).withColumn("_batch", F.lit(name))
        merged.repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(staged)
        batch.unpersist()
    spark.read.parquet(staged).drop("_batch").repartition("_part").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(table)


def merger(table: str, key: str, combine: Combine, checkpoint: str, parts: int = PARTS) -> Callable[[DataFrame, int], None]:
    """What ``foreachBatch`` needs to keep ``table`` up to date for the stream with this ``checkpoint``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id: a stream that starts afresh in the same folder gets another one.
        stream = batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
        merge_batch(batch, f"{stream} {batch_id}", table, key, combine, parts)

    return merge


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as it stands; empty before the first batch."""
    return spark.read.parquet(table).drop("_part") if exists(spark, table) else spark.createDataFrame([], schema)


def run_to_end(spark: SparkSession, writer_stream) -> None:
    """Start a stream, process every file there is now, and stop.

    What a new stream remembers is dealt over as many parts as tasks run at once:
    each batch opens and saves every part, however little it brings.
    """
    usual = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        query = writer_stream.trigger(availableNow=True).start()  # takes its own copy of the settings
    finally:
        spark.conf.set(PARTITIONS_CONF, usual)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
