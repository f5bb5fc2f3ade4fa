"""A global row number without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the sort key and sorted inside each
partition; a row's rank is its position inside its partition plus the sizes
of all earlier partitions.  The positioned rows are checkpointed (reliable
checkpoint in ``spark.checkpoint.dir``) so the partition sizes and the
positions come from one materialisation even if tasks are retried.  Only one
count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.workspace import checkpoint_dir

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    positioned = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumns(
            {
                "_part": F.shiftright("_mid", _POS_BITS),
                "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
            }
        )
    )
    sizes = sorted(
        (int(r["_part"]), int(r["n"]))
        for r in positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    # One row per partition: small by construction, so broadcasting it is safe.
    return positioned.join(F.broadcast(offset_df), "_part").withColumn(
        out, F.col("_offset") + F.col("_pos") + 1
    ).drop("_mid", "_part", "_pos", "_offset")


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` with contiguous 0-based indices in ascending order."""
    keys = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = global_row_number(keys, [F.col(col).asc()], "_rn")
    return ranked.select(col, (F.col("_rn") - 1).cast("int").alias(out))
