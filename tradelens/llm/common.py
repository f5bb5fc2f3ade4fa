"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.workspace import checkpoint_dir

SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that no other letter changes."""
    return F.translate(text, UPPER, UPPER.lower())


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers take ``rows`` texts at a time: at Spark's usual 10,000, batches of long texts fill them.

    Holds for the session; a value that the user set stays.
    """
    if spark.conf.get(ARROW_ROWS) == "10000":
        spark.conf.set(ARROW_ROWS, rows)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a file read and not a new
    computation, and fixes values (row ids, partition numbers) that a retried
    task could otherwise number anew.  The shuffle files behind it go at once, as
    nothing reads them again; Spark would keep them until its next clean-up.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def filter_documents(docs: DataFrame, needed: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` returns, given only the ``needed`` columns, with all columns of ``docs``.

    The others travel aside, so whatever ``work`` adds for itself never meets a
    column of the user that has the same name.
    """
    quoted = {c: F.col(f"`{c}`") for c in docs.columns}
    others = [column for name, column in quoted.items() if name not in needed]
    aside = [F.struct(*others).alias("_others")] if others else []
    done = work(docs.select(*needed, *aside))
    return done.select(*[column if name in needed else F.col("_others").getField(name).alias(name) for name, column in quoted.items()])


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Add to each row what ``groups`` knows of its ``key``; NULL is a key like any other.

    ``groups`` has one row per key, with the number of its rows in ``size``.
    Groups with over a thousandth of all rows, of which there can only be a
    thousand, reach their rows by broadcast; the shuffle deals the others, so no
    task gets a whole large group.  Both tables are read more than once.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 1000 > total
    groups = groups.withColumnRenamed(key, "_group")
    same = F.col(key).eqNullSafe(F.col("_group"))
    hot = F.broadcast(groups.where(large))
    others = rows.join(hot, same, "left_anti").join(groups.where(~large), same)
    return rows.join(hot, same).unionByName(others).drop("_group")


def chunks(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes, so that a worker holds few at a time."""
    start = total = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        total += size
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
    pa.default_memory_pool().release_unused()
