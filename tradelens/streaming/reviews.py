"""Newest answer per review id, kept in a table that a stream of raw review rows updates.

Each micro-batch is parsed and validated as batch cleaning does and merged into
the table by ``review_id``.  The best row of an id is the greatest by answer
time, creation date, order id and score, so a late, older answer never wins.
The stream itself keeps no state but its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.clean import REVIEW_TS_FORMAT
from tradelens.schemas import RAW_SCHEMAS
from tradelens.streaming.keyed_table import merger, newest, read_table, run_to_end

ORDER = ["review_answer_timestamp", "review_creation_date", "order_id", "review_score"]
OUTPUT_SCHEMA = ("review_id string, order_id string, review_score int, review_creation_date timestamp, "
                 "review_answer_timestamp timestamp")


def parse_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id",
        "order_id",
        F.when(F.col("review_score").between(1, 5), F.col("review_score")).alias("review_score"),
        F.try_to_timestamp("review_creation_date", F.lit(REVIEW_TS_FORMAT)).alias("review_creation_date"),
        F.try_to_timestamp("review_answer_timestamp", F.lit(REVIEW_TS_FORMAT)).alias("review_answer_timestamp"),
    )


def start_review_latest(spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_trigger: int = 1):
    stream = (
        spark.readStream.schema(RAW_SCHEMAS["order_reviews"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return parse_reviews(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merger(table, "review_id", newest(*ORDER), checkpoint))


def review_latest(spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every file now in ``source_dir`` (resuming from the checkpoint) and return the table."""
    run_to_end(spark, start_review_latest(spark, source_dir, table, checkpoint, files_per_trigger))
    return read_table(spark, table, OUTPUT_SCHEMA).select([c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])
