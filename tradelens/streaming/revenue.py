"""Orders and GMV per purchase month, kept in a table that streams of orders and order lines update.

The stream remembers, per order, its month and its lines, each with the time of
the batch that brought it.  A batch looks up only the orders it brings something
for and passes on by how much their month changes, which is added to the table.
An order or a line that arrives late, even months after the purchase, is thus
counted when it lands, and repeated lines count once.  Orders are remembered for
good, because a line may follow its order at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import month_label
from tradelens.schemas import RAW_SCHEMAS
from tradelens.streaming.keyed_table import merger, read_table, run_to_end, total

CHANGE = "month string, order_count long, gmv double"


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their month and lines with their valid amounts, as rows of one kind."""
    line = F.when(F.col("price") > 0, F.col("price")), F.when(F.col("freight_value") >= 0, F.col("freight_value"))
    no_line = (F.lit(None).cast(kind).alias(name) for name, kind in (("line", "int"), ("price", "double"), ("freight", "double")))
    return orders.select("order_id", month_label("order_purchase_timestamp").alias("month"), *no_line).unionByName(items.select(
        "order_id", F.lit(None).cast("string").alias("month"), F.col("order_item_id").alias("line"),
        line[0].alias("price"), line[1].alias("freight")))


def _gmv(lines: Column) -> Column:
    """Valid prices and freights of the lines; 0 unless there is at least one of each."""
    prices, freights = (F.aggregate(lines[name], F.lit(0.0), lambda sum_, x: sum_ + F.coalesce(x, F.lit(0.0)))
                        for name in ("price", "freight"))
    both = F.exists(lines, lambda x: x.price.isNotNull()) & F.exists(lines, lambda x: x.freight.isNotNull())
    return F.when(both, prices + freights).otherwise(0.0)


def month_changes(events: DataFrame) -> DataFrame:
    """By how much each order that a batch of the stream brings something for changes its month."""
    now = F.current_timestamp()  # one value per batch, also if the batch is replayed
    known = events.withColumn("seen", now).groupBy("order_id").agg(
        F.min(F.when(F.col("month").isNotNull(), F.struct("seen", "month"))).alias("order"),
        F.sort_array(F.collect_set(F.when(F.col("line").isNotNull(), F.struct("line", "seen", "price", "freight")))).alias("all"))
    # Of a repeated line, the first to arrive counts.
    first = F.filter("all", lambda x, i: (i == 0) | (F.get("all", i - 1).line != x.line))
    placed = known.where("order IS NOT NULL").select("order", first.alias("lines"), now.alias("now"))
    is_new = F.col("order.seen") == F.col("now")
    before = F.when(is_new, 0.0).otherwise(_gmv(F.filter("lines", lambda x: x.seen != F.col("now"))))
    changes = placed.select("order.month", is_new.cast("long").alias("order_count"), (_gmv(F.col("lines")) - before).alias("gmv"))
    return changes.where("order_count > 0 OR gmv != 0")


def monthly_revenue_stream(spark: SparkSession, orders_dir: str, items_dir: str, work: str,
                           files_per_trigger: int = 1) -> DataFrame:
    """Process all files now in both sources, resuming from the checkpoint below ``work``; return the monthly table."""
    orders, items = (
        spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
        for name, source in (("shop_orders", orders_dir), ("order_items", items_dir)))
    table, checkpoint = f"{work}/monthly_revenue", f"{work}/checkpoint"
    changes = month_changes(order_events(orders, items))
    run_to_end(spark, changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        merger(table, "month", total("order_count", "gmv"), checkpoint, parts=1)))
    return read_table(spark, table, CHANGE).select("month", "order_count", "gmv")
