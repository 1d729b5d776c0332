"""Customer visits from the line feed: orders placed close together are one shopping trip.

A line can arrive at any time after its sale and join two visits into one. So each
micro-batch works out all visits of the customers it touches again, from the stored clean
lines, and the latest batch of a customer counts. Visits are never added to, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import MONEY_TYPE
from tillroll.sources.tables import read_or_empty
from tillroll.streaming.feed import read_clean_lines

GAP_HOURS = 24
VISITS_SCHEMA = "customer_id int, visit_start timestamp_ntz, visit_end timestamp_ntz, n_orders bigint, revenue decimal(28,2), batch_id bigint"


def customer_visits(lines: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per visit: a customer's lines, each at most ``gap_hours`` after the one before.

    Lines without a customer are one customer, those without an invoice number one order,
    and those without a date are left out.

    Time is cut into blocks as long as the gap. Lines of a customer in one block always
    belong together, so visits are found from the first and last time in each block. That is
    one row per customer and block, however many lines a customer has.
    """
    gap = gap_hours * 3600
    seconds = F.timestamp_diff("SECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), "invoice_date")
    orders = (
        lines.where("invoice_date is not null")
        .groupBy("customer_id", F.floor(seconds / gap).alias("block"), "invoice_no")
        .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"), F.sum("line_total").alias("revenue"))
    )
    blocks = orders.groupBy("customer_id", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("customer_id").orderBy("block")
    apart = F.timestamp_diff("SECOND", F.lag("last").over(in_time), "first") > gap
    numbered = blocks.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).select(
        F.col("customer_id").alias("of_customer"), F.col("block").alias("of_block"), F.sum("starts").over(in_time).alias("visit")
    )
    same = orders["customer_id"].eqNullSafe(numbered["of_customer"]) & (orders["block"] == numbered["of_block"])
    by_order = orders.join(numbered, same).groupBy("customer_id", "visit", "invoice_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("revenue").alias("revenue")
    )
    return (
        by_order.groupBy("customer_id", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.count("*").alias("n_orders"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
        .drop("visit")
    )


def update_visits(lines: DataFrame, clean_path: str, visits_path: str, checkpoint: str, gap_hours: int = GAP_HOURS, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the visits of all customers current.

    ``lines`` is the table of clean feed lines at ``clean_path``, read as a stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(F.col("customer_id").alias("touched")).distinct()
        stored = read_clean_lines(batch.sparkSession, clean_path)
        theirs = stored.join(touched, F.col("customer_id").eqNullSafe(F.col("touched")), "left_semi")
        customer_visits(theirs, gap_hours).write.mode("overwrite").parquet(f"{visits_path}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_visits(spark: SparkSession, visits_path: str) -> DataFrame:
    """The visits of every customer, as its latest batch left them."""
    visits = read_or_empty(spark, visits_path, VISITS_SCHEMA)
    latest = visits.groupBy(F.col("customer_id").alias("of_customer")).agg(F.max("batch_id").alias("latest"))
    is_latest = F.col("customer_id").eqNullSafe(F.col("of_customer")) & (F.col("batch_id") == F.col("latest"))
    return visits.join(latest, is_latest, "left_semi").drop("batch_id")
