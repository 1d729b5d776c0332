"""Reports kept current from the clean feed lines with Structured Streaming.

Each report is one streaming query over the clean-lines table (read as a stream of its
committed files) with its own checkpoint, so it resumes after a restart without loss
or double counting.

* Grouped revenue is a streaming aggregation whose state holds one running sum per
  group. Months and countries are few, so in complete mode every micro-batch hands the
  whole current result to ``foreachBatch``, which replaces the report table.
* Top customers and top products use update mode: a micro-batch sees only the groups
  whose sums changed. Clean line totals are never negative, so running sums only grow
  and a group outside the current top n can enter it only by being updated; the new top
  n is therefore the top n of the previous top n and the updated groups. The updates
  carry running totals, not increments, so replaying a micro-batch gives the same table.
* The KPIs need exact distinct counts, which streaming aggregations do not offer. The
  distinct orders, customers and products are counted by a streaming deduplication on
  (kind, key) - its state is the set of keys seen - followed by a count per kind; the
  money and units are a second, global running sum. The report row combines the two.
* Daily revenue and orders are running sums per day of sale. A day is reported once the
  feed's latest arrival time is a week past it; late lines still update it.
* Late lines are a stateless filter over the accepted messages, appended to their own
  table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import rounded_ratio
from tillroll.operators import metrics
from tillroll.operators.ranking import top_ranked
from tillroll.schema import MONEY_TYPE, UNITS_AVG_TYPE


def _replace_table(path: str, shape: Callable[[DataFrame], DataFrame] | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(path)

    return write


def _start_complete(agg: DataFrame, path: str, checkpoint: str, shape=None, available_now: bool = True) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(path, shape))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_revenue(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Revenue per (year, month) of invoice date; late lines update their own month."""
    agg = lines.groupBy("year", "month").agg(metrics.revenue().alias("revenue"))
    return _start_complete(agg, path, checkpoint)


def revenue_by_country(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Every country's revenue with its rank (revenue descending, country ascending)."""
    agg = lines.groupBy("country").agg(metrics.revenue().alias("revenue"))

    def shape(batch: DataFrame) -> DataFrame:
        return top_ranked(batch, "revenue", ["country"], None).select("country", "revenue", "rank")

    return _start_complete(agg, path, checkpoint, shape)


def _merge_top_n(path: str, measure: str, keys: list[str], n: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer keeping the exact top ``n`` from update-mode running sums.

    Each batch's result has a folder of its own next to ``path`` and is built from the one
    before it, so a batch that was interrupted while writing can be run again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.select(*keys, measure)
        try:
            # At most n rows: the previous top n, taken to the driver to be merged.
            previous = spark.read.parquet(f"{path}_batches/{batch_id - 1}").select(*keys, measure).collect()
        except AnalysisException:
            previous = []
        current = updated
        if previous:
            prior = spark.createDataFrame(previous, updated.schema)
            # A group updated in this batch carries its new running sum; drop its old row.
            current = prior.join(updated.select(*keys), on=[prior[k].eqNullSafe(updated[k]) for k in keys],
                                 how="left_anti").unionByName(updated)
        top = top_ranked(current, measure, keys, n)
        rows = top.collect()
        for target in (f"{path}_batches/{batch_id}", path):
            spark.createDataFrame(rows, top.schema).write.mode("overwrite").parquet(target)

    return write


def _start_top_n(lines: DataFrame, keys: list[str], path: str, checkpoint: str, n: int,
                 available_now: bool = True) -> StreamingQuery:
    agg = lines.groupBy(*keys).agg(metrics.revenue().alias("revenue"))
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_top_n(path, "revenue", keys, n))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def top_customers(lines: DataFrame, path: str, checkpoint: str, n: int = 10) -> StreamingQuery:
    """The ``n`` customers with the highest revenue, kept exactly from updated sums."""
    return _start_top_n(lines, ["customer_id"], path, checkpoint, n)


def top_products_by_revenue(lines: DataFrame, path: str, checkpoint: str, n: int = 10) -> StreamingQuery:
    """The ``n`` products (stock code with description) with the highest revenue."""
    return _start_top_n(lines, ["stock_code", "description"], path, checkpoint, n)


def kpi_totals(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Running total revenue and units (one row)."""
    agg = lines.agg(metrics.revenue().alias("total_revenue"), metrics.units().alias("units"))
    return _start_complete(agg, path, checkpoint)


def kpi_distinct_counts(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Exact distinct orders, customers and products (one row per kind)."""
    keys = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("orders").alias("kind"), F.col("invoice_no").alias("key")),
                F.struct(F.lit("customers").alias("kind"), F.col("customer_id").cast("string").alias("key")),
                F.struct(F.lit("products").alias("kind"), F.col("stock_code").alias("key")),
            )
        ).alias("k")
    ).select("k.kind", "k.key")
    counts = keys.dropDuplicates(["kind", "key"]).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return _start_complete(counts, path, checkpoint)


def kpi_report(spark: SparkSession, totals_path: str, counts_path: str) -> DataFrame:
    """The six KPIs from the two KPI tables, as one row (counts 0 when no lines)."""
    from tillroll.sources.tables import read_or_empty

    counts = read_or_empty(spark, counts_path, REPORT_SCHEMAS["kpi_counts"])
    totals = read_or_empty(spark, totals_path, REPORT_SCHEMAS["kpi_totals"])
    # With no lines yet the running sums have no row; a global aggregate still gives one.
    totals = totals.agg(F.sum("total_revenue").alias("total_revenue"), F.sum("units").alias("units"))

    def count_of(kind: str) -> Column:
        return F.coalesce(counts.where(F.col("kind") == kind).agg(F.sum("n")).scalar(), F.lit(0)).cast("bigint")

    return totals.select(
        F.col("total_revenue").cast(MONEY_TYPE).alias("total_revenue"),
        count_of("orders").alias("n_orders"),
        count_of("customers").alias("n_customers"),
        count_of("products").alias("n_products"),
        "units",
    ).select(
        "total_revenue",
        "n_orders",
        "n_customers",
        "n_products",
        metrics.order_value("total_revenue", "n_orders").alias("avg_order_value"),
        rounded_ratio("units", "n_orders", 1, numerator_scale=0, result_type="decimal(28,1)")
        .cast(UNITS_AVG_TYPE)
        .alias("avg_order_units"),
    )


# Schemas of the report tables, for reading a report before its first micro-batch.
REPORT_SCHEMAS = {
    "monthly_revenue": "year int, month int, revenue decimal(28,2)",
    "revenue_by_country": "country string, revenue decimal(28,2), rank int",
    "top_customers": "rank int, customer_id int, revenue decimal(28,2)",
    "top_products_by_revenue": "rank int, stock_code string, description string, revenue decimal(28,2)",
    "daily_revenue": "day date, revenue decimal(28,2)",
    "daily_orders": "day date, n_orders bigint",
    "kpi_totals": "total_revenue decimal(28,2), units bigint",
    "kpi_counts": "kind string, n bigint",
}

LATE_LINES_SCHEMA = "msg_offset bigint, event_time timestamp_ntz, arrival_time timestamp_ntz, delay_seconds bigint"


def late_lines(accepted: DataFrame, path: str, checkpoint: str, lateness_hours: int = 24,
               available_now: bool = True) -> StreamingQuery:
    """Accepted messages that arrived more than ``lateness_hours`` after their event time."""
    # Both times carry no time zone, so the arithmetic below involves no zone shift.
    limit = F.col("event_time") + F.make_dt_interval(hours=F.lit(lateness_hours))
    late = accepted.where(F.col("event_time").isNotNull() & (F.col("arrival_time") > limit)).select(
        "msg_offset",
        "event_time",
        "arrival_time",
        F.timestamp_diff("SECOND", "event_time", "arrival_time").cast("bigint").alias("delay_seconds"),
    )
    writer = late.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def daily_revenue(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Running revenue per calendar day of sale; late lines update their own day."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    agg = dated.groupBy(F.to_date("invoice_date").alias("day")).agg(metrics.revenue().alias("revenue"))
    return _start_complete(agg, path, checkpoint)


def daily_orders(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Running number of distinct orders per calendar day of sale."""
    orders = lines.where(F.col("invoice_date").isNotNull()).select(F.to_date("invoice_date").alias("day"), "invoice_no")
    counts = orders.dropDuplicates(["day", "invoice_no"]).groupBy("day").agg(F.count(F.lit(1)).alias("n_orders"))
    return _start_complete(counts, path, checkpoint)


def closed_days(revenue: DataFrame, orders: DataFrame, accepted: DataFrame, close_after_days: int = 7) -> DataFrame:
    """Revenue and orders of the days that ended ``close_after_days`` before the latest arrival.

    The feed's own arrival times decide, not the invoice dates, so a line with a date far in
    the future closes no other day. A line that arrives after its day closed still counts.
    """
    latest = accepted.agg(F.max("arrival_time")).scalar()
    closed = F.date_add("day", close_after_days + 1) <= latest
    return revenue.where(closed).join(orders, "day").select("day", "revenue", "n_orders")
