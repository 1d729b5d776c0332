"""Feed jobs: results after the whole feed equal their DuckDB statements; restarts lose nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tillroll.operators import metrics
from tillroll.plans import catalog
from tillroll.sources.tables import table_path
from tillroll.streaming import feed, reports
from tillroll.streaming.feed_sql import FEED_SQL, STREAM_CLEAN_LINES_SQL, STREAM_INGEST_JOB_SQL


@pytest.mark.parametrize("name", sorted(FEED_SQL))
def test_feed_report_matches_sql(spark, odd_tables, name):
    assert_same(getattr(catalog, name)(spark, odd_tables), FEED_SQL[name], odd_tables, tables=("line_feed",))


def test_every_message_is_accepted_redelivered_or_quarantined(spark, sf_small):
    accepted = catalog.stream_ingest_job(spark, sf_small).count()
    redelivered = catalog.feed_redeliveries(spark, sf_small).count()
    quarantined = catalog.feed_quarantine(spark, sf_small).count()
    total = spark.read.parquet(table_path(sf_small, "line_feed")).count()
    assert accepted + redelivered + quarantined == total


def test_rerun_adds_nothing(spark, sf_small):
    first = spark_rows(catalog.stream_sales_report_job(spark, sf_small))
    again = spark_rows(catalog.stream_sales_report_job(spark, sf_small))
    assert first == again
    assert catalog.stream_clean_lines(spark, sf_small).count() == catalog.stream_clean_lines(spark, sf_small).count()


def test_kpis_equal_batch_kpis_over_clean_feed_lines(spark, sf_small):
    streamed = catalog.stream_sales_report_job(spark, sf_small)
    lines = catalog.stream_clean_lines(spark, sf_small).drop("msg_offset")
    assert spark_rows(streamed) == spark_rows(metrics.kpi_summary(lines))


def test_restart_between_files_gives_the_same_rows(spark, sf_small, scratch):
    """The feed arrives as three files; the jobs stop after the first and resume later."""
    source = spark.read.parquet(table_path(sf_small, "line_feed"))
    bounds = source.agg(F.percentile_approx("msg_offset", [1 / 3, 2 / 3])).first()[0]
    parts = [
        source.where(F.col("msg_offset") <= bounds[0]),
        source.where((F.col("msg_offset") > bounds[0]) & (F.col("msg_offset") <= bounds[1])),
        source.where(F.col("msg_offset") > bounds[1]),
    ]
    feed_dir = f"{scratch}/feed"
    out = f"{scratch}/out"

    def run():
        stream = feed.read_feed_stream(spark, feed_dir, max_files_per_trigger=1)
        feed.ingest_messages(stream, f"{out}/messages", f"{out}/ck/messages").awaitTermination()
        messages = feed.read_messages(spark, f"{out}/messages", stream=True)
        feed.accept_first_copies(messages, f"{out}/accepted", f"{out}/ck/accepted").awaitTermination()
        accepted = feed.read_accepted(spark, f"{out}/accepted", stream=True)
        feed.clean_accepted_lines(accepted, f"{out}/clean", f"{out}/ck/clean").awaitTermination()
        lines = feed.read_clean_lines(spark, f"{out}/clean", stream=True)
        reports.monthly_revenue(lines, f"{out}/monthly", f"{out}/ck/monthly").awaitTermination()
        lines = feed.read_clean_lines(spark, f"{out}/clean", stream=True)
        reports.top_customers(lines, f"{out}/top_customers", f"{out}/ck/top_customers", n=5).awaitTermination()
        lines = feed.read_clean_lines(spark, f"{out}/clean", stream=True)
        reports.top_products_by_revenue(lines, f"{out}/top_products", f"{out}/ck/top_products", n=5).awaitTermination()

    os.makedirs(feed_dir)
    for i, part in enumerate(parts):
        part.toPandas().to_parquet(f"{feed_dir}/feed-{i}.parquet", index=False, coerce_timestamps="us")
        run()
        run()  # a second run over the same files adds nothing

    accepted = feed.accepted_lines(feed.read_accepted(spark, f"{out}/accepted")).drop("event_time")
    assert_same(accepted, STREAM_INGEST_JOB_SQL, sf_small, tables=("line_feed",))
    assert_same(feed.read_clean_lines(spark, f"{out}/clean"), STREAM_CLEAN_LINES_SQL, sf_small, tables=("line_feed",))
    clean = feed.read_clean_lines(spark, f"{out}/clean").drop("msg_offset")
    assert spark_rows(spark.read.parquet(f"{out}/monthly")) == spark_rows(metrics.monthly_revenue(clean))
    assert spark_rows(spark.read.parquet(f"{out}/top_customers")) == spark_rows(metrics.top_customers(clean, 5))
    assert spark_rows(spark.read.parquet(f"{out}/top_products")) == spark_rows(
        metrics.top_products_by_revenue(clean, 5)
    )


def test_late_lines_are_more_than_a_day_late(spark, sf_small):
    late = catalog.stream_late_lines(spark, sf_small)
    assert late.where(F.col("delay_seconds") <= 86400).count() == 0


def test_daily_revenue_covers_closed_days_only(spark, sf_small):
    """Every line counts; days close a week before the latest arrival."""
    import datetime as dt

    daily = {r["day"]: (r["revenue"], r["n_orders"]) for r in catalog.stream_daily_revenue(spark, sf_small).collect()}
    lines = catalog.stream_clean_lines(spark, sf_small).where(F.col("invoice_date").isNotNull())
    latest = catalog.stream_ingest_job(spark, sf_small).agg(F.max("arrival_time")).first()[0]
    by_day = lines.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.sum("line_total").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("invoice_no").alias("n_orders"),
    )
    closed = {
        r["day"]: (r["revenue"], r["n_orders"])
        for r in by_day.collect()
        if dt.datetime.combine(r["day"], dt.time()) + dt.timedelta(days=1) <= latest - dt.timedelta(days=7)
    }
    assert daily == closed


def test_a_sale_dated_in_the_future_closes_no_day(spark):
    day = "day string, revenue int"
    revenue = spark.createDataFrame([("2024-03-01", 5), ("2024-03-02", 6), ("2099-01-01", 7)], day).withColumn("day", F.to_date("day"))
    orders = revenue.select("day", F.lit(1).alias("n_orders"))
    accepted = spark.sql("select timestamp_ntz'2024-03-09 00:00:00' as arrival_time")
    assert [r["revenue"] for r in reports.closed_days(revenue, orders, accepted).collect()] == [5]


def test_top_n_merge_is_exact_and_survives_a_replayed_batch(spark, scratch):
    from decimal import Decimal

    path = f"{scratch}/top"
    write = reports._merge_top_n(path, "revenue", ["customer_id"], 2)
    schema = "customer_id int, revenue decimal(28,2)"
    first = spark.createDataFrame([(1, Decimal("5.00")), (2, Decimal("7.00")), (3, Decimal("6.00"))], schema)
    write(first, 0)
    # Running sums after the second batch: 1 grew past everyone, 4 is new and small.
    second = spark.createDataFrame([(1, Decimal("9.00")), (4, Decimal("1.00"))], schema)
    write(second, 1)
    write(second, 1)  # the same batch again, as after a restart
    top = [(r["rank"], r["customer_id"], r["revenue"]) for r in spark.read.parquet(path).orderBy("rank").collect()]
    assert top == [(1, 1, Decimal("9.00")), (2, 2, Decimal("7.00"))]
