"""Hot keys and hot copies: results stay exact when one line or one key dominates."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.operators import cleaning
from tillroll.plans import catalog
from tillroll.plans.catalog_sql import (
    CLEAN_SALES_SQL,
    COUNTRY_KPIS_SQL,
    KPI_SUMMARY_SQL,
    REJECTED_LINES_SQL,
    TOP_CUSTOMERS_SQL,
)
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.tables import read_invoice_lines, table_path


def _skewed_tables(spark, odd_tables, scratch) -> str:
    """The odd lines, plus one line repeated until it is a third of all rows, plus a
    block of lines that all carry one country and one customer."""
    raw = read_invoice_lines(spark, table_path(odd_tables, "invoice_lines"))
    n = raw.count()
    hot_line = raw.where("customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0").limit(1)
    copies = hot_line.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_copy")
    hot_key = raw.withColumn("country", F.lit("United Kingdom")).withColumn("customer_id", F.lit(12001.0))
    folder = f"{scratch}/skewed"
    raw.unionByName(copies).unionByName(hot_key).repartition(6).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def test_reports_exact_under_skew(spark, odd_tables, scratch):
    folder = _skewed_tables(spark, odd_tables, scratch)
    assert_same(catalog.clean_sales(spark, folder), CLEAN_SALES_SQL, folder)
    assert_same(catalog.kpi_summary(spark, folder), KPI_SUMMARY_SQL, folder)
    assert_same(catalog.country_kpis(spark, folder), COUNTRY_KPIS_SQL, folder)
    assert_same(catalog.top_customers(spark, folder), TOP_CUSTOMERS_SQL, folder)
    raw = catalog.invoice_lines(spark, folder)
    assert_same(cleaning.rejected_lines(raw), REJECTED_LINES_SQL, folder)


def test_hot_copies_are_merged_before_the_shuffle(spark, odd_tables, scratch):
    folder = _skewed_tables(spark, odd_tables, scratch)
    clean = cleaning.clean_sales(catalog.invoice_lines(spark, folder))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate below the exchange merges copies inside each task.
    exchange = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[exchange:]


def test_lines_are_spread_before_equal_ones_are_merged(spark):
    """One split of a compressed file can hold more lines than a task should merge in memory."""
    line = ("536365", "85123A", "LANTERN", 6, "2010-12-01 08:26:00", 2.55, 17850.0, "France")
    raw = spark.createDataFrame([line] * 3, RAW_SCHEMA)
    assert (cleaning.clean_sales(raw).count(), cleaning.rejected_lines(raw).count()) == (1, 2)
    for lines in (cleaning.clean_sales(raw), cleaning.rejected_lines(raw)):
        plan = lines._jdf.queryExecution().executedPlan().toString()
        first_merge = plan.rindex("HashAggregate")
        assert "Exchange hashpartitioning" in plan[first_merge:]
