"""Named reports over a folder of the shop's Parquet tables.

Each function takes a Spark session and the folder holding the tables (one
``<name>.parquet`` per table) and returns a lazy DataFrame; nothing is collected to the
Spark driver. Jobs that store tables write under the session's checkpoint folder.

Reports on clean sales clean the current ``invoice_lines`` each time they run. To clean once
for many reports, store the clean table (``jobs.run_pipeline`` does) and call the operators
in ``tillroll.operators.metrics`` on it.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema
from tillroll.functions import columns
from tillroll.operators import approximate, baskets, cleaning, customers, metrics, profiling, returns, sequences, suspects, trends
from tillroll.plans import incremental, jobs
from tillroll.plans.workspace import current_generation, job_folder
from tillroll.sources import csv_text, tables
from tillroll.sources.tables import read_invoice_lines, read_or_empty, read_table, table_path
from tillroll.streaming import feed, payloads, reports, visits


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines of a folder of tables."""
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def _code_digest(*modules) -> str:
    digest = hashlib.sha1()
    for module in modules:
        with open(module.__file__, "rb") as f:
            digest.update(f.read())
    return digest.hexdigest()[:12]


# Digest of the code that defines what the feed's streams store.
FEED_CODE = _code_digest(cleaning, columns, feed, metrics, payloads, reports, schema, visits)
# Feed files in one micro-batch; a long feed is read in many batches.
FEED_FILES_PER_BATCH = 1000

_folder_locks: dict[str, threading.Lock] = {}
_folder_locks_guard = threading.Lock()


def _folder_lock(folder: str) -> threading.Lock:
    """One lock per output folder, so concurrent calls in one process never race on it."""
    with _folder_locks_guard:
        return _folder_locks.setdefault(folder, threading.Lock())


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales lines of a folder of tables."""
    return cleaning.clean_sales(invoice_lines(spark, tables_dir))


# Profiling ------------------------------------------------------------------------------


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw invoice lines."""
    return profiling.row_count(invoice_lines(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per raw column, in one pass."""
    return profiling.null_counts(invoice_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five raw lines in a fixed order, for a first look."""
    return profiling.preview(invoice_lines(spark, tables_dir), 5)


# Cleaning steps -------------------------------------------------------------------------


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table."""
    return clean_lines(spark, tables_dir)


def drop_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that name a customer."""
    return cleaning.drop_anonymous(invoice_lines(spark, tables_dir))


def drop_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a positive quantity."""
    return cleaning.drop_returns(invoice_lines(spark, tables_dir))


def drop_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a positive, non-NaN unit price."""
    return cleaning.drop_unpriced(invoice_lines(spark, tables_dir))


def drop_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw lines."""
    return cleaning.drop_duplicate_lines(invoice_lines(spark, tables_dir))


def cast_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with an integer customer id."""
    return cleaning.cast_customer_id(invoice_lines(spark, tables_dir))


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with their rounded line total."""
    return cleaning.with_line_total(invoice_lines(spark, tables_dir))


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a parsed invoice timestamp."""
    return cleaning.parse_invoice_dates(invoice_lines(spark, tables_dir))


def year_month_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with parsed date, month and year."""
    return cleaning.year_month_columns(invoice_lines(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines surviving each cleaning step; the last count reads the stored clean table."""
    return cleaning.cleaning_funnel(invoice_lines(spark, tables_dir), clean_lines(spark, tables_dir))


# Rankings and breakdowns ----------------------------------------------------------------


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products by units."""
    return metrics.top_products_by_quantity(clean_lines(spark, tables_dir), 10)


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products by revenue."""
    return metrics.top_products_by_revenue(clean_lines(spark, tables_dir), 10)


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and lines of every product."""
    return metrics.product_sales_summary(clean_lines(spark, tables_dir))


def code_description_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product pairs against distinct codes."""
    return metrics.code_description_pairs(clean_lines(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes sold under several descriptions."""
    return metrics.description_variants(clean_lines(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries by revenue."""
    return metrics.revenue_by_country(clean_lines(spark, tables_dir), 10)


def revenue_by_foreign_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries outside the home market."""
    return metrics.revenue_by_foreign_country(clean_lines(spark, tables_dir), metrics.HOME_COUNTRY, 10)


def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of revenue."""
    return metrics.country_revenue_share(clean_lines(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month."""
    return metrics.monthly_revenue(clean_lines(spark, tables_dir))


def best_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month with the highest revenue."""
    return metrics.best_month(clean_lines(spark, tables_dir))


def country_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country and month."""
    return metrics.country_monthly_revenue(clean_lines(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with yearly subtotals and a grand total."""
    return metrics.revenue_rollup(clean_lines(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten customers by revenue."""
    return metrics.top_customers(clean_lines(spark, tables_dir), 10)


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer orders, units, revenue and purchase dates."""
    return metrics.customer_order_stats(clean_lines(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the ten biggest customers."""
    return metrics.customer_concentration(clean_lines(spark, tables_dir), 10)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per invoice."""
    return metrics.invoice_totals(clean_lines(spark, tables_dir))


def country_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers and order value per country."""
    return metrics.country_kpis(clean_lines(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers, products and order value per month."""
    return metrics.monthly_kpis(clean_lines(spark, tables_dir))


# Headline KPIs --------------------------------------------------------------------------


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue."""
    return metrics.total_revenue(clean_lines(spark, tables_dir))


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders."""
    return metrics.order_count(clean_lines(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers."""
    return metrics.customer_count(clean_lines(spark, tables_dir))


def product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stock codes."""
    return metrics.product_count(clean_lines(spark, tables_dir))


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per order."""
    return metrics.average_order_value(clean_lines(spark, tables_dir))


def average_order_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per order."""
    return metrics.average_order_units(clean_lines(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six headline KPIs in one row."""
    return metrics.kpi_summary(clean_lines(spark, tables_dir))


# Approximate aggregates -----------------------------------------------------------------


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders, customers and products."""
    return approximate.approx_distinct_counts(clean_lines(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approximate.approx_monthly_customers(clean_lines(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of order value."""
    return approximate.approx_order_value_quantiles(clean_lines(spark, tables_dir))


def frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes with at least 1% of units sold."""
    return approximate.frequent_products(clean_lines(spark, tables_dir), 0.01)


# Baskets and customers -------------------------------------------------------------------


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs that at least 1% of all orders hold."""
    return baskets.products_bought_together(clean_lines(spark, tables_dir), 1)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys."""
    return customers.customer_value_scores(customer_order_stats(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first month who buy again in later months."""
    return customers.customer_retention(clean_lines(spark, tables_dir))


def revenue_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks from which a product's revenue stays at a new level."""
    return trends.revenue_level_shifts(clean_lines(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least a tenth of all customers buy one after another."""
    return sequences.purchase_sequences(clean_lines(spark, tables_dir))


def suspect_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines whose units or price are far from the product's usual."""
    return suspects.suspect_lines(clean_lines(spark, tables_dir))


# Jobs that store tables ----------------------------------------------------------------
# Their output goes to a folder of the session's checkpoint location derived from the
# job and the source, so a rerun replaces its own output.


def _source(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def archive_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw lines as CSV and read the archive back."""
    source = _source(tables_dir, "invoice_lines")
    folder = job_folder(spark, "archive_raw_csv", source)
    return jobs.archive_raw_csv(invoice_lines(spark, tables_dir), f"{folder}/raw_csv")


def store_clean_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean lines as Parquet and read them back, checking the count."""
    source = _source(tables_dir, "invoice_lines")
    folder = job_folder(spark, "store_clean_parquet", source)
    return jobs.store_clean_parquet(invoice_lines(spark, tables_dir), f"{folder}/clean")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the lines cleaning removes, with their reason."""
    source = _source(tables_dir, "invoice_lines")
    folder = job_folder(spark, "rejected_lines", source)
    return jobs.quarantine_rejected_lines(invoice_lines(spark, tables_dir), f"{folder}/quarantine")


def sales_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end batch run over the raw invoice lines."""
    source = _source(tables_dir, "invoice_lines")
    folder = job_folder(spark, "sales_batch_job", source)
    return jobs.sales_batch_job(
        spark, source, f"{folder}/raw_csv", f"{folder}/clean", profile_path=f"{folder}/raw_profile"
    )


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled invoices, units and value per country and month."""
    return returns.cancellation_summary(returns.cancellation_lines(invoice_lines(spark, tables_dir)))


def net_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue net of returns; stores matched and unmatched cancellations."""
    folder = job_folder(spark, "net_sales_job", _source(tables_dir, "invoice_lines"))
    return jobs.net_sales_job(
        invoice_lines(spark, tables_dir), f"{folder}/clean", f"{folder}/matched", f"{folder}/unmatched", f"{folder}/work"
    )


def csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported CSV files, one row of (file_name, body) per file."""
    return read_table(spark, tables_dir, "csv_exports")


def csv_export_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the exported CSV files into one raw lines table."""
    folder = job_folder(spark, "csv_export_ingest_job", _source(tables_dir, "csv_exports"))
    return jobs.csv_export_ingest_job(
        csv_exports(spark, tables_dir),
        f"{folder}/raw",
        f"{folder}/quarantine",
        f"{folder}/rejected_files",
        f"{folder}/parsed",
    )


def csv_incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new and changed export files into the stored clean table; report every file."""
    source = _source(tables_dir, "csv_exports")
    folder = job_folder(spark, "csv_incremental_load_job", source)
    with _folder_lock(folder):
        return incremental.load_exports(csv_exports(spark, tables_dir), f"{current_generation(spark, source, folder)}/clean_sales")


def csv_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with the wrong number of fields."""
    return csv_text.rejected_records(csv_text.parse_csv_files(csv_exports(spark, tables_dir)))


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and inferred type of each export column."""
    return csv_text.infer_csv_schema(csv_text.parse_csv_files(csv_exports(spark, tables_dir)))


def workbook_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the shop's workbooks into raw lines and archive them as one CSV folder."""
    folder = job_folder(spark, "workbook_conversion_job", _source(tables_dir, "workbook_files"))
    files = read_table(spark, tables_dir, "workbook_files")
    return jobs.workbook_conversion_job(files, f"{folder}/rows", f"{folder}/raw_csv")


# Streaming jobs over the line feed ------------------------------------------------------
# Each report runs its chain of streaming queries until the feed is drained (the
# availableNow trigger), resuming from the checkpoints of earlier runs, then reads the
# committed output. Running a report again adds nothing that was already counted.


def _feed_folder(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The feed and the folder of its streams' state.

    Streams read each file once. If a file that they have read was changed or removed, they
    start again in a new folder, from the feed as it is now.
    """
    source = _source(tables_dir, "line_feed")
    folder = f"{job_folder(spark, 'line_feed', source)}/{FEED_CODE}"
    with _folder_lock(folder):
        return source, current_generation(spark, source, folder)


def _ingested(spark: SparkSession, tables_dir: str) -> str:
    """Run the message and acceptance queries until the feed is drained."""
    source, folder = _feed_folder(spark, tables_dir)
    with _folder_lock(folder):
        feed.ingest_messages(
            feed.read_feed_stream(spark, source, FEED_FILES_PER_BATCH), f"{folder}/messages", f"{folder}/checkpoints/messages"
        ).awaitTermination()
        feed.accept_first_copies(
            feed.read_messages(spark, f"{folder}/messages", stream=True),
            f"{folder}/accepted",
            f"{folder}/checkpoints/accepted",
        ).awaitTermination()
    return folder


def _cleaned(spark: SparkSession, tables_dir: str) -> str:
    """Run the feed queries up to the clean lines."""
    folder = _ingested(spark, tables_dir)
    with _folder_lock(folder):
        feed.clean_accepted_lines(
            feed.read_accepted(spark, f"{folder}/accepted", stream=True),
            f"{folder}/clean",
            f"{folder}/checkpoints/clean",
        ).awaitTermination()
    return folder


def _report(spark: SparkSession, tables_dir: str, name: str, start) -> DataFrame:
    folder = _cleaned(spark, tables_dir)
    with _folder_lock(folder):
        lines = feed.read_clean_lines(spark, f"{folder}/clean", stream=True)
        start(lines, f"{folder}/{name}", f"{folder}/checkpoints/{name}").awaitTermination()
    return read_or_empty(spark, f"{folder}/{name}", reports.REPORT_SCHEMAS[name])


def stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed messages as raw lines, redeliveries dropped."""
    folder = _ingested(spark, tables_dir)
    return feed.accepted_lines(feed.read_accepted(spark, f"{folder}/accepted")).drop("event_time")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages whose payload is not one JSON object, from the quarantine table."""
    folder = _ingested(spark, tables_dir)
    with _folder_lock(folder):
        feed.quarantine_messages(
            feed.read_messages(spark, f"{folder}/messages", stream=True),
            f"{folder}/quarantine",
            f"{folder}/checkpoints/quarantine",
        ).awaitTermination()
    return read_or_empty(spark, f"{folder}/quarantine", feed.QUARANTINE_SCHEMA)


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered feed messages with the offset of the kept copy."""
    folder = _ingested(spark, tables_dir)
    return feed.redelivered_messages(
        feed.read_messages(spark, f"{folder}/messages"), feed.read_accepted(spark, f"{folder}/accepted")
    )


def stream_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feed lines with their message offsets."""
    folder = _cleaned(spark, tables_dir)
    return feed.read_clean_lines(spark, f"{folder}/clean")


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages that arrived more than a day after the sale."""
    folder = _ingested(spark, tables_dir)
    with _folder_lock(folder):
        accepted = feed.read_accepted(spark, f"{folder}/accepted", stream=True)
        reports.late_lines(accepted, f"{folder}/late_lines", f"{folder}/checkpoints/late_lines").awaitTermination()
    return read_or_empty(spark, f"{folder}/late_lines", reports.LATE_LINES_SCHEMA)


def stream_customer_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' orders grouped into visits, kept current from the feed."""
    folder = _cleaned(spark, tables_dir)
    with _folder_lock(folder):
        lines = feed.read_clean_lines(spark, f"{folder}/clean", stream=True)
        visits.update_visits(
            lines, f"{folder}/clean", f"{folder}/customer_visits", f"{folder}/checkpoints/customer_visits"
        ).awaitTermination()
    return visits.current_visits(spark, f"{folder}/customer_visits")


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue kept current from the feed."""
    return _report(spark, tables_dir, "monthly_revenue", reports.monthly_revenue)


def stream_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's revenue and rank, kept current from the feed."""
    return _report(spark, tables_dir, "revenue_by_country", reports.revenue_by_country)


def stream_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten customers by revenue, kept current from the feed."""
    return _report(spark, tables_dir, "top_customers", reports.top_customers)


def stream_top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products by revenue, kept current from the feed."""
    return _report(spark, tables_dir, "top_products_by_revenue", reports.top_products_by_revenue)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per closed day of sale from the feed."""
    folder = _cleaned(spark, tables_dir)
    with _folder_lock(folder):
        for name, start in (("daily_revenue", reports.daily_revenue), ("daily_orders", reports.daily_orders)):
            lines = feed.read_clean_lines(spark, f"{folder}/clean", stream=True)
            start(lines, f"{folder}/{name}", f"{folder}/checkpoints/{name}").awaitTermination()
    revenue, orders = (
        read_or_empty(spark, f"{folder}/{name}", reports.REPORT_SCHEMAS[name]) for name in ("daily_revenue", "daily_orders")
    )
    return reports.closed_days(revenue, orders, feed.read_accepted(spark, f"{folder}/accepted"))


def stream_sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six shop KPIs kept current from the feed."""
    folder = _cleaned(spark, tables_dir)
    with _folder_lock(folder):
        for name, start in (("kpi_totals", reports.kpi_totals), ("kpi_counts", reports.kpi_distinct_counts)):
            lines = feed.read_clean_lines(spark, f"{folder}/clean", stream=True)
            start(lines, f"{folder}/{name}", f"{folder}/checkpoints/{name}").awaitTermination()
    return reports.kpi_report(spark, f"{folder}/kpi_totals", f"{folder}/kpi_counts")


def all_sources_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six KPIs over loaded lines, CSV exports, workbooks and the line feed together."""
    sources = [
        invoice_lines(spark, tables_dir),
        csv_export_ingest_job(spark, tables_dir),
        workbook_conversion_job(spark, tables_dir),
        stream_ingest_job(spark, tables_dir),
    ]
    folder = job_folder(spark, "all_sources_kpi_summary", tables_dir)
    return jobs.all_sources_kpi_summary(sources, f"{folder}/clean")
