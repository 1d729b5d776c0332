"""End-to-end batch jobs: they read sources, store tables and report what they stored.

Every job takes its source and output paths as arguments (any file system Spark can
reach), replaces earlier output at those paths, and returns results read back from what
it stored, so the numbers it reports are the numbers on disk. Tables are returned as
lazy DataFrames; the one-row batch report is fixed when the job ends.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, metrics, profiling, returns
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources import csv_text, tables, workbooks


class OverlappingPaths(ValueError):
    """Two paths of a job lie inside each other, so one write could destroy the other."""


def _qualified(path: str) -> str:
    """The path with its file system and absolute folder, as the session resolves it."""
    spark = SparkSession.getActiveSession()
    if spark is None or re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]", path):
        return path
    try:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
    except (Py4JJavaError, PySparkException):  # no such file system in this session; compare the text
        return path


def _normal(path: str) -> str:
    path = re.sub(r"^file:(//)?", "", _qualified(path.strip()))
    scheme = ""
    m = re.match(r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)(.*)$", path)
    if m:
        scheme, path = m.group(1), m.group(2)
    path = re.sub(r"/+", "/", path)
    parts: list[str] = []
    for p in path.split("/"):
        if p in ("", "."):
            continue
        if p == "..":
            if parts:
                parts.pop()
            continue
        parts.append(p)
    return scheme + "/" + "/".join(parts)


def check_separate(**paths: str) -> None:
    """Raise ``OverlappingPaths`` if any two of the named paths are equal or nested."""
    items = [(k, _normal(v)) for k, v in paths.items() if v]
    for i, (ka, a) in enumerate(items):
        for kb, b in items[i + 1:]:
            if a == b or a.startswith(b.rstrip("/") + "/") or b.startswith(a.rstrip("/") + "/"):
                raise OverlappingPaths(f"{ka} ({a}) and {kb} ({b}) overlap")


def archive_raw_csv(raw: DataFrame, archive_path: str) -> DataFrame:
    """Archive raw invoice lines unchanged as a CSV folder; return the archive read back."""
    csv_text.write_csv(raw.select(*RAW_COLUMNS), archive_path)
    return csv_text.read_csv(raw.sparkSession, archive_path)


def store_clean_parquet(raw: DataFrame, clean_path: str) -> DataFrame:
    """Clean raw lines, store them as Parquet (replacing earlier output), return the read-back."""
    return tables.store_and_verify(cleaning.clean_sales(raw), clean_path)


def quarantine_rejected_lines(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the lines cleaning removes, with their reason, to a quarantine table."""
    tables.write_parquet(cleaning.rejected_lines(raw), quarantine_path)
    return tables.read_parquet(raw.sparkSession, quarantine_path)


def sales_batch_job(
    spark: SparkSession,
    source_path: str,
    archive_path: str,
    clean_path: str,
    profile_path: str | None = None,
) -> DataFrame:
    """Load, profile, archive, clean, store, read back and report the shop's KPIs.

    * The raw lines are profiled (row count and nulls per column) while they are
      archived as CSV, through an observation on that write, so profiling costs no extra
      pass. The profile is stored as one row at ``profile_path`` when given.
    * The clean lines are stored as Parquet; the job fails if the table read back does
      not hold the rows written.
    * The KPIs are computed from the stored table.
    Output paths may not overlap the source or each other.
    """
    check_separate(source=source_path, archive=archive_path, clean=clean_path, profile=profile_path or "")
    raw = tables.read_invoice_lines(spark, source_path)

    profile = Observation("raw_profile")
    observed = raw.observe(
        profile,
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in RAW_COLUMNS],
    )
    csv_text.write_csv(observed, archive_path)
    raw_profile = profile.get

    stored, stored_rows = tables.store_and_count(cleaning.clean_sales(raw), clean_path)
    if profile_path:
        spark.createDataFrame([raw_profile]).write.mode("overwrite").parquet(profile_path)

    kpis = metrics.kpi_summary(stored)
    report = kpis.select(
        F.lit(raw_profile["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(stored_rows).cast("bigint").alias("clean_rows"),
        F.lit(stored_rows).cast("bigint").alias("stored_rows"),
        *metrics.KPI_COLUMNS,
    )
    # The report is one row; it is fixed when the job ends, so a later run that
    # replaces the stored tables cannot change a report already handed out.
    return spark.createDataFrame(report.collect(), report.schema)


def csv_export_ingest_job(
    exports: DataFrame, raw_path: str, quarantine_path: str, rejected_files_path: str, parsed_path: str
) -> DataFrame:
    """Ingest exported CSV files (rows of file_name, body) into one raw lines table.

    Records are typed with the declared raw schema (no inference pass). Records with
    the wrong number of fields go to ``quarantine_path`` with their file name and record
    number; files whose header is not the eight export names go to
    ``rejected_files_path``; neither stops the other files. The parsed records are
    written once to the raw table and the two quarantine tables, each replacing earlier
    output, and the raw table is returned as read back. The files are parsed once: the
    parsed records are stored at ``parsed_path`` and the three tables are cut from them.
    """
    spark = exports.sparkSession
    check_separate(
        raw=raw_path, quarantine=quarantine_path, rejected_files=rejected_files_path, parsed=parsed_path
    )
    tables.write_parquet(csv_text.parse_csv_files(exports), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    tables.write_parquet(csv_text.typed_records(parsed), raw_path)
    tables.write_parquet(csv_text.rejected_records(parsed), quarantine_path)
    tables.write_parquet(csv_text.rejected_files(parsed), rejected_files_path)
    return spark.read.parquet(raw_path)


def workbook_conversion_job(files: DataFrame, rows_path: str, archive_path: str) -> DataFrame:
    """Turn workbooks (rows of file_name, body) into raw lines and archive them as CSV.

    The decoded rows, with file name and sheet row number, are stored as Parquet at
    ``rows_path``; the eight raw columns are then archived as one CSV folder with the
    export header names at ``archive_path``. Both replace earlier output. A workbook that
    cannot be read has one row at ``rows_path``, with the reason in ``error``; the result
    and the archive leave it out.
    """
    check_separate(rows=rows_path, archive=archive_path)
    tables.write_parquet(workbooks.decoded_workbooks(files), rows_path)
    rows = files.sparkSession.read.parquet(rows_path).where("error is null").drop("error")
    csv_text.write_csv(rows.select(*RAW_COLUMNS), archive_path)
    return rows


def net_sales_job(raw: DataFrame, clean_path: str, matched_path: str, unmatched_path: str, work_path: str) -> DataFrame:
    """Monthly revenue net of returns, each return counted in the month of its purchase.

    Stores the clean lines, every matched cancellation with the purchase it reverses, and
    the unmatched cancellations, each replacing earlier output; ``work_path`` holds
    intermediate tables.
    """
    check_separate(clean=clean_path, matched=matched_path, unmatched=unmatched_path, work=work_path)
    clean = tables.store_and_verify(cleaning.clean_sales(raw), clean_path)
    cancelled = returns.match_cancellations(clean, returns.cancellation_lines(raw), work_path)
    matched = tables.store_and_verify(cancelled.where("purchase is not null"), matched_path)
    tables.write_parquet(cancelled.where("purchase is null").drop("purchase"), unmatched_path)
    return returns.net_monthly_revenue(clean, matched)


def raw_lines_of(df: DataFrame) -> DataFrame:
    """The eight raw columns of any source's rows, cast to the raw schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def all_sources_kpi_summary(sources: list[DataFrame], clean_path: str) -> DataFrame:
    """The six KPIs over the raw lines of several sources taken together.

    Each source is reduced to the eight raw columns; the union is cleaned as one table,
    so identical lines are removed across sources too, stored as Parquet at
    ``clean_path`` (replacing earlier output, count checked) and summarised from the
    stored table. The order of the sources does not change the result.
    """
    combined = raw_lines_of(sources[0])
    for other in sources[1:]:
        combined = combined.unionByName(raw_lines_of(other))
    stored = tables.store_and_verify(cleaning.clean_sales(combined), clean_path)
    return metrics.kpi_summary(stored)


def run_pipeline(
    spark: SparkSession,
    source: str,
    archive_path: str,
    clean_path: str,
    source_format: str = "parquet",
) -> dict[str, DataFrame]:
    """The whole analysis: load, profile, archive, clean, store, read back and analyse.

    ``source`` is a Parquet table of raw lines or, with ``source_format="csv"``, a CSV
    folder with the export header names. The raw lines are profiled while they are
    archived as CSV; the clean lines are stored as Parquet once, their read-back count
    checked; every analysis then reads the stored table, so cleaning runs once. Returns
    the profile, the KPIs and every breakdown by name.
    """
    check_separate(source=source, archive=archive_path, clean=clean_path)
    if source_format == "csv":
        raw = csv_text.read_csv(spark, source)
    elif source_format == "parquet":
        raw = tables.read_invoice_lines(spark, source)
    else:
        raise ValueError(f"unknown source format {source_format!r}")

    profile = Observation("raw_profile")
    observed = raw.observe(
        profile,
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
    )
    csv_text.write_csv(observed, archive_path)
    stored = tables.store_and_verify(cleaning.clean_sales(raw), clean_path)
    return {
        "profile": spark.createDataFrame([profile.get]),
        "kpi_summary": metrics.kpi_summary(stored),
        "top_products_by_quantity": metrics.top_products_by_quantity(stored),
        "top_products_by_revenue": metrics.top_products_by_revenue(stored),
        "revenue_by_country": metrics.revenue_by_country(stored),
        "revenue_by_foreign_country": metrics.revenue_by_foreign_country(stored),
        "country_revenue_share": metrics.country_revenue_share(stored),
        "monthly_revenue": metrics.monthly_revenue(stored),
        "top_customers": metrics.top_customers(stored),
        "preview": profiling.preview(stored),
    }
