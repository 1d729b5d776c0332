"""Batch jobs: stored tables equal what was computed, reruns replace, paths are guarded."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tillroll.operators import cleaning
from tillroll.plans import catalog, jobs
from tillroll.plans.catalog_sql import KPI_SUMMARY_SQL
from tillroll.sources.tables import read_invoice_lines, table_path


def test_store_clean_parquet_twice_keeps_one_copy(spark, odd_tables, scratch):
    raw = read_invoice_lines(spark, table_path(odd_tables, "invoice_lines"))
    expected = spark_rows(cleaning.clean_sales(raw))
    first = jobs.store_clean_parquet(raw, f"{scratch}/clean")
    assert first.count() == len(expected)
    second = jobs.store_clean_parquet(raw, f"{scratch}/clean")
    assert spark_rows(second) == expected
    assert second.schema == cleaning.clean_sales(raw).schema


def test_rejected_and_clean_cover_the_input(spark, odd_tables, scratch):
    raw = read_invoice_lines(spark, table_path(odd_tables, "invoice_lines"))
    rejected = jobs.quarantine_rejected_lines(raw, f"{scratch}/quarantine")
    kept = cleaning.drop_duplicate_lines(cleaning.keep_valid(raw))
    both = rejected.drop("reason").unionByName(kept)
    assert spark_rows(both) == spark_rows(raw)


def test_sales_batch_job_reports_stored_kpis(spark, odd_tables, scratch):
    source = table_path(odd_tables, "invoice_lines")
    out = jobs.sales_batch_job(spark, source, f"{scratch}/raw_csv", f"{scratch}/clean", f"{scratch}/profile")
    again = jobs.sales_batch_job(spark, source, f"{scratch}/raw_csv", f"{scratch}/clean", f"{scratch}/profile")
    row = out.collect()[0]
    assert again.collect()[0] == row
    raw = read_invoice_lines(spark, source)
    assert row["raw_rows"] == raw.count()
    assert row["clean_rows"] == row["stored_rows"] == cleaning.clean_sales(raw).count()
    assert spark.read.parquet(f"{scratch}/clean").count() == row["stored_rows"]
    assert_same(out.drop("raw_rows", "clean_rows", "stored_rows"), KPI_SUMMARY_SQL, odd_tables)


def test_sales_batch_job_refuses_overlapping_paths(spark, odd_tables, scratch):
    source = table_path(odd_tables, "invoice_lines")
    with pytest.raises(jobs.OverlappingPaths):
        jobs.sales_batch_job(spark, source, f"{scratch}/out", f"{scratch}/out/clean")
    with pytest.raises(jobs.OverlappingPaths):
        jobs.sales_batch_job(spark, source, f"{source}/archive", f"{scratch}/clean")


def test_csv_ingest_job_stores_accepted_records(spark, sf_small):
    stored = catalog.csv_export_ingest_job(spark, sf_small)
    rejected = catalog.csv_rejected_records(spark, sf_small)
    assert stored.count() > 0
    assert stored.where("file_name IS NULL").count() == 0
    assert rejected.where("n_fields = 8").count() == 0


def test_workbook_conversion_job_archives_rows(spark, sf_small):
    rows = catalog.workbook_conversion_job(spark, sf_small)
    assert rows.count() == rows.select("file_name", "row_no").distinct().count()


def test_all_sources_kpis_equal_kpis_of_the_union(spark, odd_tables):
    from tillroll.operators import metrics
    from tillroll.plans.jobs import raw_lines_of

    got = catalog.all_sources_kpi_summary(spark, odd_tables)
    parts = [
        catalog.invoice_lines(spark, odd_tables),
        catalog.csv_export_ingest_job(spark, odd_tables),
        catalog.workbook_conversion_job(spark, odd_tables),
        catalog.stream_ingest_job(spark, odd_tables),
    ]
    union = raw_lines_of(parts[3])
    for p in reversed(parts[:3]):
        union = union.unionByName(raw_lines_of(p))
    assert spark_rows(got) == spark_rows(metrics.kpi_summary(cleaning.clean_sales(union)))


def test_rejected_lines_cover_input_read_from_many_files(spark, odd_tables, scratch):
    raw = read_invoice_lines(spark, table_path(odd_tables, "invoice_lines"))
    raw.repartition(7).write.parquet(f"{scratch}/split")
    split = read_invoice_lines(spark, f"{scratch}/split")
    assert split.rdd.getNumPartitions() > 1
    rejected = cleaning.rejected_lines(split)
    kept = cleaning.drop_duplicate_lines(cleaning.keep_valid(split))
    assert spark_rows(rejected.drop("reason").unionByName(kept)) == spark_rows(raw)
    assert rejected.where("reason = 'duplicate'").count() == (
        cleaning.keep_valid(split).count() - kept.count()
    )


def test_submit_writes_every_analysis(spark, odd_tables, scratch):
    from tillroll.plans import submit

    submit.main([
        "--source", table_path(odd_tables, "invoice_lines"),
        "--archive", f"{scratch}/raw_csv", "--clean", f"{scratch}/clean", "--report", f"{scratch}/report",
    ])
    kpis = spark.read.parquet(f"{scratch}/report/kpi_summary")
    assert_same(kpis, KPI_SUMMARY_SQL, odd_tables)
    assert spark.read.parquet(f"{scratch}/report/top_customers").count() == 10
