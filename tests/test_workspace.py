"""Job folders and output-path guards."""

from __future__ import annotations

import pytest

from tillroll.plans import jobs
from tillroll.plans.workspace import checkpoint_root, job_folder


def test_job_folder_is_stable_per_job_and_source(spark):
    a = job_folder(spark, "sales_batch_job", "/data/a/invoice_lines.parquet")
    assert a == job_folder(spark, "sales_batch_job", "/data/a/invoice_lines.parquet/")
    assert a != job_folder(spark, "sales_batch_job", "/data/b/invoice_lines.parquet")
    assert a != job_folder(spark, "store_clean_parquet", "/data/a/invoice_lines.parquet")
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/")


@pytest.mark.parametrize(
    "a, b",
    [
        ("/out/x", "/out/x/"),
        ("/out/x", "/out/x/clean"),
        ("file:/out/x", "/out/./x"),
        ("hdfs://nn:9000/out", "hdfs://nn:9000/out/raw"),
        ("/out/a/../x", "/out/x"),
    ],
)
def test_overlapping_paths_are_refused(a, b):
    with pytest.raises(jobs.OverlappingPaths):
        jobs.check_separate(first=a, second=b)


@pytest.mark.parametrize(
    "a, b",
    [("/out/x", "/out/xy"), ("/out/raw", "/out/clean"), ("hdfs://nn:9000/out", "hdfs://other:9000/out")],
)
def test_separate_paths_pass(a, b):
    jobs.check_separate(first=a, second=b)
