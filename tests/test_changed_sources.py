"""Reports follow their source, and unusual input gives the stated result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import line_total, parse_invoice_date
from tillroll.operators.approximate import approx_distinct
from tillroll.plans import catalog, jobs
from tillroll.streaming.payloads import is_json_object, parsed_payload, text_value


def test_report_follows_a_file_rewritten_at_equal_size(spark, scratch, sf_small):
    raw = spark.read.parquet(f"{sf_small}/invoice_lines.parquet")
    folder = f"{scratch}/invoice_lines.parquet"
    good = raw.where("quantity > 0 and unit_price > 0 and customer_id is not null").limit(1)
    good.withColumn("unit_price", F.lit(2.5)).withColumn("quantity", F.lit(1)).write.parquet(folder)
    assert catalog.total_revenue(spark, scratch).first()[0] == Decimal("2.50")
    good.withColumn("unit_price", F.lit(7.5)).withColumn("quantity", F.lit(1)).write.parquet(f"{scratch}/other")
    name = next(n for n in os.listdir(folder) if n.startswith("part-"))
    crc = f"{folder}/.{name}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    other = next(n for n in os.listdir(f"{scratch}/other") if n.startswith("part-"))
    shutil.copyfile(f"{scratch}/other/{other}", f"{folder}/{name}")
    spark.catalog.refreshByPath(folder)
    assert catalog.total_revenue(spark, scratch).first()[0] == Decimal("7.50")


def test_grown_feed_file_is_read_again(spark, scratch, sf_small):
    feed = spark.read.parquet(f"{sf_small}/line_feed.parquet")
    half = feed.count() // 2
    fresh = f"{scratch}/fresh"
    for folder, rows in ((scratch, feed.orderBy("msg_offset").limit(half)), (fresh, feed)):
        rows.toPandas().to_parquet(_made(f"{folder}/line_feed.parquet"), coerce_timestamps="us")
    before = catalog.stream_ingest_job(spark, scratch).count()
    shutil.copyfile(f"{fresh}/line_feed.parquet", f"{scratch}/line_feed.parquet")
    after = catalog.stream_ingest_job(spark, scratch).count()
    assert before < after == catalog.stream_ingest_job(spark, fresh).count()


def _made(path: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def test_dates_and_totals_at_their_limits(spark):
    df = spark.createDataFrame([("2024-01-05 08:26:00\n", 5e14), ("2024-01-05 08:26:00", 1.005)], "d string, p double")
    rows = df.select(parse_invoice_date("d"), line_total(F.lit(1), "p")).collect()
    assert [tuple(r) for r in rows] == [
        (None, Decimal("500000000000000.00")),
        (dt.datetime(2024, 1, 5, 8, 26), Decimal("1.01")),
    ]


@pytest.mark.parametrize(
    "payload, accepted",
    [
        ('{"InvoiceNo": "1"}', True),
        (' {"InvoiceNo": "0", "InvoiceNo": "1"} ', True),
        ('{"InvoiceNo": "1"} x', False),
        ('{"InvoiceNo": "1"}{"b": 2}', False),
        ('{"InvoiceNo": "1"}, {"b": 2}', False),
        ('[{"InvoiceNo": "1"}]', False),
        ('{"InvoiceNo": "1"', False),
        ("1", False),
        ("null", False),
        ("", False),
        ("HEARTBEAT", False),
    ],
)
def test_only_one_whole_json_object_is_a_payload(spark, payload, accepted):
    parsed = parsed_payload("p")
    row = spark.createDataFrame([(payload,)], "p string").select(is_json_object(parsed), text_value(parsed, "InvoiceNo")).first()
    assert tuple(row) == (accepted, "1" if accepted else None)


def test_empty_text_counts_as_one_distinct_value(spark):
    df = spark.createDataFrame([("",), ("",), (None,), ("a",)], "v string")
    assert df.where("v = ''").agg(approx_distinct("v")).first()[0] == 1
    assert df.agg(approx_distinct("v")).first()[0] == 3


def test_paths_are_compared_as_the_file_system_resolves_them(spark):
    with pytest.raises(jobs.OverlappingPaths):
        jobs.check_separate(first="out/raw", second=os.path.join(os.getcwd(), "out"))
