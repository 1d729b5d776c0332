"""Visits that grow, merge and survive replays as lines arrive in any order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.compare import spark_rows
from tillroll.streaming import visits
from tillroll.streaming.feed import CLEAN_FEED_SCHEMA, read_clean_lines

START = dt.datetime(2024, 2, 28, 23)


def clean_lines(spark, rows):
    """Lines of (offset, customer, hours after the start, invoice number), each worth 1.50."""
    lines = [(i, c, None if h is None else START + dt.timedelta(hours=h), n, Decimal("1.50")) for i, c, h, n in rows]
    return spark.createDataFrame(lines, "msg_offset long, customer_id int, invoice_date timestamp_ntz, invoice_no string, line_total decimal(18,2)")


def plain_visits(rows, gap: int) -> list[tuple]:
    found = []
    for customer in {r[1] for r in rows}:
        last = None
        for _, _, hours, invoice in sorted((r for r in rows if r[1] == customer and r[2] is not None), key=lambda r: r[2]):
            if last is None or hours - last > gap:
                found.append([customer, hours, hours, set(), 0])
            last = hours
            found[-1][2] = hours
            found[-1][3].add(invoice)
            found[-1][4] += 1
    at = [(c, START + dt.timedelta(hours=a), START + dt.timedelta(hours=b), len(n), Decimal("1.50") * k) for c, a, b, n, k in found]
    return sorted(at, key=repr)


@pytest.mark.parametrize("gap", [1, 24])
def test_visits_equal_a_walk_through_the_lines(spark, gap):
    rng = random.Random(gap)
    rows = [(i, rng.choice([1, 1, 2, None]), rng.choice([None, *range(0, 60 * gap, gap), *range(0, 400)]), rng.choice(["a", "b", None])) for i in range(150)]
    assert sorted(map(tuple, visits.customer_visits(clean_lines(spark, rows), gap).collect()), key=repr) == plain_visits(rows, gap)


def test_a_late_line_merges_two_visits(spark, scratch):
    """Two visits 30 hours apart become one when a line between them arrives in a later run."""
    clean, table = f"{scratch}/clean", f"{scratch}/visits"

    def arrive(batch: int, rows) -> list:
        lines = clean_lines(spark, rows)
        fields = [f for f in feed_columns(spark) if f.name not in lines.columns]
        full = lines.selectExpr("*", *(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in fields))
        full.write.parquet(f"{clean}/batch_id={batch}")
        for _ in range(2):
            stream = read_clean_lines(spark, clean, stream=True)
            visits.update_visits(stream, clean, table, f"{scratch}/checkpoint").awaitTermination()
        return spark_rows(visits.current_visits(spark, table).select("customer_id", "n_orders", "revenue"))

    first = arrive(0, [(0, 1, 0, "a"), (1, 1, 30, "b"), (2, None, 0, "c")])
    assert sorted(first, key=repr) == [(1, 1, Decimal("1.50")), (1, 1, Decimal("1.50")), (None, 1, Decimal("1.50"))]
    assert sorted(arrive(1, [(3, 1, 12, "a")]), key=repr) == [(1, 2, Decimal("4.50")), (None, 1, Decimal("1.50"))]


def feed_columns(spark):
    return spark.createDataFrame([], CLEAN_FEED_SCHEMA).drop("batch_id").schema
