"""Level shifts against a search through all divisions, and on series with known shifts."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import trends


def cheapest_division(series: np.ndarray, size: int = 4) -> list[int]:
    """The best of all divisions, each priced on its own."""
    n = len(series)
    price = 4 * np.mean(np.diff(series) ** 2) / 2 * math.log(n)
    priced = []
    for k in range(n // size):
        for cuts in combinations(range(size, n - size + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= size:
                pieces = [series[a:b] for a, b in zip(edges, edges[1:])]
                priced.append((sum(((p - p.mean()) ** 2).sum() for p in pieces) + k * price, k, list(cuts)))
    low = min(priced)[0]
    return min((k, cuts) for cost, k, cuts in priced if cost <= low * (1 + 1e-9) + 1e-9)[1]


def test_cuts_equal_a_search_through_all_divisions():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(4, 19))
        levels = np.repeat(rng.choice([0, 20, 50, 1000], n // 4 + 1), 4)[:n]
        series = levels + rng.integers(0, 6, n).astype(float)
        assert trends.level_cuts(series) == cheapest_division(series), series
    mirrored = np.array([0, 9, 0, 9, 90, 99, 90, 99, 90, 99, 90, 99, 0, 9, 0, 9.0])
    assert trends.level_cuts(mirrored) == cheapest_division(mirrored)


def test_shifts_are_found_and_flat_products_have_none(spark):
    """One product triples from week 20 on, one has a single good week, one never changes."""
    rng = np.random.default_rng(9)
    monday = dt.datetime(2024, 1, 1)
    rows = []
    for week in range(40):
        at = monday + dt.timedelta(days=7 * week + int(rng.integers(0, 7)), hours=23)
        noise = int(rng.integers(0, 10))
        rows += [("up", at, 100 + noise + 200 * (week >= 20)), (None, at, 50 + noise + 400 * (week == 9)), ("flat", at, 7)]
    rows += [("up", None, 10**6)]
    clean = spark.createDataFrame(rows, "stock_code string, invoice_date timestamp_ntz, units long")
    clean = clean.withColumn("line_total", F.col("units").cast("decimal(18,2)"))
    (shift,) = trends.revenue_level_shifts(clean).collect()
    assert (shift.stock_code, shift.week_start) == ("up", dt.date(2024, 1, 1) + dt.timedelta(weeks=20))
    assert 100 <= shift.level_before < 110 and 300 <= shift.level_after < 310
    assert trends.revenue_level_shifts(clean.limit(0)).count() == 0
