"""Lasting changes in what a product earns, told apart from passing ups and downs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root
from tillroll.runtime import ship_library

MIN_WEEKS = 4
CUT_PRICE = 4.0


def level_cuts(series: np.ndarray, min_size: int = MIN_WEEKS, cut_price: float = CUT_PRICE) -> list[int]:
    """Where to cut a series so that each piece stays close to its own mean.

    A division costs the squared distances from the means, and for each cut ``cut_price``
    times the series' noise times the logarithm of its length. The noise is half the mean
    squared step from one value to the next, which a lasting change hardly moves. The
    cheapest division is built from the end. Costs that agree to 9 digits are equal; then
    fewer cuts win, then earlier ones.
    """
    n = len(series)
    if n < 2 * min_size:
        return []
    # More digits than a double has: sums of squares are large beside their differences.
    values = np.asarray(series, np.longdouble)
    values = values - values.mean()
    price = cut_price * np.mean(np.diff(values) ** 2) / 2 * np.log(np.longdouble(n))
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values**2))

    def cheapest(equal_within: float) -> tuple[float, list[int]]:
        costs, cuts = np.full(n + 1, np.inf, np.longdouble), [[] for _ in range(n + 1)]
        costs[n] = -price
        for start in range(n - min_size, -1, -1):
            ends = np.append(np.arange(start + min_size, n - min_size + 1), n)
            apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
            options = apart + price + costs[ends]
            best = ends[options <= options.min() + equal_within].tolist()
            cuts[start] = min(([end, *cuts[end]] if end < n else [] for end in best), key=lambda c: (len(c), c))
            costs[start] = options.min()
        return costs[0], cuts[0]

    return cheapest(1e-9 * abs(cheapest(0.0)[0]))[1]


def revenue_level_shifts(clean: DataFrame, min_weeks: int = MIN_WEEKS, cut_price: float = CUT_PRICE) -> DataFrame:
    """Weeks from which a product's weekly revenue stays at a new level.

    Returns (stock_code, week_start, level_before, level_after), a row for each shift, with
    the mean weekly revenues around it. Weeks start on Monday; those without any line of any
    product are left out. Lines without a date do not count; null codes are one product.

    Lines are summed per product and week before anything is gathered, so a product's series
    is as long as the calendar, however much of it is sold.
    """
    ship_library(clean.sparkSession)
    checkpoint_root(clean.sparkSession)
    week = F.date_trunc("week", "invoice_date").cast("date")
    sums = clean.where("invoice_date is not null").groupBy("stock_code", week.alias("week")).agg(F.sum("line_total").alias("revenue"))
    series = sums.groupBy("stock_code").agg(F.collect_list("week").alias("weeks"), F.collect_list(F.coalesce("revenue", F.lit(0)).cast("double")).alias("sums")).checkpoint()
    weeks = sorted(r.week for r in series.select(F.explode("weeks").alias("week")).distinct().collect())
    place = {w: i for i, w in enumerate(weeks)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for code, of_code, revenue in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.zeros(len(weeks))
                values[[place[w] for w in of_code]] = revenue
                cuts = level_cuts(values, min_weeks, cut_price)
                for before, cut, after in zip([0, *cuts], cuts, [*cuts[1:], len(weeks)], strict=False):
                    found.append((code, weeks[cut], values[before:cut].mean(), values[cut:after].mean()))
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = (pa.string(), pa.date32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["stock_code", "week_start", "level_before", "level_after"]
            )

    return series.mapInArrow(run, "stock_code string, week_start date, level_before double, level_after double")
