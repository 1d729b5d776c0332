"""Products that customers buy one after another in later orders."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root
from tillroll.runtime import ship_library

MIN_SUPPORT_PCT = 10
MIN_CUSTOMERS = 10
# Customers in one task; following many sequences takes far longer than reading a history.
TASK_CUSTOMERS = 10_000


class History:
    """One customer's purchases, to look up when a sequence of products can be complete.

    Moments are numbered from 0 in time order; ``never`` stands for a moment after all.
    """

    def __init__(self, codes: np.ndarray, moments: np.ndarray, n_codes: int):
        times, at = np.unique(moments, return_inverse=True)
        self.never = len(times)
        self.keys = np.sort(codes * (self.never + 1) + at)
        self.last = np.full(n_codes, -1)
        np.maximum.at(self.last, codes, at)

    def following(self, codes: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The first moment later than ``after`` at which each code was bought."""
        place = np.searchsorted(self.keys, codes * (self.never + 1) + after, side="right")
        found = np.append(self.keys, -1)[place]
        return np.where(found // (self.never + 1) == codes, found % (self.never + 1), self.never)


def _extensions(frequent: list[tuple[int, ...]], n_codes: int) -> list[tuple[int, int]]:
    """(place of a sequence, next code) for all longer sequences that can be frequent.

    Such a sequence without its first code must be frequent as well.
    """
    if len(frequent[0]) == 1:
        return [(i, code) for i in range(len(frequent)) for code in range(n_codes)]
    last_codes = defaultdict(list)
    for codes in frequent:
        last_codes[codes[:-1]].append(codes[-1])
    return [(i, code) for i, codes in enumerate(frequent) for code in last_codes[codes[1:]]]


def _followers(histories: DataFrame, levels: list[np.ndarray], longer: np.ndarray, n_codes: int) -> dict[int, int]:
    """How many customers follow each sequence of ``longer``, by its place; none if missing.

    ``levels`` holds the frequent sequences of 2, 3 and more codes, each as the place of the
    sequence without its last code one level below, and that code.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(longer.shape[1], np.int64)
        for batch in batches:
            for bought in batch.column(0):
                codes, moments = (bought.values.field(i).cast(pa.int64()).to_numpy() for i in (0, 1))
                history = History(codes, moments, n_codes)
                done = history.following(np.arange(n_codes), np.full(n_codes, -1))
                for before, code in levels:
                    done = history.following(code, done[before])
                counts += done[longer[0]] < history.last[longer[1]]
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["place", "n"])

    rows = histories.select("bought").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r.place: r.n for r in rows.collect()}


def purchase_sequences(clean: DataFrame, min_support_pct: int = MIN_SUPPORT_PCT, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Sequences of stock codes that many customers buy in this order, at later and later times.

    Returns (stock_codes, n_customers, confidence) for every sequence of two or more codes
    that at least ``min_support_pct`` percent of all customers and ``min_customers`` of them
    follow. ``confidence`` is their share among those who follow it without its last code.
    Other purchases may lie between, and a code can recur. Lines without a date or a code do
    not count; lines without a customer are one customer.

    Sequences grow by one code in each pass over the customers' histories. A task adds up
    its customers before anything moves, so only counts are shuffled. The Spark driver holds
    the frequent sequences, whose number depends on the support and not on the number of
    customers. A history has one entry for each frequent product and moment of purchase.
    """
    spark = clean.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    bought = clean.where("invoice_date is not null and stock_code is not null").select("customer_id", "stock_code", "invoice_date").distinct().checkpoint()
    customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, -(-customers * min_support_pct // 100))
    buyers = bought.select("customer_id", "stock_code").distinct().groupBy("stock_code").agg(F.count("*").alias("n"))
    single = sorted((r.stock_code, r.n) for r in buyers.where(F.col("n") >= least).collect())
    schema = "stock_codes array<string>, n_customers long, confidence double"
    if not single:
        return spark.createDataFrame([], schema)

    names = [code for code, _ in single]
    numbered = spark.createDataFrame(list(enumerate(names)), "code int, stock_code string")
    tasks = max(spark.sparkContext.defaultParallelism, customers // TASK_CUSTOMERS)
    histories = (
        bought.join(numbered, "stock_code")
        .repartition(tasks, "customer_id")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("code", F.col("invoice_date").alias("at"))).alias("bought"))
        .checkpoint()
    )
    frequent, counts = [(i,) for i in range(len(names))], [n for _, n in single]
    levels, found = [], []
    while frequent and (longer := _extensions(frequent, len(names))):
        followers = _followers(histories, levels, np.array(longer).T, len(names))
        kept = sorted(place for place, n in followers.items() if n >= least)
        levels.append(np.array([longer[place] for place in kept], np.int64).reshape(-1, 2).T)
        found += [
            ([names[c] for c in (*frequent[before], code)], followers[place], followers[place] / counts[before])
            for place in kept
            for before, code in [longer[place]]
        ]
        frequent = [(*frequent[longer[place][0]], longer[place][1]) for place in kept]
        counts = [followers[place] for place in kept]
    return spark.createDataFrame(found, schema)
