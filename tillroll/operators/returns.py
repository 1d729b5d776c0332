"""Returned goods: cancellation lines, and the purchases that they reverse.

The clean sales table drops cancellations, so its revenue is gross. Matching every
cancellation with the purchase that it takes back puts returns into the month of the sale.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_duplicate_lines, type_clean_lines
from tillroll.operators.metrics import monthly_revenue
from tillroll.runtime import ship_library
from tillroll.schema import MONEY_TYPE, RAW_COLUMNS

# What is stored of a purchase beside the cancellation that reverses it.
PURCHASE_COLUMNS = ["invoice_no", "description", "quantity", "invoice_date", "unit_price", "country"]
PURCHASE_TYPE = "struct<invoice_no: string, description: string, quantity: int, invoice_date: timestamp_ntz, unit_price: double, country: string>"


def cancellation_lines(raw: DataFrame) -> DataFrame:
    """Distinct cancelled lines, typed like clean lines.

    These have an invoice number that starts with ``C`` and a quantity below 0. Customer and
    price do not matter.
    """
    cancelled = raw.select(*RAW_COLUMNS).where(F.col("invoice_no").startswith("C") & (F.col("quantity") < 0))
    return type_clean_lines(drop_duplicate_lines(cancelled))


def cancellation_summary(cancelled: DataFrame) -> DataFrame:
    """Cancelled invoices, units and value per country and month, as positive numbers."""
    return cancelled.groupBy("country", "year", "month").agg(
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum(-F.col("quantity").cast("bigint")).alias("units"),
        F.sum(-F.col("line_total")).cast(MONEY_TYPE).alias("cancelled_value"),
    )


def _timeline(clean: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Purchases and cancellations that can match, as one table; ``line`` is null for purchases."""
    known = "customer_id is not null and stock_code is not null and invoice_date is not null"
    key = ["customer_id", "stock_code", F.col("invoice_date").alias("at")]
    bought = clean.where(known).select(
        *key,
        F.col("quantity").cast("bigint").alias("units"),
        F.struct(*PURCHASE_COLUMNS).alias("purchase"),
        F.lit(None).cast("bigint").alias("line"),
    )
    returned = cancelled.where(known).select(
        *key, (-F.col("quantity").cast("bigint")).alias("units"), F.lit(None).cast(PURCHASE_TYPE).alias("purchase"), "line"
    )
    return bought.unionByName(returned)


class _Open:
    """Purchases of one product by one customer that a later cancellation may still reverse.

    A purchase followed by one of at least as many units is never the latest that fits, so
    units fall from one open purchase to the next and a search by halves finds the match.
    """

    def __init__(self) -> None:
        self.units: list[int] = []
        self.purchases: list = []

    def buy(self, units: int, purchase) -> None:
        while self.units and -self.units[-1] <= units:
            self.units.pop()
            self.purchases.pop()
        self.units.append(-units)
        self.purchases.append(purchase)

    def latest(self, units: int):
        """The latest purchase of at least ``units`` units, or None."""
        at = bisect_right(self.units, -units)
        return self.purchases[at - 1] if at else None


def match_cancellations(clean: DataFrame, cancelled: DataFrame, work_path: str) -> DataFrame:
    """``cancelled`` with the ``purchase`` that each line reverses, null where there is none.

    That is the latest purchase of the same product by the same customer, at or before the
    cancellation, of at least as many units. Lines without customer, product or date match
    nothing. Of several purchases at the same moment the one of most units counts, then the
    last by its other columns.

    All lines are sorted by customer, product and time over many tasks, so one customer with
    very many lines is spread too. Each task reads its part as a stream. What is still open
    at its end is kept for the cancellations of the same product in later parts, which are
    few: one product for each task, with falling units. ``work_path`` holds both tables and
    the numbered cancellations.
    """
    spark = clean.sparkSession
    ship_library(spark)
    cancelled.withColumn("line", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{work_path}/cancelled")
    cancelled = spark.read.parquet(f"{work_path}/cancelled")
    order = ["customer_id", "stock_code", "at", F.col("line").isNotNull(), "units", "purchase", "line"]
    rows = _timeline(clean, cancelled).repartitionByRange(*order).sortWithinPartitions(*order)
    columns = ["part", "customer_id", "stock_code", "units", "purchase", "line"]
    schema = f"part int, customer_id int, stock_code string, units long, purchase {PURCHASE_TYPE}, line long"

    def packed(found: list[tuple], purchase_type: pa.DataType) -> pa.RecordBatch:
        types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), purchase_type, pa.int64())
        values = zip(*found, strict=True) if found else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], columns)

    def matched_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, part, now, purchase_type = None, True, None, _Open(), None
        for batch in batches:
            found, purchases = [], batch.column("purchase")
            purchase_type = purchases.type

            def whole(purchase: int | dict) -> dict:
                """An open purchase, given as its place in this batch or read from an earlier one."""
                return purchase if isinstance(purchase, dict) else purchases[purchase].as_py()

            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "customer_id", "stock_code", "units", "line")), strict=True)
            for i, (part, customer, code, units, line) in enumerate(rows):
                if (customer, code) != key:
                    first = key is None
                    key, now = (customer, code), _Open()
                if line is None:
                    now.buy(units, i)
                    continue
                match = now.latest(units)
                if match is not None or first:
                    found.append((part, customer, code, units, None if match is None else whole(match), line))
            yield packed(found, purchase_type)
            now.purchases = [whole(p) for p in now.purchases]
        if key:
            yield packed([(part, *key, -units, p, None) for units, p in zip(now.units, now.purchases, strict=True)], purchase_type)

    rows.withColumn("part", F.spark_partition_id()).mapInArrow(matched_part, schema).write.mode("overwrite").parquet(f"{work_path}/parts")
    parts = spark.read.schema(schema).parquet(f"{work_path}/parts")

    earlier: defaultdict[tuple, list] = defaultdict(list)
    still_open = parts.where("line is null").orderBy("part", F.desc("units"))
    for row in still_open.toLocalIterator():
        earlier[row.customer_id, row.stock_code].append((row.part, row.units, row.purchase.asDict()))
    carried = spark.sparkContext.broadcast(dict(earlier))

    def matched_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.select(["part", "customer_id", "stock_code", "units", "line"]).to_pylist():
                before = carried.value.get((row["customer_id"], row["stock_code"]), ())
                fits = (p for part, units, p in reversed(before) if part < row["part"] and units >= row["units"])
                found.append((*row.values(), next(fits, None)))
            part, customer, code, units, line, purchase = zip(*found, strict=True) if found else [[]] * 6
            yield packed(list(zip(part, customer, code, units, purchase, line, strict=True)), batch.schema.field("purchase").type)

    lines = parts.where("line is not null")
    found = lines.where("purchase is not null").unionByName(
        lines.where("purchase is null").mapInArrow(matched_earlier, schema).where("purchase is not null")
    )
    return cancelled.join(found.select("line", "purchase"), "line", "left").drop("line")


def net_monthly_revenue(clean: DataFrame, matched: DataFrame) -> DataFrame:
    """Revenue of each month less the value of what was returned of its sales."""
    sold = F.col("purchase.invoice_date")
    returned = (
        matched.where("purchase is not null")
        .groupBy(F.year(sold).alias("of_year"), F.month(sold).alias("of_month"))
        .agg(F.sum(-F.col("line_total")).alias("returned"))
    )
    months = monthly_revenue(clean).withColumnRenamed("revenue", "gross_revenue")
    value = F.coalesce("returned", F.lit(0)).cast(MONEY_TYPE)
    return (
        months.join(returned, (F.col("year") == F.col("of_year")) & (F.col("month") == F.col("of_month")), "left")
        .select("year", "month", "gross_revenue", value.alias("returned_value"), (F.col("gross_revenue") - value).cast(MONEY_TYPE).alias("net_revenue"))
    )
