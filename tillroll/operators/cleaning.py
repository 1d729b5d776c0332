"""Cleaning of raw invoice lines.

The clean table feeds every analysis. Cleaning keeps lines that name a customer, have a
positive quantity and a positive price, removes lines that are identical in all eight raw
columns, then types the customer id and the date and derives the line total, month and
year. Revenue is gross: cancellations are dropped, not netted.

The three filters are plain comparisons, so Spark pushes them into the Parquet scan. The
deduplication runs after the filters, on raw values. It first spreads the lines over many
tasks, which bounds the memory of each, and uses partial aggregation so that many copies of
one line are merged before the shuffle that brings equal lines together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import customer_id_as_int, line_total, parse_invoice_date
from tillroll.schema import CLEAN_COLUMNS, RAW_COLUMNS

# Reasons reported for removed lines, in the order the tests run.
REASON_NO_CUSTOMER = "no_customer"
REASON_BAD_QUANTITY = "bad_quantity"
REASON_BAD_PRICE = "bad_price"
REASON_DUPLICATE = "duplicate"


def has_customer(df: DataFrame) -> Column:
    """A customer id is present; NaN counts as present."""
    return df["customer_id"].isNotNull()


def has_quantity(df: DataFrame) -> Column:
    """Quantity above 0; negative, zero and null fail."""
    return F.coalesce(df["quantity"] > 0, F.lit(False))


def has_price(df: DataFrame) -> Column:
    """Unit price above 0 and not NaN; zero, negative, NaN and null fail."""
    price = df["unit_price"]
    return F.coalesce((price > 0) & ~F.isnan(price), F.lit(False))


def drop_anonymous(raw: DataFrame) -> DataFrame:
    """Keep lines that name a customer, unchanged and with repeats."""
    return raw.where(raw["customer_id"].isNotNull())


def drop_returns(raw: DataFrame) -> DataFrame:
    """Keep lines with a quantity above 0; cancellations, zero and null quantities go."""
    return raw.where(raw["quantity"] > 0)


def drop_unpriced(raw: DataFrame) -> DataFrame:
    """Keep lines with a unit price above 0 and not NaN."""
    return raw.where((raw["unit_price"] > 0) & ~F.isnan(raw["unit_price"]))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Deal lines over the shuffle partitions, ahead of merging equal ones.

    Merging holds the distinct lines of a task in memory, and a single split of a well
    compressed file can have tens of millions. Copies from different splits go to
    different tasks, so a line repeated very often is still merged by many of them.
    """
    split = lines.withColumn("_split", F.spark_partition_id())
    return split.repartition(*RAW_COLUMNS, "_split").drop("_split")


def drop_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Keep one copy of lines that are equal in all raw columns.

    Nulls are equal to nulls and NaN to NaN; strings compare exactly.
    """
    return spread_lines(raw).dropDuplicates(RAW_COLUMNS)


def cast_customer_id(df: DataFrame) -> DataFrame:
    """Replace the float customer id by its integer part (null if NaN or out of range)."""
    return df.withColumn("customer_id", customer_id_as_int("customer_id"))


def with_line_total(df: DataFrame) -> DataFrame:
    """Add ``line_total``: quantity times price, rounded per line to pence."""
    return df.withColumn("line_total", line_total("quantity", "unit_price"))


def parse_invoice_dates(df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Replace the invoice date text by a timestamp; unparseable text becomes null."""
    return df.withColumn("invoice_date", parse_invoice_date("invoice_date", fmt))


def with_year_month(df: DataFrame) -> DataFrame:
    """Add calendar ``month`` and ``year`` of the (parsed) invoice date."""
    return df.withColumns({"month": F.month("invoice_date"), "year": F.year("invoice_date")})


def year_month_columns(raw: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse the invoice date of raw lines and add its month and year."""
    return with_year_month(parse_invoice_dates(raw, fmt))


def keep_valid(raw: DataFrame) -> DataFrame:
    """The three cleaning filters, in order: customer, quantity, price."""
    return raw.transform(drop_anonymous).transform(drop_returns).transform(drop_unpriced)


def type_clean_lines(valid: DataFrame, fmt: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typing and derived columns of lines that passed filtering and deduplication.

    Columns named in ``keep`` (such as a message offset) are carried in front.
    """
    return (
        valid.withColumns(
            {
                "customer_id": customer_id_as_int("customer_id"),
                "line_total": line_total("quantity", "unit_price"),
                "invoice_date": parse_invoice_date("invoice_date", fmt),
            }
        )
        .transform(with_year_month)
        .select(*keep, *CLEAN_COLUMNS)
    )


def clean_sales(raw: DataFrame, fmt: str | None = None) -> DataFrame:
    """The clean sales table: filter, deduplicate on raw values, then type and derive.

    Output columns: invoice_no, stock_code, description, quantity, invoice_date
    (timestamp_ntz), unit_price, customer_id (int), country, line_total
    (decimal(18,2)), month, year. Other columns keep their raw text.
    """
    return type_clean_lines(drop_duplicate_lines(keep_valid(raw.select(*RAW_COLUMNS))), fmt)


def cleaning_funnel(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """How many raw lines survive each cleaning step, as one row.

    The four filter counts come from one pass over the raw lines; the clean row count
    is a scalar subquery over ``clean`` (the clean table of ``raw`` when it is already
    stored) or else over the deduplicated lines.
    """
    raw = raw.select(*RAW_COLUMNS)
    cust = has_customer(raw)
    qty = cust & has_quantity(raw)
    price = qty & has_price(raw)
    survivors = clean if clean is not None else drop_duplicate_lines(keep_valid(raw))
    clean_rows = survivors.agg(F.count(F.lit(1)))
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(cust).alias("after_customer"),
        F.count_if(qty).alias("after_quantity"),
        F.count_if(price).alias("after_price"),
    ).withColumn("clean_rows", clean_rows.scalar())


# Extra copies of one line are regenerated in chunks of at most this many rows, so a
# line repeated billions of times is expanded by many tasks, not one.
COPY_CHUNK = 10000


def rejected_lines(raw: DataFrame, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """The raw lines that cleaning removes, each with the first reason it fails.

    Filter failures are named no_customer, bad_quantity or bad_price. Among lines that
    pass, every copy beyond the first of a group of identical lines is a duplicate.
    Identical lines are identical, so the duplicates are regenerated from the count of
    each group (merged map-side, like the deduplication itself) instead of matching rows
    back with a join: each group's extra copies are cut into chunks of at most
    ``copy_chunk``, the chunks are spread over tasks by hash, and each chunk is expanded.
    Together with the deduplicated lines, the output covers the input as a multiset.
    """
    raw = raw.select(*RAW_COLUMNS)
    reason = (
        F.when(~has_customer(raw), F.lit(REASON_NO_CUSTOMER))
        .when(~has_quantity(raw), F.lit(REASON_BAD_QUANTITY))
        .when(~has_price(raw), F.lit(REASON_BAD_PRICE))
    )
    tagged = raw.withColumn("reason", reason)
    failed = tagged.where(F.col("reason").isNotNull())
    extra = (
        tagged.where(F.col("reason").isNull())
        .transform(spread_lines)
        .groupBy(*RAW_COLUMNS)
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .where(F.col("_extra") > 0)
    )
    chunk = F.lit(copy_chunk)
    chunks = extra.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / chunk)))
    ).withColumn("_copies", F.least(chunk, F.col("_extra") - F.col("_chunk") * chunk))
    copies = (
        chunks.repartition(*RAW_COLUMNS, "_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*RAW_COLUMNS)
        .withColumn("reason", F.lit(REASON_DUPLICATE))
    )
    return failed.unionByName(copies)
