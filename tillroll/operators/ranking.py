"""Deterministic top-k rankings.

Rankings order by a measure descending and break ties on the group keys ascending, nulls
last, so the same input always gives the same ranks. A top-k runs as Spark's
TakeOrderedAndProject: every task keeps only its k best rows, so only k rows per task
ever reach the final merge, however large or skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending, then each key ascending with nulls last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_ranked(df: DataFrame, measure: str, keys: Sequence[str], n: int | None) -> DataFrame:
    """The ``n`` best rows of ``df`` with a ``rank`` column (1 = best) in front.

    With ``n=None`` every row is ranked; the rows are then sorted with a distributed
    range-partitioned sort and numbered per partition, never gathered in one task.
    """
    order = ranking_order(measure, keys)
    cols = ["rank"] + list(keys) + [measure]
    if n is not None:
        best = df.orderBy(*order).limit(n)
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(*cols)
    return number_sorted_rows(df, order).select(*cols)


def number_sorted_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` 1..N following ``order`` without moving all rows to one partition.

    The rows are sorted once with a range-partitioned sort and that sorted table is
    written to the session's checkpoint folder, so both uses below see the same
    partitions. Each row's rank is its position inside its partition plus the number of
    rows in earlier partitions; the per-partition counts have one row per partition.
    """
    positioned = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's position inside the partition in the lower 33 bits.
    offset_mask = (1 << 33) - 1
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    return (
        positioned.join(F.broadcast(offsets), on="_part")
        .withColumn(
            "rank",
            (F.col("_before") + F.col("_pos").bitwiseAND(F.lit(offset_mask)) + 1).cast("int"),
        )
        .drop("_part", "_pos", "_before")
    )
