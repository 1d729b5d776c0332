"""tillroll: sales analytics for an online shop's invoice lines, built on PySpark.

The library loads raw invoice lines (Parquet tables, CSV exports, Excel workbooks or a
message feed), profiles and cleans them, and computes the shop's rankings, breakdowns and
headline KPIs. Every transform is a lazy ``DataFrame -> DataFrame`` function; jobs that
store tables take their paths as arguments.
"""

__all__ = ["schema"]
