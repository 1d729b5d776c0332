"""Command line for the batch run, for ``spark-submit``.

    spark-submit --py-files tillroll.zip tillroll/plans/submit.py \\
        --source hdfs:///shop/invoice_lines --archive hdfs:///shop/archive/raw_csv \\
        --clean hdfs:///shop/clean [--source-format csv] [--report hdfs:///shop/reports]

Runs ``run_pipeline``: profiles and archives the raw lines, stores the clean table and
reads it back, then writes every analysis as a Parquet table under ``--report`` (or
prints the KPI row when no report folder is given).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans.jobs import run_pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean the shop's invoice lines and compute its reports.")
    parser.add_argument("--source", required=True, help="raw invoice lines (Parquet table or CSV folder)")
    parser.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--archive", required=True, help="CSV folder for the raw archive (replaced)")
    parser.add_argument("--clean", required=True, help="Parquet folder for the clean table (replaced)")
    parser.add_argument("--report", help="folder for one Parquet table per analysis (replaced)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tillroll-batch").getOrCreate()
    results = run_pipeline(spark, args.source, args.archive, args.clean, source_format=args.source_format)
    if args.report:
        for name, df in results.items():
            df.write.mode("overwrite").parquet(f"{args.report.rstrip('/')}/{name}")
    else:
        results["kpi_summary"].show(truncate=False)


if __name__ == "__main__":
    main()
