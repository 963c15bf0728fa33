"""Run one named job and write its result.

    python -m chainlens JOB TABLES_DIR OUTPUT_DIR [--format parquet|csv]

``TABLES_DIR`` holds the tables as ``<name>.parquet``. The result is
written into a new folder of ``OUTPUT_DIR``, as its current report."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chainlens.operators.sizing import clear_materialized
from chainlens.plans.catalog import JOBS
from chainlens.sources.outputs import write_report


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="chainlens")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("tables")
    ap.add_argument("output")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"chainlens-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables)
    write_report(df, args.output, args.format)
    clear_materialized(spark)


if __name__ == "__main__":
    main()
