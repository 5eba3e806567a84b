"""Run the genre rating publication job.

    spark-submit --py-files tagtrends.zip tagtrends/__main__.py INPUT_FOLDER OUTPUT_FOLDER TABLE
    python -m tagtrends INPUT_FOLDER OUTPUT_FOLDER TABLE [--max-files N] [--register FOLDER]

Prints a JSON summary with the records read and those dropped for invalid
genres.  The table's name is entered into a register folder, from which later
sessions open it with ``tagtrends.sinks.names.open_table``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tagtrends.plans.job import rating_job
from tagtrends.sinks.names import remember_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagtrends", description="Publish the daily cumulative genre rating.")
    parser.add_argument("input", help="folder of film export CSV files (nested folders included)")
    parser.add_argument("output", help="folder of the year-partitioned Parquet table")
    parser.add_argument("table", help="catalog table name, optionally after its database: db.table")
    parser.add_argument("--max-files", type=int, default=1, help="data files per year folder (default 1)")
    parser.add_argument("--register", help="folder that keeps the table's name (default: _table_names beside the output folder)")
    args = parser.parse_args(argv)
    parent = args.output.rstrip("/").rpartition("/")[0] or "."
    spark = SparkSession.builder.appName("genre-rating").getOrCreate()
    summary = rating_job(spark, args.input, args.output, args.table, args.max_files)
    remember_table(spark, args.register or f"{parent}/_table_names", args.table)
    print(json.dumps(summary))


if __name__ == "__main__":
    main()
