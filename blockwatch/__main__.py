"""The daily refreshes as one command, for a scheduler: `spark-submit` this file, or `python -m blockwatch`.

It ends with an error unless every branch has published, so a refused refresh never passes for a success.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from blockwatch.plans.daily import daily_update


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blockwatch", description="Run the daily homicide and victim refreshes.")
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument("out_dir", help="folder for what is published; keep it from run to run")
    parser.add_argument("--courts-dir", help="folder of the weekly court update")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("blockwatch").getOrCreate()
    status = daily_update(spark, args.data_dir, out_dir=args.out_dir, courts_dir=args.courts_dir).collect()
    for row in status:
        print(f"{row.branch}: {row.status}, {row.rows} rows. {row.detail}")
    if any(row.status != "published" for row in status):
        raise SystemExit("not everything was published")


if __name__ == "__main__":
    main()
