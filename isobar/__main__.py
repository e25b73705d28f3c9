"""Run one job from the command line.

    python -m isobar <job> <data_dir> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing earlier output).  ``python -m isobar list``
prints the job names.  ``python -m isobar prepare <data_dir> --out FOLDER`` makes a
data folder of clean readings, on which all further jobs run faster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from isobar.catalog import JOBS
from isobar.plans.ingest import prepare_folder


def main() -> None:
    parser = argparse.ArgumentParser(prog="isobar")
    parser.add_argument("job", help="job name, 'list' or 'prepare'")
    parser.add_argument("data_dir", nargs="?", help="folder with weather_raw, city_attributes, zones")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.appName(f"isobar-{args.job}").getOrCreate()
    if args.job == "prepare":
        prepare_folder(spark, args.data_dir, args.out)
        return
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
