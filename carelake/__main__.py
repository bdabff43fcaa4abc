"""Run one job by name and write its result as Parquet.

    python -m carelake JOB BASE_DIR OUTPUT [--mode overwrite] [--target FOLDER]

``BASE_DIR`` holds the input tables as ``<name>.parquet``; the session comes from
``spark-submit`` (or a local session when run directly). Loads, merges and streams keep their table
and progress in ``--target`` and continue there on the next run.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carelake.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--target", help="folder in which a load, merge or stream continues")
    args = parser.parse_args(argv)
    if args.target and "target" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing between runs, so it takes no --target")
    kept = {"target": args.target} if args.target else {}
    spark = SparkSession.builder.appName(f"carelake-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.base_dir, **kept).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
