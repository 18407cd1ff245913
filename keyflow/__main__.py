"""Run one job and write its result: python -m keyflow <module.job> <tables_dir> <output>.

`module.job` names a function of keyflow.plans, such as `text.word_counts`
or `streams.city_user_count`. The session comes from SparkSession.builder,
so spark-submit settings (master, spark.checkpoint.dir, ...) apply.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(job: str):
    """The plan function named `module.job`."""
    module, _, name = job.partition(".")
    if not name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    plans = importlib.import_module(f"keyflow.plans.{module}")
    fn = getattr(plans, name, None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"no job {name!r} in keyflow.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plan function, e.g. text.word_counts")
    parser.add_argument("tables_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"keyflow {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    result.write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
