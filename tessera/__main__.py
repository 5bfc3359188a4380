"""Run one job from the command line and write its result as Parquet.

    python -m tessera star.monthly_revenue_by_product /data/warehouse /data/out/monthly_revenue

The job is named as ``<module>.<function>`` under ``tessera.plans``.  On a
cluster, submit this module with spark-submit; the session then comes from the
submit command's settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.session import DEFAULT_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. star.daily_revenue")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet data set per table")
    parser.add_argument("output", help="where the job's result is written as Parquet")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    fn = getattr(importlib.import_module(f"tessera.plans.{module_name}"), func_name)
    builder = SparkSession.builder.appName(f"tessera {args.job}")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    fn(spark, args.data_dir).write.mode(args.mode).parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
