"""Run one job from the command line, for schedulers and ``spark-submit``.

    python -m sluice outcomes.star_schema /data/tables run_date=2026-12-31
    spark-submit --py-files sluice.zip sluice/__main__.py rentals.report_location_demand /data/tables k=10 --output /data/out/demand

The job is ``<module>.<function>`` from :mod:`sluice.plans`; ``key=value``
arguments become keyword parameters (integers are converted).  The result
is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description="Run a sluice job")
    parser.add_argument("job", help="module.function under sluice.plans, e.g. outcomes.star_schema")
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("params", nargs="*", help="key=value job parameters")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sluice.plans.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"sluice {args.job}").getOrCreate()
    result = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
