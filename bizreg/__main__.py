"""Run one job from the command line, e.g. under spark-submit::

    spark-submit --py-files bizreg.zip bizreg/__main__.py bizreg.plans.build:registry_wide \\
        s3://bucket/registry snapshot=2402 --output s3://bucket/out/registry_wide

The job is given as ``module:function`` and called with the session, the
registry root and any ``name=value`` parameters.  Values are text (snapshot
tags such as ``0113`` must stay text); write ``name:int=value`` for an
integer.  The result is written as Parquet to ``--output`` or, without it, a
sample is shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name.endswith(":int"):
        return name[: -len(":int")], int(value)
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bizreg", description="Run one registry job.")
    parser.add_argument("job", help="module:function, e.g. bizreg.plans.build:registry_wide")
    parser.add_argument("root", help="registry root, landing folder or lake the job reads")
    parser.add_argument("params", nargs="*", help="name=value (text) or name:int=value parameters of the job")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    params = dict(_parameter(p) for p in args.params)
    spark = SparkSession.builder.appName(f"bizreg {function_name}").getOrCreate()
    result = job(spark, args.root, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
