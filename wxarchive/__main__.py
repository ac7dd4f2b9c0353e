"""Run one job from the command line.

    spark-submit --py-files wxarchive.zip wxarchive/__main__.py climate.rainfall_by_country_year TABLES_DIR \
        [--output PATH] [--param key=value ...]

The job is ``wxarchive.plans.<module>.<function>``. Its result is written as Parquet to
``--output`` if given, else its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from wxarchive.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wxarchive", description="Run one archive job.")
    parser.add_argument("job", help="module.function under wxarchive.plans, e.g. climate.rainfall_by_country_year")
    parser.add_argument("tables_dir", help="folder holding the stored input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter key=value")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"wxarchive.plans.{module_name}"), func_name)
    params = dict((kv.split("=", 1)[0], _value(kv.split("=", 1)[1])) for kv in args.param)
    spark = build_session(app_name=f"wxarchive {args.job}")
    result = job(spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
