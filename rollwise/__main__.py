"""Run one job from the command line.

    python -m rollwise calls.call_summary_job /data/tables --out /data/out/call_summary

The job is named as ``<plans module>.<function>``; it reads the tables folder
and, when it accepts ``out`` and one is given, publishes its result there.
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from rollwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollwise", description="Run a rollwise job over a tables folder.")
    parser.add_argument("job", help="plans module and function, e.g. calls.call_summary_job")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to publish the result under, for jobs that write one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"rollwise.plans.{module_name}"), func_name)
    spark = build_session(f"rollwise {args.job}", master=args.master)
    if args.out and "out" in inspect.signature(job).parameters:
        result = job(spark, args.tables, out=args.out)
        print(f"published {result.count()} rows under {args.out}")
    else:
        job(spark, args.tables).show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
