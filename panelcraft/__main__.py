"""Command line: ``python -m panelcraft JOB ROOT [--out PATH] [--show N] [--master URL]``.

Runs one job on the tables under ROOT and either writes the result as Parquet to PATH
or prints its first N rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("portfolio", "panel", "transforms", "feed", "screens", "splits", "approx", "store", "streams",
               "linear", "boosting", "signals", "strategies")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"panelcraft.jobs.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not fname.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    jobs[fname] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    ap = argparse.ArgumentParser(prog="panelcraft", description=__doc__)
    ap.add_argument("job", choices=sorted(jobs))
    ap.add_argument("root", help="folder holding ret_sample, ret_feed, mkt_ind and char_lists as Parquet")
    ap.add_argument("--out", help="write the result as Parquet here")
    ap.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    ap.add_argument("--master", default=None, help="Spark master; default: the environment's, else local[*]")
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"panelcraft-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = jobs[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
