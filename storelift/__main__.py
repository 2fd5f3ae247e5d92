"""Run one job over a data folder: ``python -m storelift JOB FOLDER [OUTPUT]``.

JOB is the name of a job function in ``storelift.plans`` (for example
``weekly_lift`` or ``lake_quality_report``). Without OUTPUT the first rows are
printed; with OUTPUT the result is written there as Parquet (the folder must
not exist yet). ``python -m storelift --list`` names every job.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from storelift.session import build_session

PLAN_MODULES = ("campaigns", "counters", "design", "geography", "lake", "landing", "maintenance", "reports")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"storelift.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and not attr.startswith("run_"):
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m storelift", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:32s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
