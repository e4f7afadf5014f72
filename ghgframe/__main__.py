"""Run one job from the command line and write its result.

    python -m ghgframe list
    python -m ghgframe <job> <data_dir> <output_dir> [--state TX] [--year 2020]
                       [--format parquet|csv] [--master URL]

Every job of ``ghgframe.plans`` and ``ghgframe.streaming`` that takes
``(spark, data_dir)`` can be run; the result is written to ``output_dir``,
which must not exist yet.  ``--state`` and ``--year`` run the job for one state or year:
jobs with such parameters get them, the results of others are filtered.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import functions as F

from ghgframe.plans import agency, emitters, facts, geo, outputs, readings, reports, service
from ghgframe.streaming import pages as page_streams
from ghgframe.streaming import readings as reading_streams

MODULES = [emitters, facts, geo, outputs, readings, reports, service, agency, reading_streams,
           page_streams]


def jobs() -> dict:
    """Every public function of ``(spark, data_dir)`` whose other parameters have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def run_job(job, spark, data_dir: str, **chosen):
    """The result of ``job`` for the given values of ``state`` and ``year`` (None: all)."""
    chosen = {name: value for name, value in chosen.items() if value is not None}
    own = inspect.signature(job).parameters
    result = job(spark, data_dir, **{n: v for n, v in chosen.items() if n in own})
    for name in chosen.keys() - own.keys():
        if name not in result.columns:
            raise ValueError(f"{job.__name__} has no {name} to choose by")
        result = result.where(F.col(name) == chosen[name])
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ghgframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--state", type=str.upper, help="only this state code")
    parser.add_argument("--year", type=int, help="only this year")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder ('list' shows jobs)")
    from ghgframe.session import build_session, remove_saved
    spark = build_session(master=args.master)
    result = run_job(available[args.job], spark, args.data_dir, state=args.state,
                     year=args.year)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    remove_saved(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
