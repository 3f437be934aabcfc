"""Run one job from the command line.

    python -m adstream ctr_report /data/tables --param as_of=2024-03-31T00:00:00 \\
        --output /data/reports/ctr

On a cluster, ship the package and submit this file:
``spark-submit --py-files adstream.zip adstream/__main__.py ctr_report ...``.
``--param name=value`` sets a job parameter (numbers are passed as numbers);
without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adstream.plans import ctr, events, listings, messages, models, pages, streams

MODULES = [ctr, messages, events, listings, pages, streams, models]


def jobs() -> dict:
    """Every public job function, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adstream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()), metavar="JOB",
                        help="one of: " + ", ".join(sorted(jobs())))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"adstream-{args.job}").getOrCreate()
    df = jobs()[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
