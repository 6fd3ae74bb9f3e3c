"""Run a named job from the command line.

    python -m ledgerlake <job> <source_dir> [--run-ts TS] [--root DIR] [--dry-run]
                         [--out DIR] [--show N]

The job's result is written as Parquet to ``--out`` (replacing it) or shown. ``--root``
sets where writing jobs keep their tables (the ``ledgerlake.root`` session setting).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import jobs
from ledgerlake.session import builder_with_defaults


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and list(inspect.signature(f).parameters)[:2]
                  == ["spark", "source_dir"]
                  and inspect.signature(f).return_annotation in ("DataFrame", DataFrame))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--run-ts")
    parser.add_argument("--root")
    parser.add_argument("--out")
    parser.add_argument("--dry-run", action="store_true",
                        help="silver and gold jobs: leave their table as it is; "
                             "alert job: write no alert file")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    builder = builder_with_defaults(SparkSession.builder.appName(f"ledgerlake-{args.job}"))
    if args.root:
        builder = builder.config("ledgerlake.root", args.root)
    spark = builder.getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.run_ts and "run_ts" in params:
        kwargs["run_ts"] = args.run_ts
    for writes in ("publish", "export"):
        if args.dry_run and writes in params:
            kwargs[writes] = False
    result = fn(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
