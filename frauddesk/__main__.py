"""Run one named job from the command line.

    python -m frauddesk monthly_fraud_loss /data/fraud --show 20
    python -m frauddesk evaluate_results /data/fraud --out /data/out/summary --format json

The job reads the delivered tables in the folder and its result is shown, or written with
``--out`` (Parquet by default; jobs with several outputs, such as the split, write each of them
under that folder). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from frauddesk.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``frauddesk.plans.jobs`` that take a session and a folder."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m frauddesk", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the delivered tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"frauddesk-{args.job}").getOrCreate()
    job = known[args.job]
    if args.out and "out" in inspect.signature(job).parameters:
        job(spark, args.folder, out=args.out)
        return
    result = job(spark, args.folder)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
