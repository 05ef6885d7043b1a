"""Command line: list the jobs, or run one against a folder of exported tables.

    python -m quarry list
    python -m quarry run injection_scan /data/exports --show 20
    python -m quarry run blocked_reads /data/exports --output /data/findings/blocked_reads

A job's result is shown or written as parquet.  Jobs that write their own
tables put them under ``spark.checkpoint.dir`` (``--checkpoint-dir``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of ``(spark, data_dir, ...)`` in the plans and streaming packages."""
    from quarry.plans import anomalies, customers, history, ingest, plancache, pool, querylog, reports, widgets
    from quarry.streaming import blocking, injection_alerts, plan_bloat, pool_leaks

    found = {}
    for mod in (customers, querylog, plancache, history, anomalies, pool, reports, widgets, ingest,
                injection_alerts, plan_bloat, blocking, pool_leaks):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet exports")
    run.add_argument("--output", help="write the result here as parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:34s} {summary}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")
    builder = SparkSession.builder.appName(f"quarry-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
