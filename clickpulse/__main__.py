"""Command line: run one job over a data folder and show or store its result.

    python -m clickpulse list
    python -m clickpulse run top_users /data/clicks --show 20
    python -m clickpulse run ingest_clicks /data/clicks --out /data/out/events

The session takes its master and settings from ``spark-submit`` or the
environment; jobs always run in UTC.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``(spark, data_dir) -> DataFrame``, by name."""
    from clickpulse.plans import archive, dashboard, ingest, models, store
    from clickpulse.streaming import jobs as streams

    found = {}
    for module in (dashboard, store, ingest, models, archive, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            needed = [p.name for p in sig.parameters.values() if p.default is p.empty]
            if needed == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from clickpulse.session import build_session

    spark = build_session(f"clickpulse-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
