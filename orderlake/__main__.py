"""Command line: list the jobs, or run one over a data folder.

    python -m orderlake list
    python -m orderlake run daily_sales_mart --data-dir /data/retail --out /data/marts/daily_sales
    python -m orderlake run quality_report --data-dir /data/retail --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake.queries import checks, exports, loads, models, replays, reports


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of ``orderlake.queries``."""
    found = {}
    for module in (models, loads, checks, reports, exports, replays):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder with one Parquet dataset per input table")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master (default: the launcher's, else local)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}; see 'python -m orderlake list'", file=sys.stderr)
        return 2
    from orderlake.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
