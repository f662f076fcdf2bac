"""Command line: list the reports, or run one over a folder of tables.

    python -m retailflow list
    python -m retailflow run top_orders_per_day /data/retail --show 20
    python -m retailflow run daily_revenue /data/retail --out /data/out/daily_revenue

``--out`` writes the result as Parquet to a folder that must not exist yet,
instead of printing it. Reports that write files use the session's checkpoint folder
unless they take an ``out`` parameter of their own.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import (
    approx,
    catalog,
    customers,
    deliveries,
    exports,
    forecast,
    items,
    learning,
    line_export,
    mining,
    orders,
    quality,
    revenue,
    status_log,
)
from .session import build_session
from .streaming import jobs

MODULES = (revenue, items, catalog, customers, orders, line_export, exports, quality, approx, mining,
           learning, status_log, deliveries, forecast, jobs)


def reports() -> dict:
    """Every public function of the report modules that takes ``(spark, folder, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("folder", help="folder holding the retail tables as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result to this new folder as Parquet instead of printing")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    result = available[args.report](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
