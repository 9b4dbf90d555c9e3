"""Command line: list the jobs, or run one on a folder of tables and store its result as Parquet.

    python -m quarry list
    python -m quarry run segment_ranking /data/tables --out /data/results/segments
    python -m quarry run top_books_by_genre_revenue /data/tables --param genre_id=3 --param n=10 --show 10

Parameters are given as ``name=value``; values are read as Python literals where possible (numbers, tuples)
and as text otherwise.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable

from quarry.plans import bookstore, functions, listing_etl, listing_files, listing_history, listings, matrices, passengers, transactions

MODULES = [listings, listing_etl, listing_files, listing_history, bookstore, transactions, passengers, matrices, functions]


def jobs() -> dict[str, Callable]:
    """Every public function of the plan modules whose first parameters are ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, such as local[8]; omit when submitted to a cluster")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from quarry.session import build_session

    spark = build_session(f"quarry-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
