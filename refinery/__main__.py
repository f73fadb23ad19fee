"""Command line: run the refinement job, publish digests, or write any report.

    python -m refinery refine  --data DIR --namespace spark_catalog.crm --run-id 2026-01-01
    python -m refinery digests --data DIR --namespace spark_catalog.releases
    python -m refinery report  NAME --data DIR --out PATH [--format parquet]
    python -m refinery list

``report`` writes one report (a function of ``refinery.plans`` taking the
session and the data folder) to ``--out``; the output folder must not exist.
"""

from __future__ import annotations

import argparse
import logging
import sys

from refinery.plans import csv_ingest, customers, digests, quality, refine, releases


def reports() -> dict:
    """Every report that takes (spark, data_dir), by name."""
    out = {}
    for module in (customers, csv_ingest, releases, digests, quality):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m refinery")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refine", help="CSV drops to checked layer tables")
    r.add_argument("--data", required=True)
    r.add_argument("--namespace", required=True, help="catalog.schema for the layer tables")
    r.add_argument("--run-id", required=True)
    d = sub.add_parser("digests", help="write every request's digest tables")
    d.add_argument("--data", required=True)
    d.add_argument("--namespace", required=True)
    w = sub.add_parser("report", help="write one report")
    w.add_argument("name")
    w.add_argument("--data", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list report names")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0

    from refinery.session import build_session
    from refinery.operators.checks import verdict

    spark = build_session("refinery")
    if args.command == "refine":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.namespace}")
        report = refine.refine_customers(spark, args.data, args.namespace, args.run_id)
        report.show(truncate=False)
        return 0 if verdict(report).first().verdict == "Success" else 1
    if args.command == "digests":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.namespace}")
        for name, table in digests.publish_digests(spark, args.data, args.namespace).items():
            print(f"{name}: {table}")
        return 0
    fn = reports().get(args.name)
    if fn is None:
        print(f"unknown report {args.name}; see `python -m refinery list`", file=sys.stderr)
        return 2
    fn(spark, args.data).write.format(args.format).mode("errorifexists").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
