"""Command line: run the daily refresh, or compute one report.

    python -m stratus refresh --tables DIR --warehouse DIR [--fetch] [--catalog-csv DIR]
    python -m stratus report weather_distribution --tables DIR [--show 20] [--out PATH]
    python -m stratus report weather_distribution --warehouse DIR
    python -m stratus list

A report computes from the input tables with ``--tables``, and reads what
the last refresh stored with ``--warehouse``.

``--master`` picks the Spark master when no cluster session is provided
by ``spark-submit``; writing jobs use ``spark.checkpoint.dir`` from the
session as their shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from stratus.plans import catalog, diagnostics, facts, jobs, landing, refresh, weather
from stratus.plans.stored import STORED_REPORTS, stored_report
from stratus.plans.warehouse import Warehouse
from stratus.session import build_session
from stratus.sources import fetch
from stratus.sources.tables import read_table

REPORT_MODULES = (weather, catalog, facts, diagnostics, landing, jobs)


def reports() -> dict:
    """Every public job of the form ``f(spark, tables_dir) -> DataFrame``, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            extra = [p for p in sig.parameters.values() if p.name not in ("spark", "tables_dir")]
            if (list(sig.parameters)[:2] == ["spark", "tables_dir"] and "DataFrame" in str(sig.return_annotation)
                    and all(p.default is not inspect.Parameter.empty for p in extra)):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stratus")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="run the audited daily refresh into a warehouse")
    run.add_argument("--tables", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--fetch", action="store_true", help="request the forecasts instead of reading weather_payloads")
    run.add_argument("--catalog-csv", help="read the catalog from the CSV files here instead of catalog_rows")
    rep = sub.add_parser("report", help="compute one report")
    rep.add_argument("name")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="compute it from these input tables")
    source.add_argument("--warehouse", help=f"read it from this refreshed warehouse: {', '.join(STORED_REPORTS)}")
    rep.add_argument("--show", type=int, default=20)
    rep.add_argument("--out", help="write the report as Parquet here instead of showing it")
    sub.add_parser("list", help="list the available reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(reports()):
            print(name)
        return 0
    known = STORED_REPORTS if args.command == "report" and args.warehouse else reports()
    if args.command == "report" and args.name not in known:
        parser.error(f"no such report: {args.name}")
    spark = build_session(args.master)
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse)
        inputs = jobs.refresh_inputs(spark, args.tables)
        if args.fetch:
            inputs.requests = fetch.fetch_requests(read_table(spark, args.tables, "locations"))
        inputs.catalog_csv = args.catalog_csv
        run_id = refresh.refresh_all(spark, wh, inputs)
        log = wh.read("pipeline_log").filter(f"run_id = '{run_id}'").orderBy("started_at")
        log.select("stage", "status", "rows_processed", "message").show(truncate=False)
        failed = log.filter("status = 'failed' AND stage <> 'ingest_apps'").count()
        return 1 if failed else 0
    if args.warehouse:
        df = stored_report(Warehouse(spark, args.warehouse), args.name)
    else:
        df = reports()[args.name](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
