"""Command line: land extracts, build the mart, run checks, draw a sample.

    python -m paymatch land   RAW_DIR LANDING_ROOT
    python -m paymatch build  LANDING_ROOT MART_TARGET [--warn-only]
    python -m paymatch check  LANDING_ROOT
    python -m paymatch sample LANDING_ROOT OUT_DIR [-n 2000] [--seed 42]
    python -m paymatch report NAME LANDING_ROOT [--out DIR]
    python -m paymatch report NAME MART_TARGET --mart [--order-status S] [--recon-status S] [--method M]

On a cluster, submit this file with spark-submit; the cluster supplies the
master and the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import csv
import sys

from paymatch.plans import quality, reports, sampling
from paymatch.plans.medallion import medallion_build
from paymatch.session import build_session
from paymatch.sources.csv import csv_export
from paymatch.sources.landing import land_raw_extracts

REPORTS = ("filter_options", "kpi_summary", "status_breakdown", "method_breakdown", "monthly_gap",
           "underpaid_queue", "recon_status_counts", "discount_aware_triage",
           "seller_break_exposure", "monthly_status_trend", "payment_method_mix", "break_aging")

DASHBOARD = REPORTS[:6]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paymatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("land", help="land raw CSV extracts as typed Parquet")
    p.add_argument("raw_dir")
    p.add_argument("root")
    p = sub.add_parser("build", help="build and publish the mart, gated by the checks")
    p.add_argument("root")
    p.add_argument("target")
    p.add_argument("--warn-only", action="store_true")
    p = sub.add_parser("check", help="run the 27 data checks; exit 1 on any failure")
    p.add_argument("root")
    p = sub.add_parser("sample", help="write a coherent CSV sample of the tables")
    p.add_argument("root")
    p.add_argument("out_dir")
    p.add_argument("-n", type=int, default=sampling.DEFAULT_N)
    p.add_argument("--seed", type=int, default=sampling.DEFAULT_SEED)
    p = sub.add_parser("report", help="print one report over the mart")
    p.add_argument("name", choices=REPORTS)
    p.add_argument("root", help="landing root, or the stored mart with --mart")
    p.add_argument("--mart", action="store_true", help="read a stored mart; needed for the filters")
    p.add_argument("--order-status", action="append")
    p.add_argument("--recon-status", action="append")
    p.add_argument("--method", action="append")
    p.add_argument("--out", help="write CSV files to this new folder instead of printing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "land":
        land_raw_extracts(spark, args.raw_dir, args.root).show(truncate=False)
        return 0
    if args.command == "build":
        result = medallion_build(spark, args.root, args.target, warn_only=args.warn_only)
        for o in result.outcomes:
            print(f"{o.status:8s} {o.model}.{o.column} {o.check} {'' if o.failures is None else o.failures}")
        print("published" if result.published else "not published")
        return 0 if result.ok or (args.warn_only and result.published) else 1
    if args.command == "check":
        suite = quality.quality_suite(spark, args.root)
        results = spark.createDataFrame(suite.collect(), suite.schema)
        results.show(len(quality.SUITE), truncate=False)
        return 1 if quality.failed_checks(results) else 0
    if args.command == "sample":
        run_dir = sampling.new_run_dir(args.out_dir)
        sampling.coherent_sample(spark, args.root, run_dir, args.n, args.seed).show()
        print(run_dir)
        return 0
    if args.mart:
        if args.name not in DASHBOARD:
            parser.error(f"{args.name} is built from a landing root, not from a stored mart")
        chosen = reports.dashboard(spark, args.root, args.order_status, args.recon_status, args.method)
        report = chosen[args.name]
    else:
        report = getattr(reports, args.name)(spark, args.root)
    if args.out:
        csv_export(report, args.out)
        return 0
    lines = csv.writer(sys.stdout)
    lines.writerow(report.columns)
    lines.writerows(report.toLocalIterator())
    return 0


if __name__ == "__main__":
    sys.exit(main())
