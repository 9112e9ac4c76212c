"""Command line: run one job over a landing folder and show or count its result.

    python -m deskpulse daily_readout_job --landing /landing --day 2025-06-10
    spark-submit --py-files deskpulse.zip deskpulse/__main__.py agent_scorecard_daily --landing /landing \
        --backfill 2025-03-01 2025-12-01
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from deskpulse.config import DEFAULT_SETTINGS
from deskpulse.plans import backlog_jobs, call_jobs, daily_readout, morning_readouts, report_jobs, ticket_jobs
from deskpulse.sources.sinks import write_report

JOB_MODULES = (call_jobs, ticket_jobs, report_jobs, backlog_jobs, daily_readout, morning_readouts)


def available_jobs() -> dict:
    """Every public job function ``(spark, landing_dir, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:2])
                if params == ["spark", "landing_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print its rows or its row count."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--landing", required=True, help="folder holding <name>.parquet per landed source")
    parser.add_argument("--day", type=date.fromisoformat, help="report day")
    parser.add_argument("--project", help="issue-tracker project of the daily reports")
    parser.add_argument("--zone", help="report time zone")
    parser.add_argument("--backfill", nargs=2, type=date.fromisoformat, metavar=("START", "END"), help="backfill range")
    parser.add_argument("--ledger", nargs=2, type=date.fromisoformat, metavar=("START", "END"), help="days of the backlog ledger")
    parser.add_argument("--opening", type=int, help="open tickets before the ledger's first day")
    parser.add_argument("--as-of", type=date.fromisoformat, help="last day that the ledger may show")
    parser.add_argument("--csv", help="also write the result to this folder as CSV with a header")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints only the count)")
    args = parser.parse_args(argv)

    settings = DEFAULT_SETTINGS
    if args.day:
        # The ledger runs from the first of the month to the morning on which the readout is sent.
        morning = args.day + timedelta(days=1)
        settings = replace(settings, report_day=args.day, ledger_start=args.day.replace(day=1), ledger_end=morning + timedelta(days=1), ledger_as_of=morning)
    if args.project:
        settings = replace(settings, project=args.project)
    if args.zone:
        settings = replace(settings, zone=args.zone)
    if args.backfill:
        settings = replace(settings, backfill_start=args.backfill[0], backfill_end=args.backfill[1])
    if args.ledger:
        settings = replace(settings, ledger_start=args.ledger[0], ledger_end=args.ledger[1], ledger_as_of=args.ledger[1])
    if args.opening is not None:
        settings = replace(settings, ledger_opening=args.opening)
    if args.as_of:
        settings = replace(settings, ledger_as_of=args.as_of)

    spark = SparkSession.builder.appName(f"deskpulse-{args.job}").getOrCreate()
    fn = jobs[args.job]
    takes_settings = "settings" in fn.__code__.co_varnames[: fn.__code__.co_argcount]
    result = fn(spark, args.landing, settings) if takes_settings else fn(spark, args.landing)
    if args.csv:
        write_report(result, args.csv, "csv")
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
