"""A month of readouts against the single-day reports, and the files that they are sent as."""

import csv
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS
from deskpulse.plans import backlog_jobs, call_jobs, report_jobs, ticket_jobs
from deskpulse.plans.morning_readouts import export_days, morning_readouts

REPORTS = {"contacts_by_queue", "backlog_ledger", "agent_scorecard", "unresolved_by_channel", "unresolved_details", "hourly_volume"}


def read_csv(folder) -> list[list[str]]:
    [path] = Path(folder).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as lines:
        return list(csv.reader(lines))


def test_month_equals_single_days(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in morning_readouts(spark, folder, out_dir=out_dir).orderBy("report_date").collect()]
    assert [r[0] for r in rows] == [date(2025, 6, 1) + timedelta(days=i) for i in range(30)]
    files = Path(out_dir) / "morning_readouts/project=10000/files"
    assert {path.name for path in files.iterdir() if path.is_dir()} == REPORTS

    for day in (date(2025, 6, 1), date(2025, 6, 10), date(2025, 6, 30)):
        morning = day + timedelta(days=1)
        settings = replace(DEFAULT_SETTINGS, report_day=day, ledger_start=date(2025, 6, 1), ledger_end=morning + timedelta(days=1), ledger_as_of=morning)
        single = {
            "contacts_by_queue": call_jobs.contacts_by_queue(spark, folder, settings),
            "backlog_ledger": backlog_jobs.backlog_ledger(spark, folder, settings),
            "agent_scorecard": report_jobs.agent_scorecard(spark, folder, settings),
            "unresolved_by_channel": report_jobs.unresolved_by_channel(spark, folder, settings),
            "unresolved_details": report_jobs.unresolved_details(spark, folder, settings),
            "hourly_volume": report_jobs.hourly_volume(spark, folder, settings),
        }
        found = {name: read_csv(files / name / f"report_date={day}") for name in REPORTS}
        for name, report in single.items():
            assert found[name][0] == report.columns and len(found[name]) == report.count() + 1, (name, day)
        assert [r[0] for r in found["contacts_by_queue"][1:]] == [r.queue_name for r in single["contacts_by_queue"].collect()]
        ledger = single["backlog_ledger"].collect()
        assert [r[0] for r in found["backlog_ledger"][1:]] == [str(r.day) for r in ledger]
        calls = sum(r.contacts_queued for r in single["contacts_by_queue"].collect())
        new = ticket_jobs.daily_cohort(spark, folder, settings).count()
        want = (day, day.strftime("%m/%d/%y"), morning.strftime("%m/%d/%y"), calls, new, single["unresolved_details"].count(), ledger[-1].total)
        assert want in rows


def test_files_keep_text_and_are_replaced(spark, out_dir):
    # Made-up names with everything that could break a line of CSV.
    names = ['a,b "c"', "two\nlines", "carriage\rreturn", " José \t", "\\", '\\"', "日本", '"']
    table = spark.createDataFrame([(date(2025, 6, 1), i, name) for i, name in enumerate(names)], "report_date date, n int, name string")
    days = date(2025, 6, 1), date(2025, 6, 3)
    export_days(table, out_dir, *days, order=["n"])
    assert read_csv(f"{out_dir}/report_date=2025-06-01") == [["n", "name"], *[[str(i), name] for i, name in enumerate(names)]]
    assert read_csv(f"{out_dir}/report_date=2025-06-02") == [["n", "name"]]

    export_days(table.where("n = 0").withColumn("report_date", F.lit(date(2025, 6, 2))), out_dir, *days)
    assert read_csv(f"{out_dir}/report_date=2025-06-01") == [["n", "name"]]
    assert read_csv(f"{out_dir}/report_date=2025-06-02") == [["n", "name"], ["0", names[0]]]
