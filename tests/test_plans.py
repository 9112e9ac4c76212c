"""Physical-plan checks: pushed filters, pruned columns, no Python in batch plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from deskpulse.config import DEFAULT_SETTINGS as S
from deskpulse.operators import backlog, contacts, scorecard
from deskpulse.operators.tickets import daily_cohort
from deskpulse.plans import inputs
from deskpulse.sources import issues


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_report_day_filter_reaches_the_call_scan(spark, folder):
    df = contacts.contacts_by_queue(
        inputs.calls(spark, folder), inputs.reported_queues(spark, folder, S), S.report_day, S.zone, S.excluded_queue_names
    )
    text = plan(df)
    assert "GreaterThanOrEqual(queued_at,2025-06-10 04:00:00.0)" in text
    assert "LessThan(queued_at,2025-06-11 04:00:00.0)" in text
    assert "ReadSchema: struct<contact_id:bigint,queued_at:timestamp,queue_id:string>" in text


def test_batch_plans_stay_in_the_jvm(spark, folder):
    tickets = inputs.tickets(spark, folder, S)
    cohort = daily_cohort(tickets, S.project, S.report_day, S.zone)
    frames = [
        scorecard.agent_scorecard(cohort),
        backlog.backlog_ledger(tickets, S.project, S.ledger_start, S.ledger_end, S.zone, S.ledger_opening),
        backlog.backlog_aging(tickets, S.project, S.ledger_start, S.ledger_end, S.zone),
        contacts.call_volume_anomalies(spark, inputs.calls(spark, folder), S.backfill_start, S.backfill_end, S.zone),
    ]
    for df in frames:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_ticket_table_is_scanned_once_per_report(spark, folder):
    tickets = inputs.tickets(spark, folder, S)
    text = plan(backlog.backlog_ledger(tickets, S.project, S.ledger_start, S.ledger_end, S.zone, S.ledger_opening))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


def test_directory_join_happens_after_aggregation(spark, folder):
    df = contacts.contacts_by_queue(
        inputs.calls(spark, folder), inputs.reported_queues(spark, folder, S), S.report_day, S.zone, S.excluded_queue_names
    )
    text = plan(df).split("\n\n")[0]
    join_line = next(i for i, line in enumerate(text.splitlines()) if "Join" in line)
    scan_line = next(i for i, line in enumerate(text.splitlines()) if "Scan parquet" in line)
    assert any("HashAggregate" in line for line in text.splitlines()[join_line:scan_line])


def test_issue_bodies_are_parsed_once(spark, folder):
    parsed = inputs.parsed_issue_pages(spark, folder, S)
    for df in (issues.snapshots(parsed), issues.quarantine(parsed), issues.short_pages(parsed)):
        details = plan(df).split("\n\n", 1)[1]
        assert details.count("from_json(") == 1


def test_plain_counts_over_one_row_per_contact(spark, folder):
    from deskpulse.sources.calls import ingest_queued_calls

    calls = ingest_queued_calls(inputs.calls(spark, folder))
    exact = contacts.hourly_contacts(calls)
    plain = contacts.hourly_contacts(calls, one_row_per_contact=True)
    assert sorted(map(repr, exact.collect())) == sorted(map(repr, plain.collect()))
    assert "count(distinct" not in plan(plain) and "count(distinct" in plan(exact)
