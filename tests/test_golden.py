"""The six daily reports over a hand-built landing with hand-derived results."""

from datetime import date
from pathlib import Path

import pytest

from deskpulse.plans import backlog_jobs, call_jobs, daily_readout, report_jobs, ticket_jobs
from tests import fixtures

S = fixtures.SETTINGS


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return fixtures.land(spark, str(tmp_path_factory.mktemp("landing")))


def test_contacts_by_queue(spark, landing, out_dir):
    rows = call_jobs.contacts_by_queue(spark, landing, S, out_dir).collect()
    assert [(r.queue_name, r.contacts_queued) for r in rows] == [("Billing", 5), ("Technical", 4)]


def test_enriched_contacts_keep_unknown_queue_with_null_name(spark, landing):
    rows = call_jobs.enriched_contacts(spark, landing, S).collect()
    unknown = [r for r in rows if r.queue_id == "q9"]
    assert len(unknown) == 1 and unknown[0].queue_name is None and unknown[0].username == "agent.one"
    assert not [r for r in rows if r.queue_name == "Sandbox"]
    assert sum(r.contacts_queued for r in rows) == 3 + 2 + 4 + 1


def test_backlog_ledger(spark, landing, out_dir):
    rows = backlog_jobs.backlog_ledger(spark, landing, S, out_dir).collect()
    assert [(r.day, r.started, r.created, r.resolved, r.total) for r in rows] == [
        (date(2023, 8, 18), 10, 1, 0, 11),
        (date(2023, 8, 19), 11, 0, 0, 11),
        (date(2023, 8, 20), 11, 8, 5, 14),
        (date(2023, 8, 21), 14, 1, 1, 14),
    ]


def test_ledger_continuation_equals_one_ledger(spark, landing, out_dir):
    rows = backlog_jobs.ledger_continuation(spark, landing, S, out_dir).collect()
    assert [(r.day, r.started, r.total) for r in rows] == [(date(2023, 8, 20), 11, 14), (date(2023, 8, 21), 14, 14)]


def test_agent_scorecard(spark, landing, out_dir):
    rows = report_jobs.agent_scorecard(spark, landing, S, out_dir).collect()
    got = [(r.assignee, r.tickets_created, r.tickets_closed, r.avg_ttr_hours, r.close_ratio_text, r.band) for r in rows]
    assert got == [
        ("cy", 1, 1, 0.12, "100.0%", "green"),
        ("ann", 4, 3, 2.0, "75.0%", "amber"),
        ("bo", 2, 0, None, "0.0%", "red"),
    ]


def test_unresolved_reports(spark, landing, out_dir):
    by_channel = report_jobs.unresolved_by_channel(spark, landing, S, out_dir).collect()
    assert [(r.channel, r.unresolved_count) for r in by_channel] == [("Email", 1), ("Phone", 1)]
    details = {r.ticket_key: r for r in report_jobs.unresolved_details(spark, landing, S, out_dir).collect()}
    assert set(details) == {"T-4", "T-5", "T-6"}
    assert details["T-5"].ttr_hours == 1.0 and details["T-4"].ttr_hours is None
    assert details["T-4"].status == "Open" and details["T-5"].component == "Scheduling"


def test_hourly_volume(spark, landing, out_dir):
    rows = report_jobs.hourly_volume(spark, landing, S, out_dir).collect()
    matrix = {r.channel: r.asDict() for r in rows}
    assert [r.channel for r in rows] == ["Email", "Live Chat", "Portal", "Phone"]
    nonzero = {ch: {k: v for k, v in row.items() if k != "channel" and v} for ch, row in matrix.items()}
    assert nonzero == {
        "Email": {"h12am_6am": 1, "h6pm": 1, "h7pm_11pm": 1},
        "Live Chat": {"h7am": 1},
        "Portal": {"h12am_6am": 1, "h7pm_11pm": 1},
        "Phone": {"h12am_6am": 3, "h7am": 6},
    }


def test_current_tickets_latest_update_wins_and_bad_pages_are_quarantined(spark, landing, out_dir):
    tickets = {r.ticket_key: r for r in ticket_jobs.current_tickets(spark, landing, S, out_dir).collect()}
    assert len(tickets) == 10
    assert tickets["T-4"].status == "Open" and tickets["T-4"].resolved_at is None
    bad = {r.page_id: r.reason for r in ticket_jobs.issue_page_quarantine(spark, landing, S, out_dir).collect()}
    assert bad == {3: "http_error", 4: "malformed", 5: "missing_body"}
    reopened = ticket_jobs.reopened_tickets(spark, landing, S).collect()
    assert [(r.ticket_key, r.current_status) for r in reopened] == [("T-4", "Open")]


def test_short_pages(spark, landing):
    rows = ticket_jobs.short_issue_pages(spark, landing, S).collect()
    assert [(r.page_id, r.expected, r.landed) for r in rows] == [(2, 2, 1)]


def test_metric_pages(spark, landing):
    rows = call_jobs.scan_contact_metrics(spark, landing).collect()
    # Page 2 re-lands page 1; the continuation page and the second hour are read once each.
    assert sorted((r.queue_id, r.agent_id, r.contacts_queued) for r in rows) == sorted(
        [("q1", "a1", 3.0), ("q3", "a1", 7.0), ("q2", None, None), ("q1", "a2", 2.0)]
    )
    gaps = call_jobs.metric_page_gaps(spark, landing).collect()
    assert [r.next_token for r in gaps] == ["tok-lost"]
    totals = {r.queue_name: r.contacts_queued for r in call_jobs.contacts_by_queue_from_metrics(spark, landing, S).collect()}
    assert totals == {"Billing": 5, "Technical": 0}


def test_daily_readout_job_is_rerunnable(spark, landing, out_dir):
    first = {r.report: r.row_count for r in daily_readout.daily_readout_job(spark, landing, S, out_dir).collect()}
    again = {r.report: r.row_count for r in daily_readout.daily_readout_job(spark, landing, S, out_dir).collect()}
    assert first == again == {
        "contacts_by_queue": 2,
        "backlog_ledger": 4,
        "agent_scorecard": 3,
        "unresolved_by_channel": 2,
        "unresolved_details": 3,
        "hourly_volume": 4,
    }


def test_backfills_agree_with_the_single_day(spark, landing, out_dir):
    daily = report_jobs.agent_scorecard_daily(spark, landing, S, out_dir).where("report_date = DATE'2023-08-20'")
    assert sorted((r.assignee, r.close_ratio_pct) for r in daily.collect()) == [("ann", 75.0), ("bo", 0.0), ("cy", 100.0)]
    volume = report_jobs.hourly_volume_daily(spark, landing, S, out_dir).collect()
    phone_days = sorted(r.report_date for r in volume if r.channel == "Phone")
    assert phone_days == [date(2023, 8, 18), date(2023, 8, 19), date(2023, 8, 20), date(2023, 8, 21)]
    exported = report_jobs.unresolved_details_export(spark, landing, S, out_dir).count()
    again = report_jobs.unresolved_details_export(spark, landing, S, out_dir).count()
    assert exported == again == 4  # T-4, T-5, T-6 and T-10


def test_daily_readouts_of_two_days_share_the_ticket_table(spark, landing, out_dir):
    from dataclasses import replace

    first = {r.report: r.row_count for r in daily_readout.daily_readout_job(spark, landing, replace(S, report_day=date(2023, 8, 19)), out_dir).collect()}
    second = {r.report: r.row_count for r in daily_readout.daily_readout_job(spark, landing, S, out_dir).collect()}
    assert second["agent_scorecard"] == 3 and second["hourly_volume"] == 4 and second["unresolved_details"] == 3
    assert first["agent_scorecard"] == 0
    assert len(list(Path(out_dir).glob("ticket_table/*/version-*"))) == 1
