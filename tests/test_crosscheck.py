"""Each job against its DuckDB SQL restatement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from deskpulse.plans import backlog_jobs, call_jobs, change_log_jobs, daily_readout, history_jobs, inputs, insight_jobs, report_jobs, ticket_jobs
from deskpulse.sources.landing import LANDED_TABLES

PAIRS = {
    "current_tickets": (ticket_jobs.current_tickets, inputs.CURRENT_TICKETS_SQL),
    "scan_queue_directory": (call_jobs.scan_queue_directory, inputs.SCAN_QUEUE_DIRECTORY_SQL),
    "standard_queues": (call_jobs.standard_queues, inputs.STANDARD_QUEUES_SQL),
    "scan_agent_directory": (call_jobs.scan_agent_directory, inputs.SCAN_AGENT_DIRECTORY_SQL),
    "ingest_queued_calls": (call_jobs.ingest_queued_calls, inputs.INGEST_QUEUED_CALLS_SQL),
    "daily_cohort": (ticket_jobs.daily_cohort, ticket_jobs.DAILY_COHORT_SQL),
    "ticket_ttr": (ticket_jobs.ticket_ttr, ticket_jobs.TICKET_TTR_SQL),
    "ticket_local_times": (ticket_jobs.ticket_local_times, ticket_jobs.TICKET_LOCAL_TIMES_SQL),
    "validate_tickets": (ticket_jobs.validate_tickets, ticket_jobs.VALIDATE_TICKETS_SQL),
    "created_per_day_by_channel": (ticket_jobs.created_per_day_by_channel, ticket_jobs.CREATED_PER_DAY_BY_CHANNEL_SQL),
    "resolved_per_day": (ticket_jobs.resolved_per_day, ticket_jobs.RESOLVED_PER_DAY_SQL),
    "reopened_tickets": (ticket_jobs.reopened_tickets, ticket_jobs.REOPENED_TICKETS_SQL),
    "issue_page_quarantine": (ticket_jobs.issue_page_quarantine, ticket_jobs.ISSUE_PAGE_QUARANTINE_SQL),
    "short_issue_pages": (ticket_jobs.short_issue_pages, ticket_jobs.SHORT_ISSUE_PAGES_SQL),
    "agent_scorecard": (report_jobs.agent_scorecard, report_jobs.AGENT_SCORECARD_SQL),
    "agent_scorecard_by_project": (report_jobs.agent_scorecard_by_project, report_jobs.AGENT_SCORECARD_BY_PROJECT_SQL),
    "unresolved_by_channel": (report_jobs.unresolved_by_channel, report_jobs.UNRESOLVED_BY_CHANNEL_SQL),
    "unresolved_by_channel_daily": (report_jobs.unresolved_by_channel_daily, report_jobs.UNRESOLVED_BY_CHANNEL_DAILY_SQL),
    "unresolved_details": (report_jobs.unresolved_details, report_jobs.UNRESOLVED_DETAILS_SQL),
    "tickets_by_channel_hour": (report_jobs.tickets_by_channel_hour, report_jobs.TICKETS_BY_CHANNEL_HOUR_SQL),
    "channel_hour_grid": (report_jobs.channel_hour_grid, report_jobs.CHANNEL_HOUR_GRID_SQL),
    "hourly_volume": (report_jobs.hourly_volume, report_jobs.HOURLY_VOLUME_SQL),
    "hourly_contacts": (call_jobs.hourly_contacts, call_jobs.HOURLY_CONTACTS_SQL),
    "contacts_in_standard_queues": (call_jobs.contacts_in_standard_queues, call_jobs.CONTACTS_IN_STANDARD_QUEUES_SQL),
    "enriched_contacts": (call_jobs.enriched_contacts, call_jobs.ENRICHED_CONTACTS_SQL),
    "contacts_by_queue": (call_jobs.contacts_by_queue, call_jobs.CONTACTS_BY_QUEUE_SQL),
    "contacts_by_queue_daily": (call_jobs.contacts_by_queue_daily, call_jobs.CONTACTS_BY_QUEUE_DAILY_SQL),
    "busiest_queues_daily": (call_jobs.busiest_queues_daily, call_jobs.BUSIEST_QUEUES_DAILY_SQL),
    "phone_by_hour": (call_jobs.phone_by_hour, call_jobs.PHONE_BY_HOUR_SQL),
    "validate_queue_directory": (call_jobs.validate_queue_directory, call_jobs.VALIDATE_QUEUE_DIRECTORY_SQL),
    "duplicate_call_deliveries": (call_jobs.duplicate_call_deliveries, call_jobs.DUPLICATE_CALL_DELIVERIES_SQL),
    "late_call_report": (call_jobs.late_call_report, call_jobs.LATE_CALL_REPORT_SQL),
    "contacts_by_agent_daily": (call_jobs.contacts_by_agent_daily, call_jobs.CONTACTS_BY_AGENT_DAILY_SQL),
    "validate_call_references": (call_jobs.validate_call_references, call_jobs.VALIDATE_CALL_REFERENCES_SQL),
    "weekly_demand_profile": (call_jobs.weekly_demand_profile, call_jobs.WEEKLY_DEMAND_PROFILE_SQL),
    "daily_ticket_flow": (backlog_jobs.daily_ticket_flow, backlog_jobs.DAILY_TICKET_FLOW_SQL),
    "backlog_ledger": (backlog_jobs.backlog_ledger, backlog_jobs.BACKLOG_LEDGER_SQL),
    "backlog_ledger_full_span": (backlog_jobs.backlog_ledger_full_span, backlog_jobs.BACKLOG_LEDGER_FULL_SPAN_SQL),
    "backlog_ledger_by_project": (backlog_jobs.backlog_ledger_by_project, backlog_jobs.BACKLOG_LEDGER_BY_PROJECT_SQL),
    "ledger_continuation": (backlog_jobs.ledger_continuation, backlog_jobs.LEDGER_CONTINUATION_SQL),
    "backlog_aging": (backlog_jobs.backlog_aging, backlog_jobs.BACKLOG_AGING_SQL),
    "backlog_aging_by_channel": (backlog_jobs.backlog_aging_by_channel, backlog_jobs.BACKLOG_AGING_BY_CHANNEL_SQL),
    "scan_contact_metrics": (call_jobs.scan_contact_metrics, call_jobs.SCAN_CONTACT_METRICS_SQL),
    "metric_page_gaps": (call_jobs.metric_page_gaps, call_jobs.METRIC_PAGE_GAPS_SQL),
    "contacts_by_queue_from_metrics": (call_jobs.contacts_by_queue_from_metrics, call_jobs.CONTACTS_BY_QUEUE_FROM_METRICS_SQL),
    "phone_by_hour_from_metrics": (call_jobs.phone_by_hour_from_metrics, call_jobs.PHONE_BY_HOUR_FROM_METRICS_SQL),
    "reconcile_calls_with_metrics": (call_jobs.reconcile_calls_with_metrics, call_jobs.RECONCILE_CALLS_WITH_METRICS_SQL),
    "call_volume_anomalies": (call_jobs.call_volume_anomalies, call_jobs.CALL_VOLUME_ANOMALIES_SQL),
    "scan_issue_pages": (ticket_jobs.scan_issue_pages, ticket_jobs.SCAN_ISSUE_PAGES_SQL),
    "time_to_resolve_curve": (ticket_jobs.time_to_resolve_curve, ticket_jobs.TIME_TO_RESOLVE_CURVE_SQL),
    "status_timeline": (ticket_jobs.status_timeline, ticket_jobs.STATUS_TIMELINE_SQL),
    "agent_scorecard_daily": (report_jobs.agent_scorecard_daily, report_jobs.AGENT_SCORECARD_DAILY_SQL),
    "agent_scorecard_weekly": (report_jobs.agent_scorecard_weekly, report_jobs.AGENT_SCORECARD_WEEKLY_SQL),
    "unresolved_details_export": (report_jobs.unresolved_details_export, report_jobs.UNRESOLVED_DETAILS_EXPORT_SQL),
    "hourly_volume_daily": (report_jobs.hourly_volume_daily, report_jobs.HOURLY_VOLUME_DAILY_SQL),
    "hourly_volume_from_metrics": (report_jobs.hourly_volume_from_metrics, report_jobs.HOURLY_VOLUME_FROM_METRICS_SQL),
    "upsert_tickets_incremental": (ticket_jobs.upsert_tickets_incremental, ticket_jobs.UPSERT_TICKETS_INCREMENTAL_SQL),
    "ticket_volume_forecast": (ticket_jobs.ticket_volume_forecast, ticket_jobs.TICKET_VOLUME_FORECAST_SQL),
    "ticket_forecast_accuracy": (ticket_jobs.ticket_forecast_accuracy, ticket_jobs.TICKET_FORECAST_ACCURACY_SQL),
    "working_hours_ttr": (history_jobs.working_hours_ttr, history_jobs.WORKING_HOURS_TTR_SQL),
    "calls_as_named_then": (history_jobs.calls_as_named_then, history_jobs.CALLS_AS_NAMED_THEN_SQL),
    "missing_metric_hours": (history_jobs.missing_metric_hours, history_jobs.MISSING_METRIC_HOURS_SQL),
    "peak_open_tickets": (history_jobs.peak_open_tickets, history_jobs.PEAK_OPEN_TICKETS_SQL),
    "frequent_status_paths": (insight_jobs.frequent_status_paths, insight_jobs.FREQUENT_STATUS_PATHS_SQL),
    "queues_sharing_staff": (insight_jobs.queues_sharing_staff, insight_jobs.QUEUES_SHARING_STAFF_SQL),
    "time_in_status": (change_log_jobs.time_in_status, change_log_jobs.TIME_IN_STATUS_SQL),
    "ledger_with_reopenings": (change_log_jobs.ledger_with_reopenings, change_log_jobs.LEDGER_WITH_REOPENINGS_SQL),
    "scorecards_as_they_stood": (change_log_jobs.scorecards_as_they_stood, change_log_jobs.SCORECARDS_AS_THEY_STOOD_SQL),
    "agent_workload_daily": (change_log_jobs.agent_workload_daily, change_log_jobs.AGENT_WORKLOAD_DAILY_SQL),
    "daily_readout_job": (daily_readout.daily_readout_job, daily_readout.DAILY_READOUT_JOB_SQL),
}
ORDERED = {
    "agent_scorecard",
    "unresolved_by_channel",
    "hourly_volume",
    "hourly_volume_from_metrics",
    "contacts_by_queue",
    "backlog_ledger",
    "ledger_continuation",
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, name):
    job, sql = PAIRS[name]
    expected = [tuple(_norm(x) for x in row) for row in _duck(folder).execute(sql).fetchall()]
    df = job(spark, folder)
    got = [tuple(_norm(x) for x in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
    if name in ORDERED:
        assert got == expected
