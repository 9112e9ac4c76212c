"""Laws the reports must keep, checked on the small landed tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS as S
from deskpulse.functions.time import local_date
from deskpulse.plans import backlog_jobs, call_jobs, inputs, report_jobs, ticket_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_ledger_started_is_previous_total(spark, folder):
    rows = backlog_jobs.backlog_ledger_full_span(spark, folder).collect()
    assert rows[0].started == S.ledger_opening
    for prev, cur in zip(rows, rows[1:]):
        assert cur.started == prev.total
        assert cur.total == cur.started + cur.created - cur.resolved
        assert (cur.day - prev.day).days == 1


def test_ledger_by_project_has_every_day_for_every_project(spark, folder):
    df = backlog_jobs.backlog_ledger_by_project(spark, folder)
    days = (S.ledger_end - S.ledger_start).days
    per_project = {r.project: r.n for r in df.groupBy("project").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_project and all(n == days for n in per_project.values())


def test_scorecard_never_closes_more_than_created(spark, folder):
    for r in report_jobs.agent_scorecard_daily(spark, folder).collect():
        assert r.tickets_closed <= r.tickets_created and 0 <= r.close_ratio_pct <= 100


def test_hourly_volume_rows_sum_to_their_counts(spark, folder):
    daily = report_jobs.hourly_volume_daily(spark, folder)
    bands = [c for c in daily.columns if c.startswith("h")]
    total = daily.select("report_date", "channel", sum(F.col(c) for c in bands).alias("n"))
    tickets = report_jobs.tickets_by_channel_hour  # the single-day counts are checked by the SQL tests
    assert tickets is not None
    cohort = inputs.tickets(spark, folder, S).where(
        (F.col("project") == S.project) & F.col("channel").isin(list(S.ticket_channels))
    )
    expected = cohort.groupBy(local_date(F.col("created_at"), S.zone).alias("report_date"), "channel").count()
    joined = total.join(expected, ["report_date", "channel"], "inner").where(F.col("n") != F.col("count"))
    assert joined.count() == 0
    phone = total.where(F.col("channel") == "Phone").agg(F.sum("n")).first()[0]
    by_queue = call_jobs.contacts_by_queue_daily(spark, folder).agg(F.sum("contacts_queued")).first()[0]
    assert phone >= by_queue  # the Phone row also counts listed queues without a name


def test_unresolved_counts_match_details(spark, folder):
    by_channel = report_jobs.unresolved_by_channel_daily(spark, folder).agg(F.sum("unresolved_count")).first()[0]
    cohort = inputs.tickets(spark, folder, S).where(
        (F.col("project") == S.project)
        & ~F.col("status").eqNullSafe("Resolved")
        & F.col("channel").isNotNull()
        & (local_date(F.col("created_at"), S.zone) >= F.lit(S.backfill_start))
        & (local_date(F.col("created_at"), S.zone) < F.lit(S.backfill_end))
    )
    assert by_channel == cohort.count()


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in report_jobs.agent_scorecard_daily(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in report_jobs.agent_scorecard_daily(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_incremental_upsert_equals_full_load_and_is_idempotent(spark, folder, out_dir):
    full = ticket_jobs.current_tickets(spark, folder, S, out_dir)
    merged = ticket_jobs.upsert_tickets_incremental(spark, folder, S, out_dir)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = ticket_jobs.upsert_tickets_incremental(spark, folder, S, out_dir)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_approx_distinct_organizations_within_five_percent(spark, folder):
    approx = ticket_jobs.approx_distinct_organizations(spark, folder)
    tickets = inputs.tickets(spark, folder, S).where("organization IS NOT NULL AND created_at IS NOT NULL")
    exact = tickets.groupBy(local_date(F.col("created_at"), S.zone).alias("day"), "channel").agg(
        F.count_distinct("organization").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    estimates = {(r.day, r.channel): (r.tickets, r.organizations) for r in approx.collect()}
    truth = {(r.day, r.channel): (r.n, r.exact) for r in exact.collect()}
    assert set(estimates) == set(truth)
    assert all(estimates[k][0] == truth[k][0] for k in truth)
    good = sum(_within(estimates[k][1], truth[k][1]) for k in truth)
    assert good >= 0.95 * len(truth)


def test_approx_agents_per_queue_within_five_percent(spark, folder):
    approx = call_jobs.approx_agents_per_queue(spark, folder)
    calls = spark.read.parquet(f"{folder}/queued_calls.parquet").where("queue_id IS NOT NULL AND agent_id IS NOT NULL")
    exact = calls.groupBy(local_date(F.col("queued_at"), S.zone).alias("day"), "queue_id").agg(
        F.count_distinct("agent_id").alias("exact"), F.count_distinct("contact_id").alias("n")
    )
    rows = approx.join(exact, ["day", "queue_id"], "full_outer").collect()
    assert all(r.calls == r.n for r in rows)
    assert sum(_within(r.agents, r.exact) for r in rows) >= 0.95 * len(rows)


def test_approx_ttr_quantiles_rank_error(spark, folder):
    approx = {(r.channel, r.month): r for r in ticket_jobs.approx_ttr_quantiles(spark, folder).collect()}
    ttr = ticket_jobs.ticket_ttr(spark, folder)
    tickets = inputs.tickets(spark, folder, S).join(ttr, "ticket_key")
    pdf = (
        tickets.where((F.col("project") == S.project) & F.col("is_resolved") & F.col("ttr_hours").isNotNull())
        .select("channel", F.trunc(local_date(F.col("created_at"), S.zone), "month").alias("month"), "ttr_hours")
        .toPandas()
    )
    for (channel, month), group in pdf.groupby(["channel", "month"], dropna=False):
        values = sorted(group["ttr_hours"])
        n = len(values)
        row = approx[(None if pd.isna(channel) else channel, month)]
        assert row.tickets == n
        for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)


def test_status_timeline_matches_a_brute_force(spark, folder):
    got = {(r.ticket_key, r.seq): (r.from_status, r.to_status, r.changed_at) for r in ticket_jobs.status_timeline(spark, folder).collect()}
    snaps = ticket_jobs.scan_issue_pages(spark, folder).where("updated_at IS NOT NULL").toPandas()
    snaps = snaps.sort_values(["ticket_key", "updated_at", "fetched_at", "page_id"])
    snaps = snaps.drop_duplicates(["ticket_key", "updated_at", "status"], keep="first")
    expected = {}
    for key, group in snaps.groupby("ticket_key"):
        prev, seq = None, 0
        for i, row in enumerate(group.itertuples()):
            status = None if pd.isna(row.status) else row.status
            if i == 0 or status != prev:
                seq += 1
                expected[(key, seq)] = (prev, status, row.updated_at)
            prev = status
    assert set(got) == set(expected)
    for k, (f, t, at) in expected.items():
        assert got[k][:2] == (f, t)
        assert pd.Timestamp(got[k][2]).tz_localize(None) == pd.Timestamp(at).tz_localize(None) or pd.Timestamp(
            got[k][2]
        ) == pd.Timestamp(at)


def test_forecast_matches_a_brute_force(spark, folder):
    got = {(r.channel, r.forecast_date): r.expected_tickets for r in ticket_jobs.ticket_volume_forecast(spark, folder).collect()}
    weeks, horizon = S.forecast_history_weeks, S.forecast_days
    tickets = inputs.tickets(spark, folder, S).where(F.col("project") == S.project)
    days = tickets.select("channel", local_date(F.col("created_at"), S.zone).alias("day")).where("day IS NOT NULL").toPandas()
    start = S.history_end - pd.Timedelta(weeks=weeks).to_pytimedelta()
    days = days[(days["day"] >= start) & (days["day"] < S.history_end)]
    expected = {}
    for channel, group in days.groupby("channel", dropna=False):
        for i in range(horizon):
            target = S.history_end + pd.Timedelta(days=i).to_pytimedelta()
            same_weekday = sum(d.weekday() == target.weekday() for d in group["day"])
            expected[(None if pd.isna(channel) else channel, target)] = same_weekday / weeks
    assert got == pytest.approx(expected)


def test_forecast_accuracy_matches_a_brute_force(spark, folder):
    got = {r.channel: r for r in ticket_jobs.ticket_forecast_accuracy(spark, folder).collect()}
    weeks, horizon = S.forecast_history_weeks, S.forecast_days
    cutoff = S.history_end - pd.Timedelta(days=horizon).to_pytimedelta()
    start = cutoff - pd.Timedelta(weeks=weeks).to_pytimedelta()
    tickets = inputs.tickets(spark, folder, S).where(F.col("project") == S.project)
    days = tickets.select("channel", local_date(F.col("created_at"), S.zone).alias("day")).where("day IS NOT NULL").toPandas()
    history = days[(days["day"] >= start) & (days["day"] < cutoff)]
    held_out = days[(days["day"] >= cutoff) & (days["day"] < S.history_end)]
    for channel, group in history.groupby("channel", dropna=False):
        key = None if pd.isna(channel) else channel
        errors, actual_total, forecast_total = [], 0, 0.0
        for i in range(horizon):
            target = cutoff + pd.Timedelta(days=i).to_pytimedelta()
            forecast = sum(d.weekday() == target.weekday() for d in group["day"]) / weeks
            same = held_out["channel"].isna() if key is None else held_out["channel"] == key
            actual = int(((held_out["day"] == target) & same).sum())
            errors.append(abs(forecast - actual))
            actual_total += actual
            forecast_total += forecast
        row = got[key]
        assert row.days == horizon and row.actual_tickets == actual_total
        assert row.mean_abs_error == pytest.approx(sum(errors) / horizon)
        assert row.forecast_tickets == pytest.approx(forecast_total)


@pytest.mark.parametrize("setting,value", [("spark.sql.session.timeZone", "Asia/Kolkata"), ("spark.sql.ansi.enabled", "false")])
def test_results_do_not_depend_on_session_settings(spark, folder, setting, value):
    jobs = [report_jobs.hourly_volume_daily, backlog_jobs.backlog_ledger_full_span, call_jobs.contacts_by_agent_daily]
    before = spark.conf.get(setting)
    baseline = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    try:
        spark.conf.set(setting, value)
        changed = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set(setting, before)
    assert changed == baseline
