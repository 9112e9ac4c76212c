"""Reviews and reruns, against plain Python over the landed sample and rows made up for the tests."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS
from deskpulse.operators.review import label_of
from deskpulse.operators.tickets import latest_snapshots
from deskpulse.plans import call_jobs, inputs, report_jobs, ticket_jobs
from deskpulse.plans.publish import publish_days
from deskpulse.sources import issues
from deskpulse.sources.landing import read_landed

ZONE = ZoneInfo(DEFAULT_SETTINGS.zone)
UTC = ZoneInfo("UTC")


def seconds(name: str):
    return F.unix_micros(name).alias(name)


def local_day(micros):
    return None if micros is None else datetime.fromtimestamp(micros / 1e6, UTC).astimezone(ZONE).date()


def test_restatements_equal_tables_built_from_the_pages_of_their_time(spark, data_root):
    folder = f"{data_root}/sf0.001"
    snaps = inputs.snapshots(spark, folder, DEFAULT_SETTINGS).persist()
    got = {r.report_date: tuple(r)[1:] for r in ticket_jobs.readout_restatements(spark, folder).collect()}
    assert len(got) == (DEFAULT_SETTINGS.backfill_end - DEFAULT_SETTINGS.backfill_start).days

    def figures(known, day):
        rows = latest_snapshots(known).where("project = '10000'").select(seconds("created_at"), seconds("resolved_at"), "status").collect()
        created = [r for r in rows if local_day(r.created_at) == day]
        return len(created), sum(r.status == "Resolved" for r in created), sum(local_day(r.resolved_at) == day for r in rows)

    for day in (date(2025, 3, 8), date(2025, 6, 10), date(2025, 11, 1)):
        limit = datetime.combine(day + timedelta(days=2), datetime.min.time(), ZONE)
        then, now = figures(snaps.where(F.col("fetched_at") < F.lit(limit)), day), figures(snaps, day)
        assert got[day] == tuple(n for pair in zip(then, now) for n in pair)


def test_customer_review_equals_plain_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    groups = defaultdict(list)
    for r in inputs.tickets(spark, folder, DEFAULT_SETTINGS).select("*", F.unix_micros("created_at").alias("us")).where("project = '10000'").collect():
        if r.organization is not None and (day := local_day(r.us)) and date(2025, 2, 1) <= day < date(2025, 12, 1):
            groups[r.organization, day.replace(day=1)].append(r)
    want = {}
    for (name, month), rows in groups.items():
        before = groups.get((name, (month - timedelta(days=1)).replace(day=1)), [])
        parts = Counter(r.component for r in rows if r.component is not None)
        top = min(parts, key=lambda c: (-parts[c], c.encode())) if parts else None
        want[name, month] = (len(rows), len(before), sum(r.status != "Resolved" for r in rows), sum(r.t1_transfer_date is not None for r in rows), top)
    got = ticket_jobs.customer_review(spark, folder).collect()
    assert {(r.organization, r.month): (r.tickets, r.tickets_before, r.unresolved, r.transferred, r.top_component) for r in got} == want


def test_abandoned_calls_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = call_jobs.abandoned_calls(spark, folder).collect()
    totals = {(r.report_date, r.queue_name): r.contacts_queued for r in call_jobs.contacts_by_queue_daily(spark, folder).collect()}
    assert {(r.day, r.queue_name): r.calls for r in got} == totals
    by_key = {(r.day, r.queue_name): r for r in got}
    for r in got[:200]:
        week = [x for i in range(7) if (x := by_key.get((r.day - timedelta(days=i), r.queue_name)))]
        assert r.abandoned_pct_7d == pytest.approx(100 * sum(x.abandoned for x in week) / sum(x.calls for x in week))


def test_label_spellings(spark, data_root):
    assert label_of(" LIVE  Chat\n") == "live chat" and label_of("José") == "jos\xe9" != label_of("Jose")
    found = ticket_jobs.split_labels(spark, f"{data_root}/sf0.01").collect()
    labels = defaultdict(list)
    for r in found:
        labels[r.field, label_of(r.spelling)].append(r)
    assert labels and all(len(rows) > 1 and max(r.tickets for r in rows) == next(r.tickets for r in rows if r.spelling == rows[0].main_spelling) for rows in labels.values())


def test_rerun_clears_days_without_rows(spark, out_dir):
    def rows(*days):
        return spark.createDataFrame([(i, date(2025, 6, day)) for i, day in enumerate(days)], "n int, report_date date")

    publish_days(rows(1, 2, 3, 9), "t", date(2025, 6, 1), date(2025, 6, 10), out_dir)
    again = publish_days(rows(2), "t", date(2025, 6, 1), date(2025, 6, 5), out_dir)
    assert [r.report_date.day for r in again.collect()] == [2]
    assert sorted(r.report_date.day for r in spark.read.schema("n int, report_date date").parquet(f"{out_dir}/t").collect()) == [2, 9]


def test_projects_keep_their_own_reports(spark, data_root, out_dir):
    folder, other = f"{data_root}/sf0.01", replace(DEFAULT_SETTINGS, project="10200")
    first = report_jobs.unresolved_by_channel_daily(spark, folder, out_dir=out_dir)
    rows = sorted(map(tuple, first.collect()))
    second = report_jobs.unresolved_by_channel_daily(spark, folder, other, out_dir).count()
    assert second < len(rows) and sorted(map(tuple, first.collect())) == rows


def test_text_after_the_json_object_is_malformed(spark):
    good = '{"startAt":0,"maxResults":1,"total":1,"issues":[{"key":"A-1","fields":{}}]}'
    bodies = [good, f" {good}\n", f"{good} trailing", good + good, f"{good},{good}", f"[{good}]", "", "null", good[:-3]]
    pages = spark.createDataFrame([(i, "s", 0, datetime(2025, 6, 1), 200, body) for i, body in enumerate(bodies)], "page_id long, search string, start_at int, fetched_at timestamp, status_code int, body string")
    parsed = issues.parse_pages(pages)
    assert {r.page_id: r.reason for r in issues.quarantine(parsed).collect()} == {i: "malformed" for i in range(2, len(bodies))}
    assert [r.page_id for r in issues.snapshots(parsed).orderBy("page_id").collect()] == [0, 1]


def test_torn_json_line_fails_the_job(spark, out_dir):
    spark.createDataFrame([('{"contact_id": 1}',), ('{"contact_id": 2, "queue',)], "value string").coalesce(1).write.text(f"{out_dir}/queued_calls.json")
    spark.conf.set("deskpulse.landing.format", "json")
    try:
        with pytest.raises(Exception, match="MALFORMED_RECORD|FAILFAST"):
            read_landed(spark, out_dir, "queued_calls").collect()
    finally:
        spark.conf.unset("deskpulse.landing.format")
