"""Edge cases of the report semantics, on rows built by the tests (all made up)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import backlog, contacts, volume
from deskpulse.operators.tickets import daily_cohort
from deskpulse.functions.time import parse_issue_timestamp

ZONE = "America/New_York"
TICKETS_DDL = (
    "ticket_key string, project string, channel string, created_at timestamp, updated_at timestamp, "
    "resolved_at timestamp, assignee string, t1_transfer_date string, status string, organization string, "
    "component string"
)
CALLS_DDL = "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp"


def ticket(key, created, resolved=None, project="10000", channel="Email", status="Open"):
    return (key, project, channel, created, resolved or created, resolved, "ann", None, status, None, None)


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_empty_ledger_range_gives_no_rows(spark):
    tickets = spark.createDataFrame([ticket("T-1", utc(2023, 8, 20, 12))], TICKETS_DDL)
    ledger = backlog.backlog_ledger(tickets, "10000", date(2023, 8, 20), date(2023, 8, 20), ZONE, 5)
    assert ledger.count() == 0
    flow = backlog.daily_ticket_flow(tickets, date(2023, 8, 22), date(2023, 8, 20), ZONE, project="10000")
    assert flow.count() == 0


def test_balance_may_go_negative(spark):
    rows = [ticket(f"T-{i}", utc(2023, 7, 1, 12), utc(2023, 8, 20, 15), status="Resolved") for i in range(4)]
    tickets = spark.createDataFrame(rows, TICKETS_DDL)
    ledger = backlog.backlog_ledger(tickets, "10000", date(2023, 8, 20), date(2023, 8, 21), ZONE, 1).collect()
    assert [(r.started, r.created, r.resolved, r.total) for r in ledger] == [(1, 0, 4, -3)]


def test_no_tickets_gives_a_flat_ledger(spark):
    tickets = spark.createDataFrame([], TICKETS_DDL)
    ledger = backlog.backlog_ledger(tickets, "10000", date(2023, 8, 18), date(2023, 8, 21), ZONE, 7).collect()
    assert [(r.started, r.total) for r in ledger] == [(7, 7), (7, 7), (7, 7)]


def test_repeated_hour_of_the_autumn_change_sums_into_one_row(spark):
    # 01:30 EDT and 01:30 EST on 2023-11-05 are an hour apart but the same local hour.
    calls = spark.createDataFrame(
        [
            (1, utc(2023, 11, 5, 5, 30), "q1", "a1", "VOICE", utc(2023, 11, 5, 5, 31)),
            (2, utc(2023, 11, 5, 6, 30), "q1", "a1", "VOICE", utc(2023, 11, 5, 6, 31)),
            (3, utc(2023, 11, 5, 6, 40), "q1", "a1", "VOICE", utc(2023, 11, 5, 6, 41)),
        ],
        CALLS_DDL,
    )
    queues = spark.createDataFrame([("q1", "Billing")], "queue_id string, queue_name string")
    rows = contacts.phone_by_hour(calls, queues, date(2023, 11, 5), ZONE, ()).collect()
    assert [(r.hour, r.calls) for r in rows] == [(1, 3)]


def test_days_with_daylight_changes_still_fold_into_fourteen_bands(spark):
    for day in (date(2023, 3, 12), date(2023, 11, 5)):
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        calls = spark.createDataFrame(
            [(i, start + timedelta(hours=i), "q1", "a1", "VOICE", start + timedelta(hours=i)) for i in range(30)], CALLS_DDL
        )
        queues = spark.createDataFrame([("q1", None)], "queue_id string, queue_name string")
        phone = contacts.phone_by_hour(calls, queues, day, ZONE, ("Sandbox",))
        tickets = spark.createDataFrame([], "channel string, hour int, tickets bigint")
        matrix = volume.hourly_volume(tickets, phone).collect()
        assert len(matrix) == 1 and len(matrix[0]) == 15
        hours_in_day = 23 if day.month == 3 else 25
        assert sum(v for k, v in matrix[0].asDict().items() if k != "channel") == hours_in_day


def test_mixed_offsets_land_in_the_report_zone(spark):
    texts = spark.createDataFrame(
        [("T-1", "2023-08-20T09:15:00.000-0400"), ("T-2", "2023-08-20T13:15:00.000+0000"), ("T-3", "2023-08-20T10:15:00.000-0300")],
        "ticket_key string, created string",
    )
    tickets = texts.select(
        "ticket_key",
        F.lit("10000").alias("project"),
        F.lit("Email").alias("channel"),
        parse_issue_timestamp(F.col("created")).alias("created_at"),
    )
    cohort = daily_cohort(tickets, "10000", date(2023, 8, 20), ZONE)
    hours = volume.tickets_by_channel_hour(cohort, ["Email"], ZONE).collect()
    assert [(r.hour, r.tickets) for r in hours] == [(9, 3)]


def _aging_brute_force(rows, start, days):
    from zoneinfo import ZoneInfo

    counts = {}
    for _, _, _, created, _, resolved, *_ in rows:
        if created is None:
            continue
        for i in range(days):
            day = start + timedelta(days=i)
            # Compare and subtract in UTC: aware datetimes sharing a tzinfo compare by wall clock.
            closing = datetime.combine(day + timedelta(days=1), datetime.min.time(), ZoneInfo(ZONE)).astimezone(timezone.utc)
            if created < closing and (resolved is None or resolved >= closing):
                age = (closing - created) // timedelta(days=1)
                band = "0-1" if age <= 1 else "2-7" if age <= 7 else "8-30" if age <= 30 else "31+"
                counts[(day, band)] = counts.get((day, band), 0) + 1
    return counts


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_backlog_aging_matches_a_day_by_day_count(spark, seed):
    import random
    from zoneinfo import ZoneInfo

    rng = random.Random(seed)
    start, days = date(2023, 10, 28), 12  # spans the end of daylight saving time
    midnights = [datetime.combine(start + timedelta(days=i), datetime.min.time(), ZoneInfo(ZONE)) for i in range(-40, days + 2)]

    def instant():
        base = rng.choice(midnights).astimezone(timezone.utc)
        return base + rng.choice([timedelta(0), timedelta(microseconds=1), -timedelta(microseconds=1), timedelta(hours=rng.randint(0, 23))])

    rows = []
    for i in range(120):
        created = instant()
        resolved = None if rng.random() < 0.4 else instant()  # some resolve before they were created
        rows.append(ticket(f"T-{i}", created, resolved))
    tickets = spark.createDataFrame(rows, TICKETS_DDL)
    got = {(r.day, r.band): r.open_tickets for r in backlog.backlog_aging(tickets, "10000", start, start + timedelta(days=days), ZONE).collect()}
    assert got == _aging_brute_force(rows, start, days)
