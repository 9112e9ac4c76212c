"""Change-log reports against counts made day by day in Python; all tickets and changes are made up."""

import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import change_log

UTC, ZONE = timezone.utc, "America/New_York"
START, END = date(2025, 2, 20), date(2025, 4, 10)  # the clocks change in between
CHANGE_SCHEMA = "change_id bigint, ticket_key string, changed_at timestamp, field string, from_value string, to_value string"


def midnight(day):
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(ZONE)).astimezone(UTC)


@pytest.fixture(scope="module")
def log():
    rng, tickets, changes = random.Random(5), [], []
    for i in range(40):
        created = midnight(date(2025, 2, 10)) + timedelta(hours=rng.randrange(1100))
        tickets.append((f"T-{i}", "10000" if i % 8 else "20000", created if i % 13 else None))
        for _ in range(rng.randrange(9)):
            field = rng.choice(["status", "assignee", "resolution"])
            value = rng.choice({"status": ["New", "new", "Resolved", None], "assignee": ["Ann", "Bo", None], "resolution": ["Done", None]}[field])
            changes.append((len(changes), f"T-{i}", created + timedelta(hours=rng.choice([0, 5, 5, 700, rng.randrange(900)])), field, None, value))
    changes += rng.sample(changes, 20) + [(9999, "unknown", midnight(START), "assignee", None, "Ann")]
    rng.shuffle(changes)
    return tickets, changes


def frames(spark, log):
    return spark.createDataFrame(log[0], "ticket_key string, project string, created_at timestamp"), spark.createDataFrame(log[1], CHANGE_SCHEMA)


def value_at(changes, key, field, moment):
    known = [(at, number, value) for number, ticket, at, name, _, value in changes if ticket == key and name == field and at < moment]
    return max(known, key=lambda c: c[:2])[2] if known else None


def test_workloads_equal_counts_of_every_day(spark, log):
    expected = {}
    for day in (START + timedelta(i) for i in range((END - START).days)):
        closes = midnight(day + timedelta(1))
        for key, project, created in log[0]:
            name = value_at(log[1], key, "assignee", closes)
            if project == "10000" and created and created < closes and name and value_at(log[1], key, "resolution", closes) is None:
                n, oldest = expected.get((day, name), (0, created))
                expected[day, name] = n + 1, min(oldest, created)
    found = change_log.agent_workload_daily(*frames(spark, log), "10000", START, END, ZONE).collect()
    assert len(found) == len(expected) > 50
    assert {(r.day, r.assignee): (r.open_tickets, r.oldest_created_at.astimezone(UTC)) for r in found} == expected


def test_blocks_make_up_each_span_of_days_once(spark):
    spans = [(a, b) for a in range(23) for b in range(a + 1, 24)]
    blocks = spark.createDataFrame(spans, "a int, b int").select("a", "b", change_log._blocks(F.col("a"), F.col("b"), 23).alias("blocks"))
    for row in blocks.collect():
        assert sorted(day for size, begin in row.blocks for day in range(begin, begin + size)) == list(range(row.a, row.b))


def test_hours_equal_a_count_of_hours(spark, log):
    expected, keys = {}, {key for key, project, _ in log[0] if project == "10000"}
    first = min(c[2] for c in log[1])
    for key in keys:
        for i in range(int((midnight(END) - first) / timedelta(hours=1))):
            hour = first + timedelta(hours=i)
            status = value_at(log[1], key, "status", hour + timedelta(minutes=1))
            if status:
                expected.setdefault((hour.astimezone(ZoneInfo(ZONE)).date().replace(day=1), status), []).append(key)
    found = change_log.time_in_status(*frames(spark, log), "10000", END, ZONE).collect()
    assert {(r.month, r.status): (r.hours, r.tickets) for r in found} == {k: (len(v), len(set(v))) for k, v in expected.items()}


def test_later_changes_never_alter_past_days(spark, log):
    tickets, changes = frames(spark, log)
    cut = date(2025, 3, 20)
    known = changes.where(F.col("changed_at") < F.lit(midnight(cut)))

    def days(report, column, end, *more):
        now, then = (report(tickets, c, "10000", START, END, ZONE, *more).where(F.col(column) < F.lit(end)) for c in (changes, known))
        assert now.count() > 0
        return now.exceptAll(then).count() + then.exceptAll(now).count()

    assert days(change_log.scorecards_as_they_stood, "report_date", cut - timedelta(1)) == 0
    assert days(change_log.ledger_with_reopenings, "day", cut, 100) == 0
    assert days(change_log.agent_workload_daily, "day", cut) == 0


def test_reopened_tickets_count_on_their_day(spark):
    day = [midnight(START + timedelta(i)) for i in range(6)]
    # Resolved twice in a row, reopened, reopened again without effect, resolved; then a reopening before any resolution.
    values = [(1, "A", "Done"), (2, "A", "Fixed"), (3, "A", None), (3, "A", None), (4, "A", "Done"), (2, "B", None)]
    changes = [(i, key, day[at], "resolution", None, value) for i, (at, key, value) in enumerate(values)]
    tickets = [("A", "10000", day[0]), ("B", "10000", day[1])]
    ledger = change_log.ledger_with_reopenings(*frames(spark, (tickets, changes)), "10000", START, START + timedelta(6), ZONE, 10)
    got = [tuple(r)[1:] for r in ledger.orderBy("day").collect()]
    assert got == [(10, 1, 0, 0, 11), (11, 1, 0, 1, 11), (11, 0, 0, 0, 11), (11, 0, 1, 0, 12), (12, 0, 0, 1, 11), (11, 0, 0, 0, 11)]


def test_reports_without_any_change(spark):
    empty = frames(spark, ([("A", "10000", None)], []))
    assert change_log.agent_workload_daily(*empty, "10000", START, END, ZONE).count() == 0
    assert change_log.time_in_status(*empty, "10000", END, ZONE).count() == 0
    assert change_log.scorecards_as_they_stood(*empty, "10000", START, END, ZONE).count() == 0
    assert {r.total for r in change_log.ledger_with_reopenings(*empty, "10000", START, END, ZONE, 7).collect()} == {7}
