"""Working hours, names as of a call, the metric calendar and open-ticket peaks against plain versions; all rows are made up."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from deskpulse.config import WorkingWeek
from deskpulse.operators.directory_history import calls_as_named_then, name_spans, with_name_then
from deskpulse.operators.open_tickets import peak_open_tickets
from deskpulse.operators.working_time import with_working_hours
from deskpulse.sources.metrics import request_hours

UTC = timezone.utc
ZONE = "America/New_York"


@pytest.mark.parametrize(
    "week",
    [
        WorkingWeek(holidays=(date(2025, 3, 10),)),
        WorkingWeek(opens=0, closes=24, weekdays=(6, 7, 1)),  # at work while the clocks change
        WorkingWeek(zone="Asia/Kathmandu", opens=9, closes=13, holidays=()),
    ],
)
def test_working_hours_equal_a_count_of_minutes(spark, week):
    first = datetime(2025, 3, 7, 3, 10, tzinfo=UTC)
    spans = [(first + timedelta(minutes=97 * i), first + timedelta(minutes=97 * i + 613 * (i % 9))) for i in range(60)]
    spans += [(datetime(2025, 10, 31, tzinfo=UTC), datetime(2025, 11, 4, tzinfo=UTC)), (first, first - timedelta(1)), (first, None), (None, first)]

    def works(minute):
        wall = minute.astimezone(ZoneInfo(week.zone))
        return wall.isoweekday() in week.weekdays and wall.date() not in week.holidays and week.opens <= wall.hour < week.closes

    def minutes(a, b):
        if a is None or b is None or b < a:
            return None
        return sum(works(a + timedelta(minutes=i)) for i in range(int((b - a).total_seconds() // 60)))

    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(spans)], "i int, a timestamp, b timestamp")
    got = {r.i: r.h for r in with_working_hours(df, week, "a", "b", "h").collect()}
    assert {i: h if h is None else round(h * 60, 6) for i, h in got.items()} == {i: minutes(a, b) for i, (a, b) in enumerate(spans)}


def test_working_hours_without_any_span(spark):
    df = spark.createDataFrame([(None, None)], "a timestamp, b timestamp")
    assert with_working_hours(df, WorkingWeek(), "a", "b").collect()[0].working_hours is None


def at(day, hour=0):
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def test_calls_get_the_names_that_were_valid(spark):
    listings = spark.createDataFrame(
        [
            (1, at(2), "QUEUE", [("q1", "Old"), ("q2", "Two"), (None, "none")]),
            (2, at(4), "QUEUE", [("q1", "Old"), ("q2", None)]),
            (3, at(6), "QUEUE", [("q1", "first page")]),
            (4, at(6), "QUEUE", [("q1", "overruled"), ("q1", "New")]),
            (5, at(3), "AGENT", [("a1", "ann"), ("q1", "not a queue")]),
            (6, at(3), "queue", [("q1", "wrong kind")]),
        ],
        "page_id bigint, listed_at timestamp, kind string, entries array<struct<Id: string, Name: string>>",
    )
    calls = [(1, at(1), "q1", "a1"), (2, at(2), "q1", "a1"), (3, at(5), "q1", None), (4, at(6), "q1", "a1"), (5, at(3), "q2", "a2"), (6, at(5), "q2", "a1"), (7, at(9), None, None), (7, at(9), None, None)]
    feed = spark.createDataFrame([(*c, "VOICE", c[1]) for c in calls], "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp")
    got = {r.contact_id: (r.queue_name, r.username) for r in calls_as_named_then(feed, listings).collect()}
    assert got == {1: (None, None), 2: ("Old", None), 3: ("Old", None), 4: ("New", "ann"), 5: ("Two", None), 6: (None, "ann"), 7: (None, None)}


def test_calls_of_one_queue_are_joined_in_several_tasks(spark):
    listings = spark.createDataFrame([(1, at(1), "QUEUE", [("q", "Busy")])], "page_id bigint, listed_at timestamp, kind string, entries array<struct<Id: string, Name: string>>")
    calls = spark.range(2000).select("id", F.lit("q").alias("queue_id"), F.timestamp_seconds(F.lit(1_741_000_000) + F.col("id")).alias("queued_at"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        named = with_name_then(calls, name_spans(listings, "QUEUE"), "queue_id", "queued_at", "name")
        tasks = named.where("name = 'Busy'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 2000


def test_request_hours_of_days_with_clock_changes(spark):
    hours = request_hours(spark, "08-Mar-2025", "10-Mar-2025", ZONE).orderBy("start_time").collect()
    assert [h.hour_label for h in hours[24:28]] == ["12am", "1am", "3am", "4am"] and len(hours) == 47
    assert {h.day_text for h in hours} == {"08-Mar-2025", "09-Mar-2025"}
    autumn = request_hours(spark, "02-Nov-2025", "03-Nov-2025", ZONE).orderBy("start_time").collect()
    assert [h.hour_label for h in autumn[:4]] == ["12am", "1am", "1am", "2am"] and len(autumn) == 25
    assert request_hours(spark, "02-Nov-2025", "02-Nov-2025", ZONE).count() == 0


@pytest.mark.parametrize("minutes", [1, 15, 100_000])
def test_peaks_equal_counting_event_by_event(spark, minutes):
    tickets = [(at(1 + i % 9, i % 24), None if i % 7 == 0 else at(1 + i % 9, i % 24) + timedelta(hours=i * 13 % 90 - 5)) for i in range(200)]
    tickets += [(at(5, 4), at(6, 4)), (at(6, 4), at(7, 4)), (None, at(5))]
    df = spark.createDataFrame([("10000", a, b) for a, b in tickets], "project string, created_at timestamp, resolved_at timestamp")
    got = {r.day: (r.peak_open, r.peak_at.astimezone(UTC)) for r in peak_open_tickets(df, "10000", date(2025, 3, 3), date(2025, 3, 16), ZONE, minutes * 60_000_000).collect()}
    moments = sorted({m for t in tickets for m in t if m})
    for day in (date(2025, 3, 3) + timedelta(i) for i in range(13)):
        start, end = (datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(ZONE)).astimezone(UTC) for d in (day, day + timedelta(1)))
        counts = [(sum(1 for a, b in tickets if a and a <= m and (b is None or b > m)), m) for m in [start, *(m for m in moments if start < m < end)]]
        most = max(n for n, _ in counts)
        assert got[day] == (most, min(m for n, m in counts if n == most))
