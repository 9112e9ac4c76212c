"""Alerts for tickets open too long, over a change log made up for the test that lands in parts and partly late."""

from datetime import datetime, timedelta, timezone

from deskpulse.streaming import overdue

START = datetime(2025, 5, 1, tzinfo=timezone.utc)
CHANGE_SCHEMA = "change_id bigint, ticket_key string, changed_at timestamp, field string, from_value string, to_value string"


def change(number, key, hours, field, value):
    return number, key, START + timedelta(hours=hours), field, None, value


LANDINGS = [
    [change(1, "slow", 0, "status", "Open"), change(2, "slow", 1, "assignee", "ann"), change(3, "quick", 0, "status", "Open"), change(4, "late", 0, "status", "Open")],
    [change(5, "quick", 71, "resolution", "Done"), change(5, "quick", 71, "resolution", "Done"), change(6, "slow", 90, "assignee", "bo")],
    [change(7, "late", 70, "resolution", "Done"), change(8, "again", 90, "status", "Open")],
    [change(9, "quick", 100, "resolution", None), change(10, "slow", 101, "resolution", "Done"), change(11, "other", 172, "status", "Open")],
]


def test_one_alert_a_wait_across_restarts(spark, out_dir):
    source, inbox, alerts = f"{out_dir}/source", f"{out_dir}/inbox", f"{out_dir}/alerts"
    standing, written = [], []
    for landing in LANDINGS:
        spark.createDataFrame(landing, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        overdue.start_change_inbox(spark.readStream.schema(CHANGE_SCHEMA).parquet(source), inbox, f"{out_dir}/c1").awaitTermination()
        overdue.start_overdue_alerts(spark, inbox, alerts, f"{out_dir}/c2").awaitTermination()
        standing.append({(r.ticket_key, r.assignee) for r in overdue.overdue_tickets(spark, inbox, alerts).collect()})
        written.append(sorted((r.ticket_key, r.overdue) for r in spark.read.schema(overdue.ALERT_SCHEMA).parquet(alerts).collect()))
    # At hour 90 one ticket is overdue, and one whose resolution has not landed yet; at hour 172 a reopened one, too.
    assert standing == [set(), {("slow", "ann"), ("late", None)}, {("slow", "ann")}, {("slow", "ann"), ("quick", None), ("again", None)}]
    assert written[-1] == [("again", True), ("late", False), ("late", True), ("quick", True), ("slow", True)]


def test_tickets_share_the_state_of_their_group(spark, out_dir, monkeypatch):
    monkeypatch.setattr(overdue, "GROUPS", 1)
    test_one_alert_a_wait_across_restarts(spark, out_dir)
    states = spark.read.format("statestore").load(f"{out_dir}/c2")
    assert states.count() == 1


def test_waits_that_end_at_their_due_time_are_in_time():
    resolved = [[10, 2, "resolution", "Done"], [5, 1, "assignee", "ann"]]
    assert list(overdue.overdue_waits(0, resolved, 10)) == []
    assert list(overdue.overdue_waits(0, resolved, 9)) == [(0, 9, "ann")]
    assert list(overdue.overdue_waits(0, [*resolved, [11, 3, "resolution", None], [11, 4, "resolution", None]], 10)) == [(11, 21, "ann")]
