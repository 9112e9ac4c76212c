"""Small landing tables built by the tests.

All names, ids, tickets and calls below are made up for the tests.  Report day
2023-08-20 in America/New_York (UTC-4 that day).
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from deskpulse.config import DEFAULT_SETTINGS

EDT = timezone(timedelta(hours=-4))
REPORT_DAY = date(2023, 8, 20)

SETTINGS = replace(
    DEFAULT_SETTINGS,
    report_day=REPORT_DAY,
    excluded_queue_names=("Sandbox",),
    ledger_start=date(2023, 8, 18),
    ledger_end=date(2023, 8, 22),
    ledger_opening=10,
    ledger_as_of=date(2023, 8, 21),
    ledger_resume_day=date(2023, 8, 20),
    backfill_start=date(2023, 8, 18),
    backfill_end=date(2023, 8, 22),
    export_start=date(2023, 8, 18),
    export_end=date(2023, 8, 22),
    history_start=date(2023, 8, 1),
    history_end=date(2023, 9, 1),
)


def ts_text(day: int, hms: str) -> str:
    return f"2023-08-{day:02d}T{hms}.000-0400"


# key, channel, created (day, time), resolved (day, time) or None, assignee, status
TICKETS = [
    ("T-1", "Email", (20, "00:00:00"), (20, "01:30:00"), "ann", "Resolved"),
    ("T-2", "Portal", (20, "06:59:59"), (20, "09:29:59"), "ann", "Resolved"),
    ("T-3", "Live Chat", (20, "07:00:00"), None, "ann", "Resolved"),
    ("T-4", "Email", (20, "18:59:59"), None, "ann", "Open"),
    ("T-5", "Phone", (20, "12:00:00"), (20, "13:00:00"), "bo", "Closed"),
    ("T-6", None, (20, "19:00:00"), None, "bo", None),
    ("T-7", "Email", (20, "23:59:59"), (21, "00:29:59"), None, "Resolved"),
    ("T-8", "Portal", (20, "19:00:00"), (20, "19:07:30"), "cy", "Resolved"),
    ("T-9", "Email", (18, "10:00:00"), (20, "10:00:00"), "ann", "Resolved"),
    ("T-10", "Email", (21, "00:00:00"), None, "ann", "Open"),
]


def issue(key, channel, created, resolved, assignee, status, updated=None):
    fields = {
        "project": {"id": "10000"},
        "summary": "made-up ticket",
        "created": ts_text(*created),
        "updated": updated or ts_text(*(resolved or created)),
        "resolutiondate": ts_text(*resolved) if resolved else None,
        "status": {"name": status} if status is not None else None,
        "assignee": {"displayName": assignee} if assignee is not None else None,
        "components": [{"name": "Scheduling"}, {"name": "Billing"}],
        "customfield_10035": {"value": channel} if channel is not None else None,
        "customfield_10002": [{"name": "Org A"}],
    }
    return {"id": key[2:], "key": key, "fields": fields}


def issue_page_rows():
    current = [issue(*t) for t in TICKETS]
    # An older snapshot of T-4, fetched later, that must not replace the current one.
    stale = issue("T-4", "Email", (20, "18:59:59"), (20, "19:30:00"), "ann", "Resolved", updated=ts_text(20, "19:00:00"))
    stale["fields"]["resolutiondate"] = ts_text(20, "19:30:00")
    current[3]["fields"]["updated"] = ts_text(21, "08:00:00")
    body = json.dumps({"startAt": 0, "maxResults": 100, "total": len(current), "issues": current})
    stale_body = json.dumps({"startAt": 0, "maxResults": 100, "total": 2, "issues": [stale]})
    fetched = datetime(2023, 8, 22, 12, tzinfo=timezone.utc)
    return [
        (1, "project = '10000' AND created >= '2023-08-18'", 0, fetched, 200, body),
        (2, "project = '10000' AND updated >= '2023-08-20'", 0, fetched + timedelta(hours=1), 200, stale_body),
        (3, "project = '10000' AND created >= '2023-08-21'", 0, fetched, 500, "upstream error"),
        (4, "project = '10000' AND created >= '2023-08-19'", 0, fetched, 200, '{"startAt":0,"issues":[{"key":"T-'),
        (5, "project = '10000' AND created >= '2023-08-23'", 0, fetched, 200, None),
    ]


ISSUE_PAGES_DDL = "page_id bigint, search string, start_at int, fetched_at timestamp, status_code int, body string"

QUEUES = [("q1", "Billing", "STANDARD"), ("q2", "Technical", "STANDARD"), ("q3", "Sandbox", "STANDARD"), ("q4", None, "AGENT")]
QUEUE_PAGES_DDL = (
    "page_no int, listed_at timestamp, requested_types string, "
    "queue_summary_list array<struct<Id: string, Arn: string, Name: string, QueueType: string>>"
)
USER_PAGES_DDL = "page_id bigint, listed_at timestamp, user_summary_list array<struct<Id: string, Username: string>>"
CALLS_DDL = "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp"

# queue, agent, local hour on the report day, contacts
CALL_GROUPS = [("q1", "a1", 6, 3), ("q1", "a2", 7, 2), ("q2", "a9", 7, 4), ("q3", "a1", 8, 7), ("q9", "a1", 19, 1)]


def call_rows():
    rows, cid = [], 100
    for queue, agent, hour, n in CALL_GROUPS:
        for i in range(n):
            cid += 1
            queued = datetime(2023, 8, 20, hour, 10 + i, tzinfo=EDT)
            rows.append((cid, queued, queue, agent, "VOICE", queued + timedelta(seconds=30)))
    rows.append(rows[0])  # a redelivered copy
    return rows


def land(spark, root: str) -> str:
    listed = datetime(2023, 8, 22, tzinfo=timezone.utc)
    spark.createDataFrame(
        [(1, listed, "STANDARD,AGENT", [(q, f"arn:{q}", name, kind) for q, name, kind in QUEUES])], QUEUE_PAGES_DDL
    ).write.parquet(f"{root}/queue_pages.parquet")
    spark.createDataFrame([(1, listed, [("a1", "agent.one"), ("a2", None)])], USER_PAGES_DDL).write.parquet(
        f"{root}/user_pages.parquet"
    )
    spark.createDataFrame(call_rows(), CALLS_DDL).write.parquet(f"{root}/queued_calls.parquet")
    spark.createDataFrame(issue_page_rows(), ISSUE_PAGES_DDL).write.parquet(f"{root}/issue_pages.parquet")
    metric_ddl = (
        "page_id bigint, start_time bigint, end_time bigint, page_token string, next_token string, landed_at timestamp, "
        "metric_results array<struct<Dimensions: map<string,string>, Collections: array<struct<Value: double>>>>"
    )
    start = int(datetime(2023, 8, 20, 6, tzinfo=EDT).timestamp())
    results = [({"QUEUE": "q1", "AGENT": "a1"}, [(3.0,)]), ({"QUEUE": "q3", "AGENT": "a1"}, [(7.0,)])]
    spark.createDataFrame(
        [
            (1, start, start + 3600, None, "tok-2", listed, results),
            (2, start, start + 3600, None, "tok-2", listed + timedelta(hours=1), results),
            (3, start, start + 3600, "tok-2", None, listed, [({"QUEUE": "q2"}, [])]),
            (4, start + 3600, start + 7200, None, "tok-lost", listed, [({"QUEUE": "q1", "AGENT": "a2"}, [(2.0,), (5.0,)])]),
        ],
        metric_ddl,
    ).write.parquet(f"{root}/metric_pages.parquet")
    return root
