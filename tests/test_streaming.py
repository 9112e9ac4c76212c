"""Streaming jobs over small made-up landings, with a stop and a restart in the middle."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone


from deskpulse.operators.contacts import hourly_contacts
from deskpulse.sources.sinks import read_table, write_report
from deskpulse.streaming import calls as call_streams

CALLS_DDL = "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp"
T0 = datetime(2025, 6, 10, 12, tzinfo=timezone.utc)


def made_up_calls(first_id: int, n: int, delay_hours: float = 0.0):
    # Made-up call records: contact ids, queues and agents are invented for the test.
    rows = []
    for i in range(n):
        queued = T0 + timedelta(minutes=7 * (first_id + i))
        rows.append((first_id + i, queued, f"q{i % 3}", None if i % 5 == 0 else f"a{i % 4}", "VOICE",
                     queued + timedelta(hours=delay_hours, seconds=20)))
    return rows


def run_two_parts(spark, parts, start):
    src = f"{parts['root']}/source"
    for batch in parts["batches"]:
        for rows in batch:
            spark.createDataFrame(rows, CALLS_DDL).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(CALLS_DDL).option("maxFilesPerTrigger", 1).parquet(src)
        query = start(stream)
        query.awaitTermination()


def test_call_ingest_drops_copies_across_a_restart(spark, out_dir):
    first = made_up_calls(0, 20)
    second = made_up_calls(20, 10) + first[:5]  # copies land again after the restart
    run_two_parts(
        spark,
        {"root": out_dir, "batches": [[first[:10], first[10:]], [second]]},
        lambda s: call_streams.start_call_ingest(s, f"{out_dir}/calls", f"{out_dir}/checkpoint"),
    )
    table = spark.read.schema(call_streams.CALL_SCHEMA).parquet(f"{out_dir}/calls")
    ids = [r.contact_id for r in table.collect()]
    assert sorted(ids) == list(range(30))


def test_state_lies_in_rocksdb_and_the_session_keeps_its_settings(spark, out_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.createDataFrame(made_up_calls(0, 5), CALLS_DDL).write.parquet(f"{out_dir}/source")
    before = spark.conf.get(provider)
    query = call_streams.start_call_ingest(spark.readStream.schema(CALLS_DDL).parquet(f"{out_dir}/source"), f"{out_dir}/calls", f"{out_dir}/checkpoint")
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get(provider) == before


def test_hourly_counts_with_a_lateness_limit(spark, out_dir):
    on_time = made_up_calls(0, 24)
    late = made_up_calls(100, 6, delay_hours=72)
    run_two_parts(
        spark,
        {"root": out_dir, "batches": [[on_time[:12]], [on_time[12:] + late, late[:2]]]},
        lambda s: call_streams.start_hourly_contacts(
            s, f"{out_dir}/counts", f"{out_dir}/late", f"{out_dir}/checkpoint", lateness_hours=48
        ),
    )
    got = call_streams.hourly_contacts_table(spark, f"{out_dir}/counts")
    expected = hourly_contacts(spark.createDataFrame(on_time, CALLS_DDL))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    late_ids = sorted(r.contact_id for r in call_streams.late_calls_table(spark, f"{out_dir}/late").collect())
    assert late_ids == list(range(100, 106))


def test_report_export_round_trip(spark, out_dir):
    rows = [("Email", 3, "2025-06-10"), ("Portal", 0, "2025-06-10"), ("Phone", 7, "2025-06-11")]
    df = spark.createDataFrame(rows, "channel string, unresolved_count bigint, day string").selectExpr(
        "channel", "unresolved_count", "CAST(day AS DATE) AS report_date"
    )
    for fmt in ("parquet", "csv"):
        path = f"{out_dir}/{fmt}"
        write_report(df, path, fmt, partition_by=["report_date"])
        write_report(df.where("report_date = DATE'2025-06-11'"), path, fmt, partition_by=["report_date"])
        back = read_table(spark, path, schema=df.schema, fmt=fmt) if fmt == "parquet" else (
            spark.read.option("header", "true").schema(df.schema).csv(path)
        )
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


ISSUE_PAGES_DDL = "page_id bigint, search string, start_at int, fetched_at timestamp, status_code int, body string"


def made_up_page(page_id, fetched_at, snapshots):
    """A made-up search response holding the given (key, created, updated, resolved, status) snapshots."""
    import json

    issues = [
        {
            "key": key,
            "fields": {
                "project": {"id": "10000"},
                "created": created,
                "updated": updated,
                "resolutiondate": resolved,
                "status": {"name": status},
            },
        }
        for key, created, updated, resolved, status in snapshots
    ]
    body = json.dumps({"startAt": 0, "maxResults": 100, "total": len(issues), "issues": issues})
    return (page_id, "made-up search", 0, fetched_at, 200, body)


def test_daily_flow_moves_counts_when_a_resolution_changes(spark, out_dir):
    from deskpulse.streaming import tickets as ticket_streams

    created = "2025-06-10T09:00:00.000-0400"
    first = [made_up_page(1, T0, [("T-1", created, "2025-06-10T10:00:00.000-0400", "2025-06-10T10:00:00.000-0400", "Resolved")])]
    # Reopened without a resolution, then resolved two days later; the reopen snapshot arrives last.
    second = [
        made_up_page(3, T0 + timedelta(days=3), [("T-1", created, "2025-06-12T08:00:00.000-0400", "2025-06-12T08:00:00.000-0400", "Resolved")]),
        made_up_page(2, T0 + timedelta(days=4), [("T-1", created, "2025-06-11T08:00:00.000-0400", None, "Reopened")]),
    ]
    src = f"{out_dir}/source"
    for batch in (first, second):
        for page in batch:
            spark.createDataFrame([page], ISSUE_PAGES_DDL).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(ISSUE_PAGES_DDL).option("maxFilesPerTrigger", 1).parquet(src)
        ticket_streams.start_daily_flow(stream, f"{out_dir}/changes", f"{out_dir}/checkpoint", "America/New_York").awaitTermination()
    flow = {(r.day.isoformat(), r.created, r.resolved) for r in ticket_streams.daily_flow_table(spark, f"{out_dir}/changes").collect()}
    assert flow == {("2025-06-10", 1, 0), ("2025-06-12", 0, 1)}


def test_ticket_log_is_merged_every_few_batches(spark, out_dir):
    from deskpulse.streaming import tickets as ticket_streams

    created, src, log = "2025-06-10T09:00:00.000-0400", f"{out_dir}/source", f"{out_dir}/log"
    for n in range(5):
        # T-0 changes on every page, and each page has a ticket of its own.
        updated = f"2025-06-1{n}T12:00:00.000-0400"
        page = made_up_page(n, T0 + timedelta(days=n), [("T-0", created, updated, None, f"Step {n}"), (f"T-{n + 1}", created, updated, None, "Open")])
        spark.createDataFrame([page], ISSUE_PAGES_DDL).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(ISSUE_PAGES_DDL).parquet(src)
        ticket_streams.start_ticket_upserts(stream, log, f"{out_dir}/quarantine", f"{out_dir}/checkpoint", merge_every=2).awaitTermination()
    expected = {"T-0": "Step 4"} | {f"T-{n + 1}": "Open" for n in range(5)}
    table = ticket_streams.ticket_table(spark, log)
    assert {r.ticket_key: r.status for r in table.collect()} == expected and table.count() == len(expected)
    # Without the batches that are merged already, the table is the same.
    merged = spark.read.parquet(f"{log}_merged")
    assert sorted(r.batch_id for r in merged.select("batch_id").distinct().collect()) == [1, 3]
    spark.createDataFrame([], ticket_streams.TICKET_LOG_SCHEMA).drop("batch_id").write.mode("overwrite").parquet(f"{log}/batch_id=0")
    assert {r.ticket_key: r.status for r in ticket_streams.ticket_table(spark, log).collect()} == expected
    # A merged table of the newest batch may be incomplete, so it is not read.
    merged.where("batch_id = 3").drop("batch_id").limit(1).write.parquet(f"{log}_merged/batch_id=4")
    assert {r.ticket_key: r.status for r in ticket_streams.ticket_table(spark, log).collect()} == expected


def test_json_lines_landing_reads_like_parquet(spark, data_root, out_dir):
    from deskpulse.plans import call_jobs, ticket_jobs
    from deskpulse.sources.landing import FORMAT_SETTING, LANDED_TABLES

    parquet_dir, json_dir = f"{data_root}/odd", f"{out_dir}/json_landing"
    for name in LANDED_TABLES:
        spark.read.parquet(f"{parquet_dir}/{name}.parquet").write.json(f"{json_dir}/{name}.json")
    jobs = [ticket_jobs.current_tickets, call_jobs.contacts_by_queue, call_jobs.scan_contact_metrics, call_jobs.scan_agent_directory]
    expected = [Counter(tuple(r) for r in job(spark, parquet_dir).collect()) for job in jobs]
    spark.conf.set(FORMAT_SETTING, "json")
    try:
        got = [Counter(tuple(r) for r in job(spark, json_dir).collect()) for job in jobs]
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert got == expected
