"""Reports from the tickets' change log, which knows every past state of a ticket.

A ticket has the value of a field from one change until the next.  Changes that are
delivered twice stand next to each other in time order and add a state of no length,
so copies need no pass of their own.  Each report shuffles the log once, by ticket,
and adds up what it needs per ticket before it groups by anything else.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from deskpulse.functions.time import MICROS_PER_HOUR, date_spine, local_date, local_midnight, local_midnight_of
from deskpulse.operators.scorecard import agent_scorecard
from deskpulse.operators.tickets import range_cohort


def _in_order() -> WindowSpec:
    return W.partitionBy("ticket_key").orderBy("changed_at", "change_id")


def _changes_of(tickets: DataFrame, changes: DataFrame, *fields: str) -> DataFrame:
    """The changes of some fields, with the columns of their tickets."""
    columns = ("ticket_key", "changed_at", "change_id", "field", "to_value")
    return changes.where(F.col("field").isin(*fields)).select(*columns).join(tickets, "ticket_key")


def time_in_status(tickets: DataFrame, changes: DataFrame, project: str, end: date, zone: str) -> DataFrame:
    """``hours`` that the project's tickets spent in each ``status`` in each local ``month``, and how many ``tickets`` did.

    A ticket's last status holds until ``end``.  Changes to no status end the one before.
    """
    limit = F.lit(local_midnight(end, zone))
    own = tickets.where(F.col("project") == F.lit(project)).select("ticket_key")
    until = F.least(F.coalesce(F.lead("changed_at").over(_in_order()), limit), limit)
    spans = _changes_of(own, changes, "status").select("ticket_key", F.col("to_value").alias("status"), F.col("changed_at").alias("since"), until.alias("until"))
    held = spans.where("status is not null and since < until")
    last_day = local_date(F.timestamp_micros(F.unix_micros("until") - 1), zone)
    months = F.sequence(F.trunc(local_date(F.col("since"), zone), "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))
    split = held.withColumn("month", F.explode(months))
    begin = F.greatest("since", local_midnight_of(F.col("month"), zone))
    finish = F.least("until", local_midnight_of(F.add_months("month", 1), zone))
    by_ticket = split.groupBy("ticket_key", "month", "status").agg(F.sum(F.unix_micros(finish) - F.unix_micros(begin)).alias("micros"))
    totals = by_ticket.groupBy("month", "status").agg(F.sum("micros").alias("micros"), F.count("*").alias("tickets"))
    return totals.select("month", "status", (F.col("micros") / F.lit(MICROS_PER_HOUR)).alias("hours"), "tickets")


def ledger_with_reopenings(tickets: DataFrame, changes: DataFrame, project: str, start: date, end: date, zone: str, opening: int) -> DataFrame:
    """The open-ticket balance of each day from ``start`` up to ``end``: ``started``, ``created``, ``reopened``, ``resolved``, ``total``.

    A ticket counts as resolved or reopened on each day on which that happened, so
    later changes never alter past days.
    """
    own = tickets.where(F.col("project") == F.lit(project))
    resolved = F.col("to_value").isNotNull()
    turned = resolved != F.coalesce(F.lag(resolved).over(_in_order()), F.lit(False))
    turns = _changes_of(own.select("ticket_key"), changes, "resolution").select("changed_at", resolved.alias("resolved"), turned.alias("turned")).where("turned")
    kind = F.when(F.col("resolved"), "resolved").otherwise("reopened")
    events = own.select(F.col("created_at").alias("at"), F.lit("created").alias("kind")).unionByName(turns.select(F.col("changed_at").alias("at"), kind.alias("kind")))
    in_range = (F.col("at") >= F.lit(local_midnight(start, zone))) & (F.col("at") < F.lit(local_midnight(end, zone)))
    kinds = ("created", "reopened", "resolved")
    counts = events.where(in_range).groupBy(local_date(F.col("at"), zone).alias("day")).agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    days = date_spine(tickets.sparkSession, start, end).join(counts, "day", "left").na.fill(0)
    # One row a day, so this window stays as small as the range.
    change = F.col("created") + F.col("reopened") - F.col("resolved")
    total = F.lit(opening) + F.sum(change).over(W.orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow))
    return days.withColumn("total", total.cast("long")).select("day", (F.col("total") - change).alias("started"), *kinds, "total")


def scorecards_as_they_stood(
    tickets: DataFrame, changes: DataFrame, project: str, start: date, end: date, zone: str, resolved_status: str = "Resolved", green_from: float = 90.0, amber_from: float = 75.0
) -> DataFrame:
    """The agent scorecard of each ``report_date``, as it stood at the end of the day after it.

    Status, assignee and resolution are those of the log at that time; of changes of
    the same time the one with the higher id counts.
    """
    cohort = range_cohort(tickets, project, start, end, zone).select("ticket_key", "created_at", "report_date")
    limit = local_midnight_of(F.date_add("report_date", 2), zone)
    known = changes.where(F.col("changed_at") < F.lit(local_midnight(end + timedelta(days=1), zone)))

    def latest(field: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.struct("changed_at", "change_id", "to_value"))).alias(field)

    stood = _changes_of(cohort, known, "status", "assignee", "resolution").where(F.col("changed_at") < limit).groupBy("ticket_key").agg(latest("status"), latest("assignee"), latest("resolution"))
    resolved_at = F.when(F.col("resolution.to_value").isNotNull(), F.col("resolution.changed_at")).alias("resolved_at")
    values = stood.select("ticket_key", F.col("status.to_value").alias("status"), F.col("assignee.to_value").alias("assignee"), resolved_at)
    # Tickets without an assignee are on no scorecard, so those without any change may go too.
    return agent_scorecard(cohort.join(values, "ticket_key"), ["report_date", "assignee"], resolved_status, green_from, amber_from, ordered=False)


def _blocks(first: Column, last: Column, days: int) -> Column:
    """Blocks of 1, 2, 4, ... days, each starting at a multiple of its length, that together make up the days ``first`` up to ``last``.

    Even the longest span has at most two blocks of each length.
    """
    found = []
    for level in range(days.bit_length()):
        size = 1 << level
        low, high = F.ceil(first / size), F.floor(last / size)
        for number, odd in ((low, low), (high - 1, high)):
            found.append(F.when((low < high) & (odd % 2 == 1), F.struct(F.lit(size).alias("size"), (number * size).alias("begin"))))
    return F.array_compact(F.array(*found))


def agent_workload_daily(tickets: DataFrame, changes: DataFrame, project: str, start: date, end: date, zone: str) -> DataFrame:
    """``open_tickets`` that each ``assignee`` holds at the end of each ``day``, and when the oldest was created.

    A ticket that an agent holds for months is counted in a few blocks of days, and
    blocks are added up before they are laid out by day.  What is laid out then
    depends on the agents and the days, however many tickets there are.
    """
    days = (end - start).days
    own = tickets.where((F.col("project") == F.lit(project)) & F.col("created_at").isNotNull()).select("ticket_key", "created_at")

    def so_far(field: str) -> Column:
        return F.last(F.when(F.col("field") == field, F.struct("to_value")), ignorenulls=True).over(_in_order())["to_value"].alias(field)

    def day_number(at: Column) -> Column:
        return F.datediff(local_date(at, zone), F.lit(start))

    states = _changes_of(own, changes, "assignee", "resolution").select(
        "created_at", "changed_at", so_far("assignee"), so_far("resolution"), F.lead("changed_at").over(_in_order()).alias("until")
    )
    first = F.greatest(day_number(F.col("changed_at")), day_number(F.col("created_at")), F.lit(0))
    last = F.least(F.coalesce(day_number(F.col("until")), F.lit(days)), F.lit(days))
    held = states.where("assignee is not null and resolution is null").select("assignee", "created_at", first.alias("first"), last.alias("last")).where("first < last")
    counted = [F.sum("open_tickets").alias("open_tickets"), F.min("created_at").alias("created_at")]
    blocks = held.select("assignee", "created_at", F.lit(1).alias("open_tickets"), F.inline(_blocks(F.col("first"), F.col("last"), days))).groupBy("assignee", "size", "begin").agg(*counted)
    by_day = blocks.withColumn("number", F.explode(F.sequence("begin", F.col("begin") + F.col("size") - 1))).groupBy("number", "assignee").agg(*counted)
    return by_day.select(F.date_add(F.lit(start), F.col("number").cast("int")).alias("day"), "assignee", "open_tickets", F.col("created_at").alias("oldest_created_at"))
