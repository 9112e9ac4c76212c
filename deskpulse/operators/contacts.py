"""Call reports: hourly contacts, queue totals, the Phone row and call-feed checks.

Calls arrive at least once, and copies of a contact are identical rows, so a
contact lands in one group whatever the grouping.  Counting distinct
``contact_id`` per group therefore counts each contact once; Spark plans it as a
first aggregation keyed by (group, contact_id), which spreads a hot queue or
agent over all tasks, and a second, tiny aggregation per group.

Totals are aggregated per queue id before the directory join, so the join and
the re-aggregation by queue name see one row per queue (and hour), not one per
call.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.time import (
    MICROS_PER_HOUR,
    day_bounds,
    hour_ceil,
    hour_floor,
    hour_start,
    in_period,
    iso_weekday,
    local_date,
    local_hour,
    range_bounds,
)


def count_contacts(calls: DataFrame, *keys, name: str = "contacts_queued", one_row_per_contact: bool = False) -> DataFrame:
    """Distinct contacts per group of ``keys`` (column names or expressions).

    With ``one_row_per_contact`` (input already de-duplicated, such as the call
    table) a plain count is enough: it combines map-side and shuffles only group
    totals.
    """
    measure = F.count(F.lit(1)) if one_row_per_contact else F.count_distinct("contact_id")
    return calls.groupBy(*keys).agg(measure.alias(name))


def hourly_contacts(calls: DataFrame, one_row_per_contact: bool = False) -> DataFrame:
    """Contacts per one-hour UTC window, queue and agent; null ids are groups of their own."""
    return count_contacts(
        calls,
        hour_start(F.col("queued_at")).alias("window_start"),
        "queue_id",
        "agent_id",
        one_row_per_contact=one_row_per_contact,
    )


def calls_in_range(calls: DataFrame, lo, hi) -> DataFrame:
    """Calls whose hour window starts in [lo, hi).

    The scan filter uses whole-hour bounds so it can reach Parquet; the exact
    filter on the window start follows.
    """
    coarse = in_period(F.col("queued_at"), hour_floor(lo), hour_ceil(hi))
    return calls.where(coarse).where(in_period(hour_start(F.col("queued_at")), lo, hi))


def report_day_hourly_contacts(calls: DataFrame, day: date, zone: str) -> DataFrame:
    """Hourly contacts whose window starts on the local report day."""
    lo, hi = day_bounds(day, zone)
    return hourly_contacts(calls_in_range(calls, lo, hi))


def in_queues(metrics: DataFrame, queues: DataFrame) -> DataFrame:
    """Rows whose queue_id is one of ``queues`` (a semi-join; null ids never match)."""
    return metrics.join(queues.select("queue_id"), "queue_id", "left_semi").select(*metrics.columns)


def exclude_queue_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows whose queue_name is exactly one of ``names``; null names stay."""
    if not names:
        return df
    return df.where(F.col("queue_name").isNull() | ~F.col("queue_name").isin(list(names)))


def with_agent_names(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Adds the agent's username (null when the agent is not listed; null ids never match)."""
    return df.join(agents.select("agent_id", "username"), "agent_id", "left")


def with_queue_names(df: DataFrame, queues: DataFrame) -> DataFrame:
    """Adds the queue's listed name (null when the queue is not listed; null ids never match)."""
    return df.join(queues.select("queue_id", "queue_name"), "queue_id", "left")


def enriched_contacts(hourly: DataFrame, agents: DataFrame, queues: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Hourly contacts with username and queue name (null when unmatched), excluded names removed."""
    enriched = with_queue_names(with_agent_names(hourly, agents), queues)
    return exclude_queue_names(enriched, excluded).select(
        "window_start", "queue_id", "agent_id", "username", "queue_name", "contacts_queued"
    )


def named_standard_totals(per_queue: DataFrame, standard: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Per-queue rows restricted to the listed queues, named, exclusions applied."""
    named = per_queue.join(standard.select("queue_id", "queue_name"), "queue_id", "inner")
    return exclude_queue_names(named, excluded)


def sum_by_queue_name(named: DataFrame, measure: str, *extra_keys: str) -> DataFrame:
    """Totals per exact, non-null queue name (ids sharing a name merge)."""
    return (
        named.where(F.col("queue_name").isNotNull())
        .groupBy(*extra_keys, "queue_name")
        .agg(F.sum(measure).alias("contacts_queued"))
    )


def contacts_by_queue(
    calls: DataFrame, standard: DataFrame, day: date, zone: str, excluded: Sequence[str], one_row_per_contact: bool = False
) -> DataFrame:
    """Calls of the report day per queue name, busiest first."""
    lo, hi = day_bounds(day, zone)
    in_day = calls_in_range(calls, lo, hi).where(F.col("queue_id").isNotNull())
    per_queue = count_contacts(in_day, "queue_id", one_row_per_contact=one_row_per_contact)
    named = named_standard_totals(per_queue, standard, excluded)
    return sum_by_queue_name(named, "contacts_queued").select(
        "queue_name", F.col("contacts_queued").cast("long").alias("contacts_queued")
    ).orderBy(F.desc("contacts_queued"), "queue_name")


def contacts_by_queue_daily(
    calls: DataFrame, standard: DataFrame, start: date, end: date, zone: str, excluded: Sequence[str]
) -> DataFrame:
    """Per local day of the range, the calls per queue name (days without calls give no rows)."""
    lo, hi = range_bounds(start, end, zone)
    in_range = calls_in_range(calls, lo, hi).where(F.col("queue_id").isNotNull())
    per_queue = count_contacts(in_range, local_date(hour_start(F.col("queued_at")), zone).alias("report_date"), "queue_id")
    named = named_standard_totals(per_queue, standard, excluded)
    return sum_by_queue_name(named, "contacts_queued", "report_date").select(
        "report_date", "queue_name", F.col("contacts_queued").cast("long").alias("contacts_queued")
    )


def busiest_queues(daily: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest queue names of each report date (ties by name)."""
    order = Window.partitionBy("report_date").orderBy(F.desc("contacts_queued"), F.col("queue_name"))
    return (
        daily.withColumn("rank_in_day", F.row_number().over(order).cast("int"))
        .where(F.col("rank_in_day") <= top)
        .select("report_date", "rank_in_day", "queue_name", "contacts_queued")
    )


def phone_by_hour(
    calls: DataFrame, standard: DataFrame, day: date, zone: str, excluded: Sequence[str], one_row_per_contact: bool = False
) -> DataFrame:
    """Calls of the report day per local hour, in listed queues after exclusions."""
    lo, hi = day_bounds(day, zone)
    per_queue_hour = count_contacts(
        calls_in_range(calls, lo, hi).where(F.col("queue_id").isNotNull()),
        hour_start(F.col("queued_at")).alias("window_start"),
        "queue_id",
        one_row_per_contact=one_row_per_contact,
    )
    kept = named_standard_totals(per_queue_hour, standard, excluded)
    return kept.groupBy(local_hour(F.col("window_start"), zone).alias("hour")).agg(
        F.sum("contacts_queued").cast("long").alias("calls")
    )


def phone_by_day_hour(
    calls: DataFrame, standard: DataFrame, start: date, end: date, zone: str, excluded: Sequence[str]
) -> DataFrame:
    """Phone calls per report date and local hour over a range of days."""
    lo, hi = range_bounds(start, end, zone)
    per_queue_hour = count_contacts(
        calls_in_range(calls, lo, hi).where(F.col("queue_id").isNotNull()),
        hour_start(F.col("queued_at")).alias("window_start"),
        "queue_id",
    )
    kept = named_standard_totals(per_queue_hour, standard, excluded)
    return kept.groupBy(
        local_date(F.col("window_start"), zone).alias("report_date"),
        local_hour(F.col("window_start"), zone).alias("hour"),
    ).agg(F.sum("contacts_queued").cast("long").alias("calls"))


def metrics_in_day(metrics: DataFrame, day: date, zone: str) -> DataFrame:
    """Metric rows whose interval starts on the local report day."""
    lo, hi = day_bounds(day, zone)
    return metrics.where(in_period(F.col("interval_start"), lo, hi))


def contacts_by_queue_from_metrics(
    metrics: DataFrame, standard: DataFrame, day: date, zone: str, excluded: Sequence[str]
) -> DataFrame:
    """Queue totals of the report day from landed metric rows, truncated to whole counts."""
    per_queue = metrics_in_day(metrics, day, zone).groupBy("queue_id").agg(
        F.sum("contacts_queued").alias("contacts_queued")
    )
    named = named_standard_totals(per_queue, standard, excluded)
    return (
        sum_by_queue_name(named, "contacts_queued")
        .select("queue_name", F.coalesce(F.col("contacts_queued"), F.lit(0.0)).cast("long").alias("contacts_queued"))
        .orderBy(F.desc("contacts_queued"), "queue_name")
    )


def phone_by_hour_from_metrics(
    metrics: DataFrame, standard: DataFrame, day: date, zone: str, excluded: Sequence[str]
) -> DataFrame:
    """The Phone row by local hour from landed metric rows."""
    per_queue_hour = metrics_in_day(metrics, day, zone).groupBy("interval_start", "queue_id").agg(
        F.sum("contacts_queued").alias("contacts_queued")
    )
    kept = named_standard_totals(per_queue_hour, standard, excluded)
    return kept.groupBy(local_hour(F.col("interval_start"), zone).alias("hour")).agg(
        F.coalesce(F.sum("contacts_queued"), F.lit(0.0)).cast("long").alias("calls")
    )


def reconcile_calls_with_metrics(hourly: DataFrame, metrics: DataFrame) -> DataFrame:
    """Hours and queues where call records and landed metrics disagree."""
    from_calls = (
        hourly.where(F.col("queue_id").isNotNull())
        .groupBy("window_start", "queue_id")
        .agg(F.sum("contacts_queued").cast("long").alias("from_calls"))
    )
    from_metrics = (
        metrics.where(F.col("queue_id").isNotNull())
        .groupBy(F.col("interval_start").alias("window_start"), "queue_id")
        .agg(F.coalesce(F.sum("contacts_queued"), F.lit(0.0)).alias("from_metrics"))
    )
    both = from_calls.join(from_metrics, ["window_start", "queue_id"], "full_outer").select(
        "window_start",
        "queue_id",
        F.coalesce(F.col("from_calls"), F.lit(0)).cast("long").alias("from_calls"),
        F.coalesce(F.col("from_metrics"), F.lit(0.0)).alias("from_metrics"),
    )
    return both.where(F.col("from_calls").cast("double") != F.col("from_metrics")).withColumn(
        "diff", F.col("from_metrics") - F.col("from_calls").cast("double")
    )


def contacts_by_agent_daily(calls: DataFrame, agents: DataFrame, zone: str) -> DataFrame:
    """Calls per local day and agent with the agent's username."""
    per_agent = count_contacts(
        calls.where(F.col("agent_id").isNotNull()),
        local_date(F.col("queued_at"), zone).alias("day"),
        "agent_id",
        name="calls",
    )
    return with_agent_names(per_agent, agents).select("day", "agent_id", "username", "calls")


def abandoned_calls(calls: DataFrame, standard: DataFrame, start: date, end: date, zone: str, excluded: Sequence[str]) -> DataFrame:
    """Per local day and queue name, the calls that no agent answered and their share, that day and over seven days.

    The weekly share divides sums over the day and the six calendar days before
    it, as far as they lie in the range.
    """
    lo, hi = range_bounds(start, end, zone)
    contacts = (
        calls.where(in_period(F.col("queued_at"), lo, hi) & F.col("queue_id").isNotNull())
        .groupBy(local_date(F.col("queued_at"), zone).alias("day"), "queue_id", "contact_id")
        .agg(F.max(F.col("agent_id").isNull().cast("long")).alias("abandoned"))
    )
    per_queue = contacts.groupBy("day", "queue_id").agg(F.count(F.lit(1)).alias("calls"), F.sum("abandoned").alias("abandoned"))
    named = named_standard_totals(per_queue, standard, excluded).where(F.col("queue_name").isNotNull())
    daily = named.groupBy("day", "queue_name").agg(F.sum("calls").alias("calls"), F.sum("abandoned").alias("abandoned"))
    week = Window.partitionBy("queue_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "queue_name",
        "calls",
        "abandoned",
        (F.col("abandoned") / F.col("calls") * 100).alias("abandoned_pct"),
        (F.sum("abandoned").over(week) / F.sum("calls").over(week) * 100).alias("abandoned_pct_7d"),
    )


def validate_call_references(calls: DataFrame, queues: DataFrame, agents: DataFrame) -> DataFrame:
    """Calls with a null queue, or a queue or agent id missing from the directories, from one pass over the calls."""
    refs = F.array(
        F.struct(F.lit("queue").alias("kind"), F.col("queue_id").alias("ref_id")),
        F.struct(F.lit("agent").alias("kind"), F.col("agent_id").alias("ref_id")),
    )
    named = calls.select("contact_id", F.inline(refs)).where((F.col("kind") == "queue") | F.col("ref_id").isNotNull())
    listed = queues.select(F.lit("queue").alias("kind"), F.col("queue_id").alias("ref_id")).unionByName(
        agents.select(F.lit("agent").alias("kind"), F.col("agent_id").alias("ref_id"))
    )
    unknown = count_contacts(named, "kind", "ref_id", name="calls").join(listed, ["kind", "ref_id"], "left_anti")
    check = F.when(F.col("ref_id").isNull(), F.lit("null_queue")).otherwise(F.concat(F.lit("unknown_"), F.col("kind")))
    return unknown.select(check.alias("check"), "ref_id", "calls")


def late_call_report(calls: DataFrame, zone: str) -> DataFrame:
    """Per local day of queueing: calls, calls over 1 h and 48 h late, and the largest delay."""
    delay = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("queued_at"))
    one = calls.select("contact_id", "queued_at", "landed_at").dropDuplicates(["contact_id"])
    return one.groupBy(local_date(F.col("queued_at"), zone).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(delay > F.lit(MICROS_PER_HOUR), True)).alias("late_1h"),
        F.count(F.when(delay > F.lit(48 * MICROS_PER_HOUR), True)).alias("late_48h"),
        (F.max(delay) / F.lit(3.6e9)).alias("max_delay_hours"),
    )


def approx_agents_per_queue(calls: DataFrame, zone: str, rsd: float = 0.02) -> DataFrame:
    """Per local day and queue: exact contacts and an estimate of distinct agents (HyperLogLog++)."""
    answered = calls.where(F.col("queue_id").isNotNull() & F.col("agent_id").isNotNull())
    return answered.groupBy(local_date(F.col("queued_at"), zone).alias("day"), "queue_id").agg(
        F.count_distinct("contact_id").alias("calls"),
        F.approx_count_distinct("agent_id", rsd).alias("agents"),
    )


def hour_spine(spark: SparkSession, start: date, end: date, zone: str) -> DataFrame:
    """Every UTC hour window starting in [local midnight of start, local midnight of end)."""
    lo, hi = range_bounds(start, end, zone)
    first = int(hour_ceil(lo).timestamp()) * 1_000_000
    last = int(hi.timestamp()) * 1_000_000
    return spark.range(first, last, MICROS_PER_HOUR).select(F.timestamp_micros("id").alias("window_start"))


def call_volume_anomalies(
    spark: SparkSession, calls: DataFrame, start: date, end: date, zone: str, sigmas: float = 3.0
) -> DataFrame:
    """Hour windows whose calls exceed mean + ``sigmas`` x stddev of their queue, weekday and hour.

    Quiet windows count as zero in the baseline.  Their number per weekday and
    hour comes from the hour spine of the range, so the zeros are never
    materialised per queue: the baseline is built from the count, sum and sum of
    squares of the busy windows.
    """
    lo, hi = range_bounds(start, end, zone)

    def slot(ts):
        day = local_date(ts, zone)
        return [iso_weekday(day).alias("weekday"), local_hour(ts, zone).alias("hour")]

    windows = hour_spine(spark, start, end, zone).select(*slot(F.col("window_start"))).groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_windows")
    )
    busy = count_contacts(
        calls_in_range(calls, lo, hi).where(F.col("queue_id").isNotNull()),
        "queue_id",
        hour_start(F.col("queued_at")).alias("window_start"),
        name="calls",
    ).select("queue_id", "window_start", "calls", *slot(F.col("window_start")))
    stats = busy.groupBy("queue_id", "weekday", "hour").agg(
        F.sum("calls").alias("s1"), F.sum(F.col("calls") * F.col("calls")).alias("s2")
    )
    baseline = stats.join(windows, ["weekday", "hour"]).select(
        "queue_id",
        "weekday",
        "hour",
        "n_windows",
        "s1",
        # n^2 * variance, exact in integers
        (F.col("n_windows") * F.col("s2") - F.col("s1") * F.col("s1")).alias("n2_var"),
    )
    # calls > mean + k * sd  <=>  n * calls - s1 > 0 and (n * calls - s1)^2 > k^2 * n^2 * var,
    # decided in integers so a count exactly on the limit is never flagged by rounding.
    excess = F.col("n_windows") * F.col("calls") - F.col("s1")
    k2 = sigmas * sigmas
    k2_col = F.lit(int(k2)) if float(k2).is_integer() else F.lit(k2)
    flagged = busy.join(baseline, ["queue_id", "weekday", "hour"]).where(
        (F.col("n2_var") > 0) & (excess > 0) & (excess * excess > k2_col * F.col("n2_var"))
    )
    flagged = flagged.withColumn("baseline_mean", F.col("s1") / F.col("n_windows")).withColumn(
        "baseline_stddev", F.sqrt(F.col("n2_var").cast("double")) / F.col("n_windows")
    )
    return flagged.select("queue_id", "window_start", "calls", "baseline_mean", "baseline_stddev")
