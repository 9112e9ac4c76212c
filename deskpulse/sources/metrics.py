"""Hourly contacts-queued metric pages.

A page is one response of an hourly metric request: the request's start and
end (epoch seconds), the token that asked for it, the token of the next page,
and an array of results keyed by a QUEUE / AGENT dimension map.  Re-landed copies
of a page are read once; results repeated on distinct pages are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.time import epoch_seconds_to_instant, format_day, hour_label, local_date, local_hour, local_midnight_of, parse_day

LANDING_KEY = ("start_time", "end_time", "page_token", "next_token")


def canonical_results(results: Column) -> Column:
    """Results with each dimension map as sorted entries, so equal pages compare equal."""
    return F.transform(
        results,
        lambda r: F.struct(
            F.array_sort(F.map_entries(r["Dimensions"])).alias("dims"),
            r["Collections"].alias("collections"),
        ),
    )


def distinct_landings(metric_pages: DataFrame) -> DataFrame:
    """One row per distinct landing: request, tokens and (canonical) results."""
    return metric_pages.select(*LANDING_KEY, canonical_results(F.col("metric_results")).alias("results")).distinct()


def metric_rows(landings: DataFrame) -> DataFrame:
    """One row per result of each landing: interval_start, queue_id, agent_id, contacts_queued."""
    exploded = landings.select("start_time", F.explode("results").alias("r"))
    dims = F.map_from_entries(F.col("r.dims"))
    return exploded.select(
        F.timestamp_seconds(F.col("start_time")).alias("interval_start"),
        dims.getItem("QUEUE").alias("queue_id"),
        dims.getItem("AGENT").alias("agent_id"),
        F.get(F.col("r.collections"), 0).getField("Value").alias("contacts_queued"),
    )


def scan_contact_metrics(metric_pages: DataFrame) -> DataFrame:
    """Every landed page read once, one row per metric result."""
    return metric_rows(distinct_landings(metric_pages))


def metric_page_gaps(metric_pages: DataFrame) -> DataFrame:
    """Continuation tokens whose page never landed: interval_start, next_token."""
    wanted = metric_pages.where(F.col("next_token").isNotNull()).select("start_time", "next_token").distinct()
    landed = metric_pages.where(F.col("page_token").isNotNull()).select(
        "start_time", F.col("page_token").alias("next_token")
    )
    return wanted.join(landed, ["start_time", "next_token"], "left_anti").select(
        F.timestamp_seconds("start_time").alias("interval_start"), "next_token"
    )


def request_hours(spark: SparkSession, start: str, end: str, zone: str) -> DataFrame:
    """Every hour of the local days from ``start`` up to ``end``, both written like ``18-Aug-2023``.

    ``start_time`` and ``end_time`` (epoch seconds) are what a metric request asks
    for; ``day``, ``day_text`` and ``hour_label`` are for people.  A day has 23 or 25
    hours when the clocks change.  A range that ends before it starts has none.
    """
    first, last = parse_day(F.lit(start)), F.date_sub(parse_day(F.lit(end)), 1)
    days = spark.range(1).select(F.explode(F.when(first <= last, F.sequence(first, last))).alias("day"))
    starts, ends = (F.unix_seconds(local_midnight_of(day, zone)) for day in (F.col("day"), F.date_add("day", 1)))
    hours = days.select(F.explode(F.sequence(starts, ends - 1, F.lit(3600).cast("long"))).alias("start_time"))
    begins = epoch_seconds_to_instant(F.col("start_time"))
    labelled = hours.select("start_time", (F.col("start_time") + 3600).alias("end_time"), local_date(begins, zone).alias("day"), hour_label(local_hour(begins, zone)).alias("hour_label"))
    return labelled.select("start_time", "end_time", "day", format_day(F.col("day")).alias("day_text"), "hour_label")


def missing_metric_hours(metric_pages: DataFrame, start: str, end: str, zone: str) -> DataFrame:
    """``request_hours`` with ``landed``: whether the first page of a request for exactly this hour has landed."""
    first_pages = metric_pages.where(F.col("page_token").isNull()).select("start_time", "end_time").distinct().withColumn("found", F.lit(True))
    hours = request_hours(metric_pages.sparkSession, start, end, zone).join(first_pages, ["start_time", "end_time"], "left")
    return hours.withColumn("landed", F.coalesce("found", F.lit(False))).drop("found")
