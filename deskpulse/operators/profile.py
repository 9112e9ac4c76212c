"""Staffing views: the weekly demand profile and the ticket-volume forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.time import date_spine, day_sequence, in_period, iso_weekday, local_date, local_hour, range_bounds


def _weekday_hour(ts, zone: str):
    return [iso_weekday(local_date(ts, zone)).alias("weekday"), local_hour(ts, zone).alias("hour")]


def weekly_demand_profile(
    spark: SparkSession, calls: DataFrame, tickets: DataFrame, project: str, start: date, end: date, zone: str
) -> DataFrame:
    """Average calls and new tickets per local weekday (1 = Monday) and hour over [start, end).

    Totals are divided by the number of days of the range on that weekday; all
    168 weekday-hour slots are present.
    """
    lo, hi = range_bounds(start, end, zone)
    call_totals = calls.where(in_period(F.col("queued_at"), lo, hi)).groupBy(*_weekday_hour(F.col("queued_at"), zone)).agg(
        F.count_distinct("contact_id").alias("calls")
    )
    ticket_totals = (
        tickets.where((F.col("project") == F.lit(project)) & in_period(F.col("created_at"), lo, hi))
        .groupBy(*_weekday_hour(F.col("created_at"), zone))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    days = date_spine(spark, start, end).groupBy(iso_weekday(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days")
    )
    slots = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour")
    )
    joined = (
        slots.join(days, "weekday", "left")
        .join(call_totals, ["weekday", "hour"], "left")
        .join(ticket_totals, ["weekday", "hour"], "left")
    )
    return joined.select(
        "weekday",
        "hour",
        F.coalesce(F.try_divide(F.col("calls").cast("double"), F.col("n_days")), F.lit(0.0)).alias("avg_calls"),
        F.coalesce(F.try_divide(F.col("tickets").cast("double"), F.col("n_days")), F.lit(0.0)).alias("avg_tickets"),
    )


def ticket_volume_forecast(
    spark: SparkSession,
    tickets: DataFrame,
    project: str,
    forecast_start: date,
    zone: str,
    history_weeks: int = 8,
    horizon_days: int = 7,
) -> DataFrame:
    """Expected new tickets per channel for each day of [forecast_start, + horizon).

    Seasonal mean: a day's forecast is the channel's average count on the same
    weekday over the ``history_weeks`` full weeks before ``forecast_start``
    (weeks without tickets count as zero).  Channels are those with tickets in
    that history; null channels form a group of their own.
    """
    hist_start = forecast_start - timedelta(weeks=history_weeks)
    lo, hi = range_bounds(hist_start, forecast_start, zone)
    history = tickets.where((F.col("project") == F.lit(project)) & in_period(F.col("created_at"), lo, hi))
    per_weekday = history.groupBy("channel", iso_weekday(local_date(F.col("created_at"), zone)).alias("weekday")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    channels = per_weekday.select("channel").distinct()
    horizon_end = forecast_start + timedelta(days=horizon_days)
    horizon = channels.select("channel", F.explode(day_sequence(forecast_start, horizon_end)).alias("forecast_date"))
    horizon = horizon.withColumn("weekday", iso_weekday(F.col("forecast_date"))).alias("h")
    # Null channels form a group of their own, so match them null-safely.
    history_counts = per_weekday.alias("p")
    joined = horizon.join(
        history_counts,
        F.col("h.channel").eqNullSafe(F.col("p.channel")) & (F.col("h.weekday") == F.col("p.weekday")),
        "left",
    ).select("h.channel", "h.forecast_date", "h.weekday", "p.tickets")
    return joined.select(
        "channel",
        "forecast_date",
        "weekday",
        (F.coalesce(F.col("tickets"), F.lit(0)).cast("double") / F.lit(float(history_weeks))).alias("expected_tickets"),
        F.lit(history_weeks).alias("history_weeks"),
    )


def forecast_accuracy(
    spark: SparkSession,
    tickets: DataFrame,
    project: str,
    cutoff: date,
    zone: str,
    history_weeks: int = 8,
    horizon_days: int = 7,
) -> DataFrame:
    """Held-out accuracy of the seasonal-mean forecast, per channel.

    The forecast is made as of ``cutoff`` from the weeks before it and compared
    with the new tickets actually created on each day of [cutoff, + horizon):
    one row per channel, those first seen in that time included, with the totals, the mean absolute error per day and the
    error of the total.
    """
    predicted = ticket_volume_forecast(spark, tickets, project, cutoff, zone, history_weeks, horizon_days).alias("f")
    lo, hi = range_bounds(cutoff, cutoff + timedelta(days=horizon_days), zone)
    actual = (
        tickets.where((F.col("project") == F.lit(project)) & in_period(F.col("created_at"), lo, hi))
        .groupBy("channel", local_date(F.col("created_at"), zone).alias("forecast_date"))
        .agg(F.count(F.lit(1)).alias("actual"))
        .alias("a")
    )
    joined = predicted.join(
        actual,
        F.col("f.channel").eqNullSafe(F.col("a.channel")) & (F.col("f.forecast_date") == F.col("a.forecast_date")),
        "full",
    ).select(
        F.coalesce("f.channel", "a.channel").alias("channel"),
        F.coalesce("f.expected_tickets", F.lit(0.0)).alias("expected_tickets"),
        F.coalesce("a.actual", F.lit(0)).alias("actual"),
    )
    return joined.groupBy("channel").agg(
        F.lit(horizon_days).alias("days"),
        F.sum("actual").cast("long").alias("actual_tickets"),
        F.sum("expected_tickets").alias("forecast_tickets"),
        (F.sum(F.abs(F.col("expected_tickets") - F.col("actual"))) / horizon_days).alias("mean_abs_error"),
        (F.sum("expected_tickets") - F.sum("actual")).alias("total_error"),
    )
