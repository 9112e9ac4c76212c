"""Hourly demand: tickets by channel and local hour, calls as the Phone row.

The long form (channel, hour, volume) is the working shape.  The report matrix
folds hours 0-6 and 19-23 into two bands, leaving 14 columns, one conditional
sum per band label given up front, so no discovery job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.time import local_hour, python_hour_label

# Matrix columns: hours 0-6 as one band, each hour 7-18, hours 19-23 as one band.
EARLY_BAND_LAST_HOUR = 6
LATE_BAND_FIRST_HOUR = 19
BAND_COLUMNS = (
    "h12am_6am",
    *[f"h{python_hour_label(h)}" for h in range(EARLY_BAND_LAST_HOUR + 1, LATE_BAND_FIRST_HOUR)],
    "h7pm_11pm",
)


def hour_band(hour: Column) -> Column:
    """Matrix column of an hour of day."""
    twelve = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    label = F.concat(F.lit("h"), twelve.cast("string"), F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm")))
    return (
        F.when(hour <= EARLY_BAND_LAST_HOUR, F.lit(BAND_COLUMNS[0]))
        .when(hour >= LATE_BAND_FIRST_HOUR, F.lit(BAND_COLUMNS[-1]))
        .otherwise(label)
    )


def keep_channels(tickets: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Tickets whose channel is exactly one of ``channels``."""
    return tickets.where(F.col("channel").isin(list(channels)))


def tickets_by_channel_hour(cohort: DataFrame, channels: Sequence[str], zone: str, by: Sequence[str] = ()) -> DataFrame:
    """Cohort tickets of the listed channels (exact) per local creation hour."""
    return (
        keep_channels(cohort, channels)
        .groupBy(*by, "channel", local_hour(F.col("created_at"), zone).alias("hour"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def all_channels(ticket_hours: DataFrame, phone_hours: DataFrame, phone: str, by: Sequence[str] = ()) -> DataFrame:
    """Ticket rows and the Phone rows in one long form (channel, hour, volume)."""
    tickets = ticket_hours.select(*by, "channel", "hour", F.col("tickets").cast("long").alias("volume"))
    calls = phone_hours.select(*by, F.lit(phone).alias("channel"), "hour", F.col("calls").cast("long").alias("volume"))
    return tickets.unionByName(calls)


def channel_hour_grid(ticket_hours: DataFrame, phone_hours: DataFrame, phone: str = "Phone") -> DataFrame:
    """Every ticket channel present plus Phone, each with hours 0-23, zero-filled."""
    long = all_channels(ticket_hours, phone_hours, phone).groupBy("channel", "hour").agg(F.sum("volume").alias("volume"))
    spark = ticket_hours.sparkSession
    channels = ticket_hours.select("channel").unionByName(spark.range(1).select(F.lit(phone).alias("channel"))).distinct()
    grid = channels.select("channel", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(long, ["channel", "hour"], "left").select(
        "channel", F.col("hour").cast("int").alias("hour"), F.coalesce(F.col("volume"), F.lit(0)).cast("long").alias("volume")
    )


def fold_and_pivot(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long (channel, hour, volume) to the 14-band matrix, zeros where nothing happened.

    One conditional aggregation per band column: a single (map-side combined)
    aggregation, where ``groupBy().pivot()`` would run two.
    """
    band = hour_band(F.col("hour"))
    cells = [
        F.coalesce(F.sum(F.when(band == F.lit(c), F.col("volume"))), F.lit(0)).cast("long").alias(c) for c in BAND_COLUMNS
    ]
    return long.groupBy(*by, "channel").agg(*cells)


def channel_order(phone: str = "Phone") -> list[Column]:
    """Ticket channels alphabetically, then Phone last."""
    return [(F.col("channel") == F.lit(phone)).asc(), F.col("channel").asc()]


def hourly_volume(ticket_hours: DataFrame, phone_hours: DataFrame, phone: str = "Phone") -> DataFrame:
    """Channel by hour-band matrix: ticket channels with tickets, then the Phone row (always)."""
    matrix = fold_and_pivot(channel_hour_grid(ticket_hours, phone_hours, phone))
    return matrix.orderBy(*channel_order(phone))


def hourly_volume_daily(ticket_hours: DataFrame, phone_hours: DataFrame, days: DataFrame, phone: str = "Phone") -> DataFrame:
    """The matrix per report date: ticket channels with tickets that day, and a Phone row every day.

    ``ticket_hours`` and ``phone_hours`` carry ``report_date``; ``days`` lists the
    report dates of the range.
    """
    by = ["report_date"]
    tickets = fold_and_pivot(
        ticket_hours.select(*by, "channel", "hour", F.col("tickets").cast("long").alias("volume")), by
    )
    phone_long = phone_hours.select(*by, F.lit(phone).alias("channel"), "hour", F.col("calls").cast("long").alias("volume"))
    phone_wide = fold_and_pivot(phone_long, by)
    phone_rows = days.select("report_date", F.lit(phone).alias("channel")).join(phone_wide, [*by, "channel"], "left").select(
        *by, "channel", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in BAND_COLUMNS]
    )
    return tickets.unionByName(phone_rows)
