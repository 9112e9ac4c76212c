"""Time counted in working hours only.

A calendar has one row a day: when work begins and ends, and how much working
time lies before the day.  The working time up to any instant is then one lookup,
and the time between two instants the difference of two, however far apart they are.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.config import WorkingWeek
from deskpulse.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, date_spine, iso_weekday, local_date, local_midnight_of


def _clock_time(day: Column, hour: int, zone: str) -> Column:
    """The instant at which the clocks of ``zone`` show ``hour`` on ``day``."""
    if hour == 24:
        return local_midnight_of(F.date_add(day, 1), zone)
    wall = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + F.lit(hour * MICROS_PER_HOUR))
    return F.to_utc_timestamp(wall, zone)


def working_calendar(spark: SparkSession, week: WorkingWeek, start: date, end: date) -> DataFrame:
    """One row for each day from ``start`` up to ``end``: ``day``, ``opens_at``, ``worked`` and ``worked_before`` (microseconds).

    A day's working time is real time: a clock change while the desk works makes
    it an hour longer or shorter.  The running sum sees one row a day.
    """
    day = F.col("day")
    works = iso_weekday(day).isin(list(week.weekdays)) & ~day.isin(list(week.holidays))
    opens, closes = (F.unix_micros(_clock_time(day, hour, week.zone)) for hour in (week.opens, week.closes))
    days = date_spine(spark, start, end).select("day", opens.alias("opens_at"), F.when(works, closes - opens).otherwise(0).alias("worked"))
    before = F.sum("worked").over(W.orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("worked")
    return days.withColumn("worked_before", before)


def with_working_hours(df: DataFrame, week: WorkingWeek, start_col: str, end_col: str, name: str = "working_hours") -> DataFrame:
    """``df`` with the working hours from ``start_col`` to ``end_col``, with fractions.

    Null when either is null or the end is before the start.  The calendar covers
    the days that occur in ``df``.
    """
    first, last = (local_date(F.col(c), week.zone) for c in (start_col, end_col))
    ordered = F.col(end_col) >= F.col(start_col)
    span = df.where(ordered).agg(F.min(first), F.max(last)).first()
    if span[0] is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    calendar = working_calendar(df.sparkSession, week, span[0], span[1] + timedelta(days=1))
    found = df.withColumns({"_first_day": F.when(ordered, first), "_last_day": F.when(ordered, last)})
    sides = (("_first_day", start_col, "_worked_at_start"), ("_last_day", end_col, "_worked_at_end"))
    for day, at, worked in sides:
        found = found.join(calendar.withColumnRenamed("day", day), day, "left")
        today = F.least(F.greatest(F.unix_micros(at) - F.col("opens_at"), F.lit(0)), F.col("worked"))
        found = found.withColumn(worked, F.col("worked_before") + today).drop("opens_at", "worked", "worked_before")
    hours = (F.col("_worked_at_end") - F.col("_worked_at_start")) / F.lit(float(MICROS_PER_HOUR))
    return found.select(*df.columns, hours.alias(name))
