"""Time-zone aware day and hour arithmetic.

Timestamps are instants (``TimestampType``).  Local dates and hours are computed
with integer arithmetic on the zone-shifted epoch value, so the results do not
depend on the session time zone.  Day boundaries are true local midnights, so a
day may have 23, 24 or 25 hours.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Timestamp text of the issue tracker: milliseconds and a +HHMM / -HHMM offset.
ISSUE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"
ISSUE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"


def local_midnight(day: date, zone: str) -> datetime:
    """The UTC instant at which ``day`` starts in ``zone``."""
    return datetime.combine(day, time(0), tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)


def day_bounds(day: date, zone: str) -> tuple[datetime, datetime]:
    """Half-open instant range [start of ``day``, start of the next day) in ``zone``."""
    return local_midnight(day, zone), local_midnight(day + timedelta(days=1), zone)


def range_bounds(start: date, end: date, zone: str) -> tuple[datetime, datetime]:
    """Instant range of the local days ``start`` up to, not including, ``end``."""
    return local_midnight(start, zone), local_midnight(end, zone)


def in_period(ts: Column, lo: datetime, hi: datetime) -> Column:
    """``lo <= ts < hi`` against constant bounds, so Parquet scans can use it."""
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def hour_floor(instant: datetime) -> datetime:
    """The instant truncated to its hour."""
    return instant.replace(minute=0, second=0, microsecond=0)


def hour_ceil(instant: datetime) -> datetime:
    """The first whole hour at or after the instant."""
    floor = hour_floor(instant)
    return floor if floor == instant else floor + timedelta(hours=1)


def _local_micros(ts: Column, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of the instant ``ts`` in ``zone``."""
    days = F.floor(_local_micros(ts, zone) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, zone: str) -> Column:
    """Hour of day (0-23) of the instant ``ts`` in ``zone``."""
    hours = F.floor(_local_micros(ts, zone) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(day) + F.lit(1)).cast("int")


def local_midnight_of(day: Column, zone: str) -> Column:
    """The instant at which the date column ``day`` starts in ``zone``."""
    wall = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
    return F.to_utc_timestamp(wall, zone)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the UTC hour (a one-hour tumbling window start)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds as an instant."""
    return F.timestamp_seconds(seconds)


def parse_issue_timestamp(text: Column) -> Column:
    """Issue-tracker timestamp text to an instant; any other text gives null."""
    return F.when(
        text.rlike(ISSUE_TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit(ISSUE_TIMESTAMP_FORMAT)),
    )


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed fractional hours from ``start`` to ``end``; null if either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3.6e9)


def date_spine(spark: SparkSession, start: date, end: date, name: str = "day") -> DataFrame:
    """One row per date from ``start`` up to, not including, ``end``; empty if ``end <= start``."""
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def day_sequence(start: date, end: date) -> Column:
    """Array of the dates from ``start`` up to, not including, ``end`` (empty when ``end <= start``)."""
    if end <= start:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))


def hour_label(hour: Column) -> Column:
    """0 -> 12am, 11 -> 11am, 12 -> 12pm, 13 -> 1pm."""
    twelve = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    return F.concat(twelve.cast("string"), F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm")))


def python_hour_label(hour: int) -> str:
    """Label of an hour of day (0 -> 12am, 13 -> 1pm), for building column names."""
    twelve = hour % 12 or 12
    return f"{twelve}{'am' if hour < 12 else 'pm'}"


def report_label(day: Column) -> Column:
    """Report day as ``MM/dd/yy``, as shown in report titles."""
    return F.date_format(day, "MM/dd/yy")


def parse_day(text: Column) -> Column:
    """Dates written like ``18-Aug-2023``."""
    return F.try_to_date(text, "dd-MMM-yyyy")


def format_day(day: Column) -> Column:
    """A date written like ``18-Aug-2023``."""
    return F.date_format(day, "dd-MMM-yyyy")
