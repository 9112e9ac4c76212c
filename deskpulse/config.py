"""Frozen settings of the support readout.

The values are the desk's configuration: the report zone, the project the
daily reports cover, which queues and channels count, the custom-field ids of
the issue tracker and the parameters of the standard runs.  Jobs take a
``ReportSettings`` so a different desk or day is a ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class FieldMap:
    """Issue-tracker field ids that carry the channel, organizations and tier-1 transfer date."""

    channel: str = "customfield_10035"
    organizations: str = "customfield_10002"
    t1_transfer_date: str = "customfield_10300"


@dataclass(frozen=True)
class WorkingWeek:
    """When the desk works, on the clock of ``zone``: from ``opens`` up to ``closes`` (whole hours of the day, 24 for its end)."""

    zone: str = "America/New_York"
    opens: int = 8
    closes: int = 18
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)  # 1 = Monday
    holidays: tuple[date, ...] = (
        date(2025, 2, 17),
        date(2025, 5, 26),
        date(2025, 6, 19),
        date(2025, 7, 4),
        date(2025, 9, 1),
        date(2025, 11, 27),
        date(2025, 12, 25),
    )


@dataclass(frozen=True)
class ReportSettings:
    zone: str = "America/New_York"
    project: str = "10000"
    report_day: date = date(2025, 6, 10)
    # Only calls of queues of these types are reported.
    queue_types: tuple[str, ...] = ("STANDARD",)
    # Queue names dropped from the call reports (exact match; null names stay).
    excluded_queue_names: tuple[str, ...] = (
        "Training Sandbox",
        "Chat Overflow - Offshore",
        "Chat Overflow - Onshore",
    )
    resolved_status: str = "Resolved"
    # Ticket channels shown in the hourly matrix; calls always form the Phone row.
    ticket_channels: tuple[str, ...] = ("Email", "Portal", "Live Chat")
    phone_channel: str = "Phone"
    green_from: float = 90.0
    amber_from: float = 75.0
    fields: FieldMap = field(default_factory=FieldMap)
    working_week: WorkingWeek = field(default_factory=WorkingWeek)
    # Backlog ledger of the daily readout.
    ledger_start: date = date(2025, 8, 18)
    ledger_end: date = date(2025, 9, 4)
    ledger_opening: int = 3286
    ledger_as_of: date = date(2025, 8, 31)
    # Day at which a stored ledger segment is resumed.
    ledger_resume_day: date = date(2025, 8, 25)
    # Whole landed history.
    history_start: date = date(2025, 2, 1)
    history_end: date = date(2025, 12, 1)
    # First Monday of the history: volume shifts are sought in whole weeks.
    shifts_start: date = date(2025, 2, 3)
    # Backfill range of the daily reports.
    backfill_start: date = date(2025, 3, 1)
    backfill_end: date = date(2025, 12, 1)
    # Range of the unresolved-ticket export.
    export_start: date = date(2025, 6, 1)
    export_end: date = date(2025, 7, 1)
    # Pages fetched before this instant form the initial ticket table of an incremental load.
    incremental_cutoff: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)
    # Calls landing later than this after queueing are reported late by the stream.
    lateness_limit_hours: int = 48
    # Weeks of daily history the ticket forecast learns from, and days it predicts.
    forecast_history_weeks: int = 8
    forecast_days: int = 7
    # Range of the metric calendar, as dates are written in request files.
    calendar_start: str = "01-Feb-2025"
    calendar_end: str = "01-Dec-2025"


DEFAULT_SETTINGS = ReportSettings()
