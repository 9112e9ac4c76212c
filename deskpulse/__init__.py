"""deskpulse: support-desk analytics on Spark.

Turns landed contact-centre and issue-tracker pages into the daily support
readout (calls by queue, backlog ledger, agent scorecard, unresolved tickets,
hourly demand by channel) and the tables and backfills around it.  Every
operator is a function from DataFrames to a DataFrame; nothing is collected
to the driver and nothing loops over days.
"""

from deskpulse.config import DEFAULT_SETTINGS, FieldMap, ReportSettings

__all__ = ["DEFAULT_SETTINGS", "FieldMap", "ReportSettings"]
