"""Jobs: the operators composed over the landed tables, with their writes.

Every job takes the Spark session and the folder holding the landed tables,
plus ``ReportSettings``; jobs whose output is a stored table write it under the
session's output folder (see ``deskpulse.session``) and return it read back.
"""
