"""Reviews over the ticket table: customers, label spellings and reports that no longer hold."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.time import MICROS_PER_HOUR, day_bounds, local_date, local_midnight
from deskpulse.operators.tickets import PAYLOAD_COLUMNS, RANK_COLUMNS, is_resolved, is_unresolved, range_cohort, ttr_hours

CURVE_HOURS = (1, 4, 8, 24, 72, 168, 720)
LABEL_FIELDS = ("assignee", "channel", "organization", "component")
# Every character with Unicode's White_Space property, as a character class.
UNICODE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def customer_review(tickets: DataFrame, project: str, start: date, end: date, zone: str, resolved_status: str) -> DataFrame:
    """Per organization and local month of creation: tickets, those of the month before, handling and main component."""
    raised = range_cohort(tickets, project, start, end, zone).where(F.col("organization").isNotNull())
    dated = raised.withColumn("month", F.trunc("report_date", "month"))
    resolved_hours = F.when(is_resolved(resolved_status), ttr_hours())
    months = dated.groupBy("organization", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(is_unresolved(resolved_status)).alias("unresolved"),
        F.avg(resolved_hours).alias("avg_ttr_hours"),
        F.count("t1_transfer_date").alias("transferred"),
    )
    named = dated.where(F.col("component").isNotNull()).groupBy("organization", "month", "component").agg(F.count(F.lit(1)).alias("n"))
    main = named.groupBy("organization", "month").agg(F.min(F.struct(-F.col("n"), "component"))["component"].alias("top_component"))
    before = months.select("organization", F.add_months("month", 1).alias("month"), F.col("tickets").alias("tickets_before"))
    return (
        months.join(before, ["organization", "month"], "left")
        .join(main, ["organization", "month"], "left")
        .select(
            "organization",
            "month",
            "tickets",
            F.coalesce("tickets_before", F.lit(0)).cast("long").alias("tickets_before"),
            "unresolved",
            "avg_ttr_hours",
            "transferred",
            "top_component",
        )
    )


def label_of(spelling: str) -> str:
    """What spellings of one label share: lower case, composed accents, single spaces and none at the ends."""
    composed = unicodedata.normalize("NFC", spelling.lower())
    return re.sub(UNICODE_SPACE, " ", composed).strip(" ")


def split_labels(tickets: DataFrame) -> DataFrame:
    """Spellings of ticket labels that differ in case, white space or Unicode form only, with the most used one."""

    @F.pandas_udf("string")
    def label(spellings: pd.Series) -> pd.Series:
        return spellings.map(label_of)

    values = tickets.select(F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("spelling")) for name in LABEL_FIELDS])))
    spellings = values.where(F.col("spelling").isNotNull()).groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("tickets"))
    labelled = spellings.withColumn("label", label("spelling"))
    main = labelled.groupBy("field", "label").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("tickets"), "spelling"))["spelling"].alias("main_spelling"))
    return labelled.join(main.where("n > 1"), ["field", "label"]).select("field", "spelling", "tickets", "main_spelling")


def time_to_resolve_curve(tickets: DataFrame, project: str, end: date, zone: str, hours: tuple[int, ...] = CURVE_HOURS) -> DataFrame:
    """Per channel, the estimated share of tickets still unresolved after each number of hours.

    The Kaplan-Meier estimate: tickets open at the start of ``end`` count for as
    long as they were watched, so slow tickets are not left out.  ``at_risk`` are
    the tickets watched for longer.  Tickets resolved before their creation are
    left out.  Tickets are counted per age first and ranked within each hour of
    age, so that a channel with most of the tickets is not one task's work.
    """
    limit = F.lit(local_midnight(end, zone))
    watched = tickets.where((F.col("project") == project) & F.col("channel").isNotNull() & (F.col("created_at") < limit))
    closed = F.coalesce(F.col("resolved_at") < limit, F.lit(False))
    age = F.unix_micros(F.when(closed, F.col("resolved_at")).otherwise(limit)) - F.unix_micros("created_at")
    aged = watched.select("channel", age.alias("age"), closed.alias("closed")).where("age >= 0")
    ages = aged.groupBy("channel", "age").agg(F.count_if("closed").alias("resolved"), F.count("*").alias("n"))
    banded = ages.withColumn("band", F.ceil(F.col("age") / MICROS_PER_HOUR))  # a whole number of hours closes its band

    older = Window.partitionBy("channel").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("channel", "band").agg(F.sum("n").alias("in_band"))
    before = bands.select("channel", "band", F.coalesce(F.sum("in_band").over(older), F.lit(0)).alias("older"))
    as_old = Window.partitionBy("channel", "band").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = banded.withColumn("as_old", F.sum("n").over(as_old)).join(before, ["channel", "band"])
    stayed = 1 - F.col("resolved") / (F.col("older") + F.col("as_old"))
    shares = [F.coalesce(F.product(F.when(F.col("band") <= h, stayed)), F.lit(1.0)).alias(f"share_{h}") for h in hours]
    left = [F.coalesce(F.sum(F.when(F.col("band") > h, F.col("n"))), F.lit(0)).alias(f"left_{h}") for h in hours]
    points = [F.struct(F.lit(h).alias("hours"), F.col(f"share_{h}").alias("share_open"), F.col(f"left_{h}").alias("at_risk")) for h in hours]
    return steps.groupBy("channel").agg(*shares, *left).select("channel", F.inline(F.array(*points)))


def readout_restatements(spark: SparkSession, snapshots: DataFrame, project: str, start: date, end: date, zone: str, resolved_status: str) -> DataFrame:
    """Each report day's ticket figures as known at the end of the day after, and as known now.

    A snapshot stands for its ticket from its own fetch until a higher-ranked one
    is fetched, so one window over the snapshots answers for every day.
    """
    higher = Window.partitionBy("ticket_key").orderBy(F.struct(*RANK_COLUMNS, *PAYLOAD_COLUMNS).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = snapshots.withColumn("replaced_at", F.min("fetched_at").over(higher)).where(F.col("project") == project)
    dated = ranked.select(
        "fetched_at",
        "replaced_at",
        is_resolved(resolved_status).alias("closed"),
        F.inline(
            F.array(
                F.struct(F.lit("created").alias("event"), local_date(F.col("created_at"), zone).alias("report_date")),
                F.struct(F.lit("resolved").alias("event"), local_date(F.col("resolved_at"), zone).alias("report_date")),
            )
        ),
    )
    days = [start + timedelta(days=i) for i in range((end - start).days)]
    limits = spark.createDataFrame([(day, day_bounds(day + timedelta(days=1), zone)[1]) for day in days], "report_date date, known_until timestamp")
    then = (F.col("fetched_at") < F.col("known_until")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("known_until")))
    now = F.col("fetched_at").isNotNull() & F.col("replaced_at").isNull()
    created, resolved = F.col("event") == "created", F.col("event") == "resolved"
    figures = {"created": created, "closed": created & F.col("closed"), "resolved": resolved}
    counts = [F.count_if(condition & known).alias(f"{name}_{when}") for name, condition in figures.items() for when, known in (("then", then), ("now", now))]
    return limits.join(dated, "report_date", "left").groupBy("report_date").agg(*counts)
