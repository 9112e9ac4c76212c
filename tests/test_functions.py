from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import numbers, time as t
from deskpulse.operators.volume import BAND_COLUMNS, hour_band


def one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "value,expected",
    [(3.125, 3.12), (1.015, 1.01), (2.675, 2.68), (0.125, 0.12), (66.666666, 66.67), (100.0, 100.0)],
)
def test_round_half_even_scales_first(spark, value, expected):
    assert one(spark, numbers.round_half_even(F.col("x")), value, "x double") == expected


def test_ratio_percent_text_and_band(spark):
    rows = spark.createDataFrame([(1, 32), (3, 4), (2, 3), (0, 2), (9, 10), (0, 0)], "c long, n long")
    pct = numbers.round_half_even(numbers.ratio_pct(F.col("c"), F.col("n")))
    got = rows.select(
        pct.alias("p"), numbers.percent_text(pct).alias("t"), numbers.ratio_band(pct, 90.0, 75.0).alias("b")
    ).collect()
    assert [(r.p, r.t, r.b) for r in got] == [
        (3.12, "3.12%", "red"),
        (75.0, "75.0%", "amber"),
        (66.67, "66.67%", "red"),
        (0.0, "0.0%", "red"),
        (90.0, "90.0%", "green"),
        (0.0, "0.0%", "red"),
    ]


def test_percent_text_is_shortest_for_every_two_decimal_ratio(spark):
    values = spark.range(0, 10001).select((F.col("id") / 100.0).alias("x"))
    got = values.select("x", numbers.percent_text(F.col("x")).alias("t")).collect()
    assert all(r.t == f"{r.x!r}%" for r in got)


def test_percent_value_round_trip(spark):
    assert one(spark, numbers.percent_value(F.col("s")), "66.67%", "s string") == 66.67


def test_local_midnights_follow_daylight_saving():
    zone = "America/New_York"
    for day, hours in [(date(2023, 3, 12), 23), (date(2023, 11, 5), 25), (date(2023, 8, 20), 24)]:
        lo, hi = t.day_bounds(day, zone)
        assert (hi - lo).total_seconds() == hours * 3600
    assert t.local_midnight(date(2023, 8, 20), zone) == datetime(2023, 8, 20, 4, tzinfo=timezone.utc)


def test_local_date_and_hour_ignore_session_zone(spark):
    instant = datetime(2023, 11, 5, 5, 30, tzinfo=timezone.utc)  # 01:30 EDT, before the clocks go back
    later = datetime(2023, 11, 5, 6, 30, tzinfo=timezone.utc)  # 01:30 EST, the repeated hour
    df = spark.createDataFrame([(instant,), (later,)], "ts timestamp")
    zone = "America/New_York"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(t.local_date(F.col("ts"), zone).alias("d"), t.local_hour(F.col("ts"), zone).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.d, r.h) for r in got] == [(date(2023, 11, 5), 1), (date(2023, 11, 5), 1)]


def test_parse_issue_timestamp_accepts_only_the_tracker_format(spark):
    rows = spark.createDataFrame(
        [("2023-08-20T23:30:00.000-0400",), ("2023-08-20T23:30:00.000Z",), ("",), ("2023-08-20 23:30",), (None,)],
        "s string",
    )
    got = [r.ts for r in rows.select(t.parse_issue_timestamp(F.col("s")).alias("ts")).collect()]
    assert got[0].astimezone(timezone.utc) == datetime(2023, 8, 21, 3, 30, tzinfo=timezone.utc)
    assert got[1:] == [None, None, None, None]


def test_date_spine_is_half_open_and_empty_when_reversed(spark):
    assert [r.day for r in t.date_spine(spark, date(2023, 8, 18), date(2023, 8, 21)).collect()] == [
        date(2023, 8, 18),
        date(2023, 8, 19),
        date(2023, 8, 20),
    ]
    assert t.date_spine(spark, date(2023, 8, 18), date(2023, 8, 18)).count() == 0
    assert t.date_spine(spark, date(2023, 8, 20), date(2023, 8, 18)).count() == 0


def test_hour_labels_and_bands(spark):
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = hours.select(t.hour_label(F.col("h")).alias("l"), hour_band(F.col("h")).alias("b")).collect()
    labels = [r.l for r in got]
    assert labels[0] == "12am" and labels[11] == "11am" and labels[12] == "12pm" and labels[13] == "1pm"
    bands = [r.b for r in got]
    assert bands[:7] == ["h12am_6am"] * 7 and bands[19:] == ["h7pm_11pm"] * 5
    assert bands[7:19] == list(BAND_COLUMNS[1:-1])
    assert len(BAND_COLUMNS) == 14


def test_hour_start_truncates_to_utc_hour(spark):
    ts = datetime(2023, 8, 20, 10, 59, 59, 999999, tzinfo=timezone.utc)
    got = one(spark, t.hour_start(F.col("ts")), ts, "ts timestamp")
    assert got.astimezone(timezone.utc) == datetime(2023, 8, 20, 10, tzinfo=timezone.utc)


def test_report_label(spark):
    assert one(spark, t.report_label(F.col("d")), date(2023, 8, 20), "d date") == "08/20/23"


def test_day_text_round_trip(spark):
    df = spark.createDataFrame([("18-Aug-2023",), ("bad",)], "s string")
    got = df.select(t.parse_day(F.col("s")).alias("d")).select("d", t.format_day(F.col("d")).alias("back")).collect()
    assert (got[0].d, got[0].back) == (date(2023, 8, 18), "18-Aug-2023")
    assert got[1].d is None
