"""Rounding, ratios, percent text and colour bands of the scorecard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Scale, round half to even, scale back: ``rint(x * 10**d) / 10**d``.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` on the
    exact decimal expansion; scaling first gives 3.12 for 3.125 and 1.01 for 1.015,
    as float arithmetic on the scaled value does.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)) * F.lit(100.0)


def percent_text(pct: Column) -> Column:
    """Shortest decimal text with at least one fractional digit, plus '%': 75.0%, 66.67%."""
    return F.concat(pct.cast("string"), F.lit("%"))


def percent_value(text: Column) -> Column:
    """The number in a percent text such as ``66.67%``; null when it is not a number."""
    return F.btrim(text, F.lit("%")).try_cast("double")


def ratio_band(pct: Column, green_from: float, amber_from: float) -> Column:
    """Colour band of a close ratio: green from ``green_from``, amber from ``amber_from``, else red."""
    return (
        F.when(pct >= F.lit(green_from), F.lit("green"))
        .when(pct >= F.lit(amber_from), F.lit("amber"))
        .otherwise(F.lit("red"))
    )


def truncate_to_long(x: Column) -> Column:
    """Drop the fraction toward zero."""
    return x.cast("long")
