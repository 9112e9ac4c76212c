"""Sequences of statuses that many tickets pass through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_PATH = 1_000_000  # no limit in practice


def _without_repeats(values: Column) -> Column:
    """An array without the elements that equal the one before them."""
    return F.filter(values, lambda value, i: (i == 0) | (value != F.get(values, i - 1)))


def status_histories(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """``ticket_key`` and ``history``, the statuses of each ticket in order of change; tickets without any have no row."""
    moves = changes.where((F.col("field") == "status") & F.col("to_value").isNotNull())
    ordered = F.array_sort(F.collect_set(F.struct("changed_at", "change_id", "to_value")))
    found = moves.join(tickets.select("ticket_key"), "ticket_key", "left_semi").groupBy("ticket_key").agg(ordered.alias("moves"))
    return found.select("ticket_key", _without_repeats(F.col("moves.to_value")).alias("history"))


def frequent_status_paths(histories: DataFrame, percent: int = 5) -> DataFrame:
    """``path``, ``tickets`` and ``share`` of the paths of two or more statuses that at least ``percent`` of the tickets follow.

    A ticket follows a path when it has had the statuses in that order, whatever came between.
    """
    sequences = histories.select(F.transform("history", lambda status: F.array(status)).alias("sequence"))
    total = sequences.count()
    if total == 0:
        return histories.sparkSession.createDataFrame([], "path array<string>, tickets bigint, share double")
    # A little below the limit, which is then applied in whole numbers.
    found = PrefixSpan(minSupport=percent / 100 * (1 - 1e-9), maxPatternLength=LONGEST_PATH).findFrequentSequentialPatterns(sequences)
    followed = found.where((F.size("sequence") >= 2) & (100 * F.col("freq") >= percent * total))
    return followed.select(F.flatten("sequence").alias("path"), F.col("freq").alias("tickets"), (F.col("freq") / F.lit(total)).alias("share"))
