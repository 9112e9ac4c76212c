"""Queues that are answered by largely the same agents, and the groups they form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.time import local_date


def monthly_staff(queued_calls: DataFrame, zone: str) -> DataFrame:
    """``month``, ``queue_id`` and ``agent_id`` of every agent who answered a queue in a local month; copies of calls add nothing."""
    answered = queued_calls.where(F.col("queue_id").isNotNull() & F.col("agent_id").isNotNull())
    return answered.select(F.trunc(local_date(F.col("queued_at"), zone), "month").alias("month"), "queue_id", "agent_id").distinct()


def shared_staff_links(staff: DataFrame) -> DataFrame:
    """``month``, ``a`` and ``b``: pairs of queues that share at least half of the agents in either or both.

    An agent adds a pair for every two queues of a month, of which there are as many as the directory has.
    """
    sizes = staff.groupBy("month", "queue_id").agg(F.count(F.lit(1)).alias("agents"))
    left, right = staff.withColumnRenamed("queue_id", "a"), staff.withColumnRenamed("queue_id", "b")
    common = left.join(right, ["month", "agent_id"]).where("a < b").groupBy("month", "a", "b").agg(F.count(F.lit(1)).alias("common"))
    with_a = common.join(sizes.select("month", F.col("queue_id").alias("a"), F.col("agents").alias("in_a")), ["month", "a"])
    both = with_a.join(sizes.select("month", F.col("queue_id").alias("b"), F.col("agents").alias("in_b")), ["month", "b"])
    return both.where("3 * common >= in_a + in_b").select("month", "a", "b")


def linked_groups(nodes: DataFrame, links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``nodes`` (``month`` and ``queue_id``) with ``group_id``, the lowest id that links lead to.

    Every turn gives each node the lowest group among its neighbours, and then the
    group of that group, so long chains shrink quickly.  ``keep`` stores a table
    under a name and returns it read back.
    """
    both = keep(links.union(links.select("month", F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    groups, turn = keep(nodes.select("month", "queue_id", F.col("queue_id").alias("group_id")), "groups-0"), 0
    while True:
        turn += 1
        near = both.join(groups.select("month", F.col("queue_id").alias("b"), "group_id"), ["month", "b"]).groupBy("month", F.col("a").alias("queue_id"))
        lowest = groups.join(near.agg(F.min("group_id").alias("near")), ["month", "queue_id"], "left").select("month", "queue_id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("via"))
        onward = groups.select("month", F.col("queue_id").alias("via"), F.col("group_id").alias("next"))
        moved = keep(lowest.join(onward, ["month", "via"]).select("month", "queue_id", "old", F.least("via", "next").alias("group_id")), f"groups-{turn}")
        groups = moved.drop("old")
        if moved.where("old != group_id").isEmpty():
            return groups


def queues_sharing_staff(queued_calls: DataFrame, zone: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each queue and month with its group, and how many queues and different agents the group has."""
    staff = keep(monthly_staff(queued_calls, zone), "staff")
    groups = linked_groups(staff.select("month", "queue_id").distinct(), shared_staff_links(staff), keep)
    members = staff.join(groups, ["month", "queue_id"])
    sizes = members.groupBy("month", "group_id").agg(F.countDistinct("queue_id").alias("group_queues"), F.countDistinct("agent_id").alias("group_agents"))
    return groups.join(sizes, ["month", "group_id"]).select("month", "queue_id", "group_id", "group_queues", "group_agents")
