"""Names as they were at a given time, from dated directory listings.

The listings become spans: from when to when an id had a name.  A listing that
repeats a name adds nothing, so an id has as many spans as it had names, and
looking a name up is a join on the id and the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.sources.calls import ingest_queued_calls

SPREAD = 16  # tasks that share the calls of one queue or agent when the spans are too many to broadcast


def name_spans(listings: DataFrame, kind: str) -> DataFrame:
    """``id``, ``name``, ``valid_from`` and ``valid_to`` (null for the last) of the ids of one kind.

    An id that a listing leaves out keeps its name; an entry without a name ends the
    name before it.  Of several entries in listings of the same time, that of the
    highest page counts, and there the last.
    """
    entries = listings.where(F.col("kind") == F.lit(kind)).select("listed_at", "page_id", F.posexplode("entries").alias("place", "entry"))
    known = entries.where(F.col("entry.Id").isNotNull()).groupBy(F.col("entry.Id").alias("id"), "listed_at")
    named = known.agg(F.max(F.struct("page_id", "place", F.col("entry.Name").alias("name")))["name"].alias("name"))
    by_time = W.partitionBy("id").orderBy("listed_at")
    renamed = F.lag("listed_at").over(by_time).isNull() | ~F.col("name").eqNullSafe(F.lag("name").over(by_time))
    changes = named.withColumn("renamed", renamed).where("renamed")
    return changes.select("id", "name", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(by_time).alias("valid_to"))


def with_name_then(df: DataFrame, spans: DataFrame, id_col: str, at_col: str, name: str, spread: int = SPREAD) -> DataFrame:
    """``df`` with the name that ``id_col`` had at ``at_col``; null when the id is null, unknown or not listed yet.

    No row is lost or doubled: the spans of an id do not overlap.  Rows of one id
    are dealt over ``spread`` parts, each of which meets a copy of the id's spans, so
    neither a busy queue nor missing ids gather in one task.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(at_col), F.lit(spread)).cast("int"))
    copies = spans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).alias("span")
    at = dealt[at_col]
    valid = (at >= F.col("span.valid_from")) & (F.col("span.valid_to").isNull() | (at < F.col("span.valid_to")))
    joined = dealt.join(copies, (dealt[id_col] == F.col("span.id")) & (dealt["_part"] == F.col("span.part")) & valid, "left")
    return joined.select(*[dealt[c] for c in df.columns], F.col("span.name").alias(name))


def calls_as_named_then(queued_calls: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per contact with the names that its queue and its agent had when the call was queued."""
    calls = ingest_queued_calls(queued_calls).select("contact_id", "queued_at", "queue_id", "agent_id")
    named = with_name_then(calls, name_spans(listings, "QUEUE"), "queue_id", "queued_at", "queue_name")
    named = with_name_then(named, name_spans(listings, "AGENT"), "agent_id", "queued_at", "username")
    return named.select("contact_id", "queued_at", "queue_name", "username")
