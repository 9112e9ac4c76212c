"""Streaming ingest of metric pages into the contact-metrics table.

A re-landed copy of a page equals an earlier landing in its request, tokens and
results.  The stream keeps one SHA-256 digest per distinct landing as its
de-duplication state (the results themselves never enter the state), explodes
the first landing of each page into result rows and appends them through the
exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.sources.metrics import LANDING_KEY, canonical_results, metric_rows
from deskpulse.streaming.state import start_with_state


def landing_digest(pages: DataFrame) -> DataFrame:
    """Pages with their canonical results and a digest identifying the landing."""
    canon = pages.select(*LANDING_KEY, canonical_results(F.col("metric_results")).alias("results"))
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in LANDING_KEY], F.col("results"))), 256)
    return canon.withColumn("landing", digest)


def start_metric_ingest(pages_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the results of each first landing of a metric page to the table at ``table_path``."""
    first_landings = landing_digest(pages_stream).dropDuplicates(["landing"])
    rows = metric_rows(first_landings)
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return start_with_state(pages_stream.sparkSession, writer.outputMode("append"), available_now)
