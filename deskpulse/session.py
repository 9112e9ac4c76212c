"""Where jobs keep their tables.

Output tables live under a folder every executor can reach: the
``deskpulse.output.dir`` setting of the session, else
``<spark.checkpoint.dir>/deskpulse``, else ``<spark.sql.warehouse.dir>/deskpulse``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_SETTING = "deskpulse.output.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root.rstrip("/") if root else None


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/deskpulse"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output folder."""
    return "/".join([output_root(spark), *parts])
