"""Where streams keep their state.

State that is kept for good, such as one key per contact, outgrows the memory of the
executors in time.  RocksDB keeps it on their disks, writes only a batch's changes to
the checkpoint, and shares a fixed amount of memory among all partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_with_state(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a stream with its state in RocksDB, unless the session has settings of its own.

    A stream takes the session's settings as it starts, so the session gets its old ones
    back.  A checkpoint made with another state store goes on with that one.
    """
    ours = {name: value for name, value in STATE_SETTINGS.items() if spark.conf.get(name, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name in ours:
            spark.conf.unset(name)
