"""How the streaming jobs start."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SETTINGS = {
    # List state with an expiry needs RocksDB, which also keeps state outside the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # State that expires by the clock would ask for one empty micro-batch after the other, without end.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(spark: SparkSession, writer: DataStreamWriter, available_now: bool, every: str = "10 seconds") -> StreamingQuery:
    """Start a query, over all that is there or every few seconds.

    A query takes these settings over when it starts, and the session has its own
    back afterwards."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
