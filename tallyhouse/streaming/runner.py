"""Start streaming queries that write their micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Warehouse

# State grows with the number of distinct IDs, so use on-disk RocksDB with changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the warehouse.

    ``every`` is the trigger interval, e.g. ``"1 minute"``; by default the query processes all
    available input and stops. Spark may replay the last micro-batch on restart, so ``write_batch``
    must be idempotent, even after a partial write.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}")
        .trigger(**trigger)
    )
    # A query copies the session config at startup. The caller's settings take precedence.
    conf = stream_df.sparkSession.conf
    defaults = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in defaults:
            conf.unset(key)
