"""Read landing folders as streams and run streaming queries over the available input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import configured, get_parallelism
from shelfcast.sources.stored import LoadId

BatchWriter = Callable[[DataFrame, LoadId], None]

# Late data is never dropped, so state never expires. RocksDB keeps it off-heap and checkpoints only a changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def run_available_now(
    stream_df: DataFrame, checkpoint_dir: str, write_batch: BatchWriter
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows until all available input is processed.

    The next run resumes from ``checkpoint_dir``. An interrupted batch is retried with the same ``LoadId``,
    so passing that ID to a ``VersionedTable`` gives exactly-once writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, LoadId(f"stream {query_id}", batch_id))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_state_store_conf(stream_df.sparkSession):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the config a query copies at startup. The session's state store settings take precedence."""
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        }
        # Each shuffle partition opens its own state store, and AQE cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
        with configured(spark, settings):
            yield
