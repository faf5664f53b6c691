"""Helpers for starting streaming jobs. Each job stores its checkpoint and output under one directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reachledger.sources.stored_table import StoredTable

# Late rows are never dropped, so state never expires and must be able to grow beyond the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts and copies them."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(writer: DataStreamWriter, job_dir: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every``, e.g. ``"1 minute"``; if None, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's updated rows to ``batch_handler``. The last batch may be replayed after a restart."""
    with _use_state_store_defaults(stream_df.sparkSession):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(batch_handler),
            job_dir,
            every,
        )


def upsert_into(table: StoredTable) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that upserts each micro-batch into ``table``, using the batch id as the step number."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_df, batch_id):
            # The rows are already written, but streaming state is only committed if the batch is executed.
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def accumulate_into(
    table: StoredTable, aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that adds each batch's ``aggregate`` result to a small keyed table's running totals."""
    sum_cols = [name for name in table.schema.names if name not in table.keys]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = aggregate(batch_df).unionByName(table.read(before=batch_id))
        upsert_into(table)(
            combined_df.groupBy(*table.keys).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            ),
            batch_id,
        )

    return process_batch


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Use with ``start_foreach_batch``.

    On a stream, ``dropDuplicates`` sends every duplicate of a hot key to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if the first and last batch containing it are the same.
    Batches are identified by their start time, which the checkpoint preserves for replays.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
