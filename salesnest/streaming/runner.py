"""Read streaming sources and run queries so that each micro-batch is applied exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesnest.session import ROCKSDB_STATE_SETTINGS
from salesnest.sources.collection import Batch, Collection

BatchHandler = Callable[[DataFrame, Batch], None]
_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` and its subdirectories as a stream."""
    # By default, Spark ignores a file that is a week older than the newest one that it has seen.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def current_batch_id() -> Column:
    """Return each row's micro-batch ID, which is only exposed as a task-local property."""

    def get_batch_ids(values: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(values))

    return arrow_udf(get_batch_ids, "long")(lit(True))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query runs until stopped. Without one it
    processes all available data and terminates. Either way, a restart resumes from ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start an append-mode query that passes each micro-batch to ``handler``.

        After a failure the last micro-batch is retried with the same :class:`Batch`, so a
        collection that has already committed it skips it.
        """
        return self._start(df, handler, "append")

    def for_each_update(
        self, aggregated_df: DataFrame, target: Collection, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an update-mode query whose ``handler`` writes the changed groups to ``target``.

        Reading a micro-batch advances the aggregation state, so ``handler`` should read it only
        once. A retried batch that ``target`` has already committed is drained to a no-op sink.
        """

        def handle_or_drain(batch_df: DataFrame, batch: Batch) -> None:
            if target.pending([batch]):
                handler(batch_df, batch)
            else:
                batch_df.write.format("noop").mode("append").save()

        with _use_rocksdb_state_store(aggregated_df.sparkSession):
            return self._start(aggregated_df, handle_or_drain, "update")

    def _start(
        self, df: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, Batch(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started here, unless the session configures one."""
    with _START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
