"""Write a stream to a store with exactly-once semantics for each micro-batch."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import materialize, scratch_scope
from crossfoot.sources.store import Transaction, Store
from crossfoot.sources.tables import stream_table

_SALT_BUCKETS = 64

# State is never evicted, so keep it on disk in RocksDB instead of on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: Maximum files per table in a micro-batch. Defaults to all new files.
        interval: Trigger interval, such as ``"5 minutes"``. If set, the stream keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A named stream's source and sink. Its checkpoint is kept in the store's directory."""

    name: str
    data_dir: str
    store: Store
    pace: TriggerConfig

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.store.spark, self.data_dir, table, self.pace.files_per_batch
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
    ) -> DataFrame:
        """Pass each micro-batch's new or updated rows to ``process_batch`` and commit its writes.

        Returns the stored table named after the job.

        The batch id is part of the commit, so a batch replayed after a restart is not applied
        twice. It is still materialized, because that is what updates Spark's own state store.
        """
        last_batch_key = f"{self.name}.last_batch"
        checkpoint_dir = Location(
            self.store.spark, f"{self.store.path}/_progress/{self.name}"
        )
        if last_batch_key in self.store.notes and not checkpoint_dir.children():
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone; start again in a new output folder"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), self.store.change() as txn:
                materialized_df = materialize(batch_df, reader=self.store.spark)
                if batch_id > txn.notes.get(last_batch_key, -1):
                    process_batch(txn, materialized_df)
                    txn.notes[last_batch_key] = batch_id

        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(checkpoint_dir))
            .foreachBatch(commit_batch)
        )
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        _start_query(self.store.spark, writer).awaitTermination()
        if not self.store.has(self.name):
            # No input has arrived yet, so process an empty batch to create the tables.
            with self.store.change() as txn:
                process_batch(
                    txn, self.store.spark.createDataFrame([], stream_df.schema).limit(0)
                )
        return self.store.read(self.name)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key.

    Spark does not deduplicate streaming rows before the shuffle, so a first pass on a salted key
    spreads hot keys across many tasks.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*key, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key))
    )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with RocksDB defaults for any unset options, then restore the config."""
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
