"""Write streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycart.sources.store import Store, Transaction

# Use RocksDB because deduplication state never expires and would outgrow the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Queries starting concurrently must not mistake each other's temporary settings for session config.
_SETTINGS_LOCK = Lock()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late duplicates arrive.

    No watermark is used, since it would drop late rows and let late duplicates through. Spark
    shuffles every row to its key's state partition, so each Arrow batch is deduplicated before the
    shuffle. This prevents skew when a row is delivered millions of times.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(key).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys the session has not set."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 has no benefit in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class LiveReport:
    """A stored report maintained by a streaming query."""

    stream: DataFrame
    # Applies one micro-batch to the stored tables.
    update: Callable[[Transaction, DataFrame], object]
    # Reads the report as of the store's latest commit.
    read: Callable[[Store], DataFrame]
    # Writes the initial state to an empty store.
    prepare: Callable[[Transaction], None] | None = None
    output_mode: str = "append"

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or ``availableNow`` if unset.

        The checkpoint is kept in the store, and each commit records its batch ID. If the query stops
        between commit and checkpoint, Spark replays the batch, but it is not applied a second time.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = store.notes.get("batch", -1)
            if batch_id > last_batch_id:
                with store.transaction(batch=batch_id) as txn:
                    self.update(txn, batch_df)
            elif batch_id == last_batch_id:
                # A replayed batch must still be evaluated for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint in {store.root} is older than its tables"
                )

        if self.prepare and not store.version:
            with store.transaction() as txn:
                self.prepare(txn)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _stream_defaults(store.spark):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{store.root}/_stream")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, store: Store) -> DataFrame:
        """Process all data that has arrived since the last run and return the report."""
        self.start(store).awaitTermination()
        if not store.version:
            # No input files have arrived yet, so apply an empty batch to create the tables.
            with store.transaction() as txn:
                self.update(txn, store.spark.createDataFrame([], self.stream.schema))
        return self.read(store)
