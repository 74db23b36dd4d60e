"""Base class for streaming jobs: a file source, checkpointing and one commit per micro-batch."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from meterhouse.operators.staging import (
    create_local_dataframe,
    scratch_folder,
    scratch_scope,
)
from meterhouse.sources.landing import LANDING_SCHEMAS
from meterhouse.sources.warehouse import Draft, Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StreamJob(ABC):
    """A streaming job that watches `inbox` and stores its tables and checkpoint under `location`.

    Each batch's writes are published atomically with its batch ID. This makes commits idempotent:
    a batch that Spark replays after a crash is either applied in full or detected and skipped.
    """

    output_mode = "append"
    # Set by jobs with per-bill state, which outgrows executor memory and so requires RocksDB.
    large_state = False

    def __init__(
        self, spark: SparkSession, inbox: str, location: str, **source_options
    ):
        """`source_options` are passed to Spark's file source, e.g. `maxBytesPerTrigger="100g"`."""
        self.spark = spark
        self.inbox = inbox
        self.source_options = _MAX_FILE_AGE_OPTIONS | source_options
        self.warehouse = Warehouse(spark, location)

    @classmethod
    def in_scratch(cls, spark: SparkSession):
        """Create a job with an empty inbox, using temporary folders that last until Spark stops."""
        return cls(
            spark, scratch_folder(spark, "inbox"), scratch_folder(spark, "stream")
        )

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(**self.source_options)

    def arriving_bills(self) -> DataFrame:
        """Read raw bills as a stream from the Parquet files in the inbox."""
        return self.reader().schema(LANDING_SCHEMAS["raw_bills"]).parquet(self.inbox)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        """Process one micro-batch and write its output to the draft."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        draft = self.warehouse.draft()
        if "batch" in draft.notes and draft.notes["batch"] >= batch_id:
            # Force evaluation: Spark only commits a batch's state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft.notes["batch"] = batch_id
        with scratch_scope():
            self.apply(draft, batch_df)
            draft.publish()

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Options are passed to Spark's `trigger`."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.location}/checkpoint")
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .foreachBatch(self._commit)
        )
        # A query copies the session config on start, so the config can be restored right away.
        conf = self.spark.conf
        unset_keys = [
            key
            for key in _ROCKSDB_SETTINGS
            if self.large_state and conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> None:
        """Process all available input, then stop. Create empty tables if none has ever arrived."""
        self.start(availableNow=True).awaitTermination()
        if "batch" not in self.warehouse.release().notes:
            self._commit(
                create_local_dataframe(self.spark, [], self.stream().schema.toDDL()),
                batch_id=-1,
            )
