"""Common support for streaming tables: checkpointing, deduplication and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerocohort.session import session_settings
from aerocohort.sources.files import SharedPath
from aerocohort.sources.stored import BatchTable
from aerocohort.sources.workspace import temporary_tables

# Deduplication state is unbounded, so keep it in RocksDB rather than on the heap. Checkpoint only
# each batch's changelog, and disable row count tracking, which costs a read per write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maps each sink table to the transform that derives its new rows from a micro-batch.
Sinks = Mapping[BatchTable, Callable[[DataFrame], DataFrame]]


class StreamingTable(ABC):
    """Base class for a streaming query and the tables it maintains under one directory.

    The query can be stopped at any time. Restarting it with the same directory resumes from the
    checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/_checkpoint"

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of new and updated rows from the input streams."""

    @abstractmethod
    def sinks(self) -> Sinks:
        """Return the sink tables and their micro-batch transforms, in write order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def has_started(self) -> bool:
        """Return whether the query has a checkpoint in this directory."""
        return SharedPath(self.spark, self.checkpoint).exists()

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query, passing any ``trigger`` options to ``DataStreamWriter.trigger``.

        ``state_partitions`` only takes effect on the first start and defaults to the session's
        number of shuffle partitions.
        """
        settings = dict(STATE_STORE_CONF)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        query = self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @temporary_tables()
    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Compute a micro-batch once and write it to each sink that has not yet committed it."""
        pending = {
            table: func
            for table, func in self.sinks().items()
            if not table.holds(batch_id)
        }
        batch.persist()
        try:
            for table, transform in pending.items():
                table.add(transform(batch), batch_id)
            if not pending:
                # Force evaluation, since the query's state only advances when the batch is computed.
                batch.count()
        finally:
            batch.unpersist()


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID, however late duplicates arrive. Only IDs are kept in state."""
    return stream.dropDuplicates([id_column])


def unchanged(batch: DataFrame) -> DataFrame:
    """Return the micro-batch as is, for sinks that need no transform."""
    return batch
