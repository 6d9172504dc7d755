"""Shared streaming components: source readers, checkpointing, and base classes for append and upsert jobs.

Claims can arrive more than a year late and must still be processed, so no job sets a watermark. State is
stored off-heap in RocksDB, and each job keeps its per-key state small.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimloom.operators.skew import estimate_num_partitions
from claimloom.schemas import TABLE_SPECS
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.storage import Folder

FILES_PER_BATCH = 10_000
BATCHES_PER_COMPACTION = 100

# Each state partition is a separate off-heap database, so it is sized to hold several regular partitions' rows.
_PARTITIONS_PER_STATE_STORE = 2
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, an executor's native memory grows with the number of state partitions that it holds.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Each state partition would otherwise preallocate megabytes of local disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's Parquet files in ``folder`` as a stream, including files added later."""
    # The streaming file source accepts a single file only through a glob pattern, hence the braces.
    reader = spark.readStream.schema(TABLE_SPECS[name].schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def count_source_rows(spark: SparkSession, folder: str, name: str) -> int:
    """Count the rows in the files currently available to ``read_table_stream``."""
    if not Folder(spark, folder).find(f"{name}.parquet"):
        return 0
    return (
        spark.read.schema(TABLE_SPECS[name].schema)
        .parquet(f"{folder}/{name}.parquet")
        .count()
    )


def is_compaction_due(batch_id: int) -> bool:
    """Return whether this micro-batch should also compact the small files written by earlier batches."""
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


def deduplicate_locally(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated row would overload
    a single task. After this step, each Arrow batch emits at most one copy of a row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder`` and resumes from there on restart."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer for the output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, stream_df: DataFrame, every: str | None = None, state_rows: int = 0
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "5 minutes"), or with ``availableNow`` if unset.

        The state store gets enough partitions for ``state_rows`` keys. Spark fixes that count on the first start.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _apply_state_defaults(self.spark, bool(every), state_rows):
            return writer.start()

    def catch_up(self, stream_df: DataFrame, state_rows: int = 0) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df, state_rows=state_rows).awaitTermination()
        return self.result()


class AppendStreamJob(StreamJob):
    """An append-only streaming job. Spark's file sink logs each batch, which guarantees exactly-once writes."""

    columns: str | StructType

    @abstractmethod
    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.new_rows(stream_df)
            .writeStream.format("parquet")
            .option("path", (self.folder / "table").path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            (self.folder / "table").path
        )


class UpsertStreamJob(StreamJob):
    """A streaming job that maintains one current row per key. Each micro-batch upserts only the affected keys.

    Merges are idempotent, so a batch can safely be replayed after a failure.
    """

    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ("batch_id",)
    combine: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = StructType.fromDDL(f"{self.columns}, batch_id long")
        self.table = KeyedTable(
            folder / "table", schema, self.key, self.version, self.combine
        )

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return the update-mode stream whose micro-batches are passed to ``changed_rows``."""

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch."""
        return batch_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self.table.exists():
            self.table.create()
        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            self.changed_rows(batch_df).withColumn("batch_id", lit(batch_id))
        )
        if is_compaction_due(batch_id):
            self.table.compact()


@contextmanager
def _apply_state_defaults(
    spark: SparkSession, keeps_running: bool, state_rows: int
) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query can copy them when it starts.

    The shuffle partition count is also raised temporarily if it is too low for ``state_rows``.
    """
    defaults = {
        **_STATE_SETTINGS,
        _PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
    }
    # Unload state for one-off runs, or it would stay in the executors' native memory during subsequent jobs.
    defaults["spark.sql.streaming.stateStore.unloadOnCommit"] = (
        "false" if keeps_running else "true"
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    current_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    required_partitions = estimate_num_partitions(
        spark, state_rows / _PARTITIONS_PER_STATE_STORE
    )
    spark.conf.set(_PARTITIONS_SETTING, max(current_partitions, required_partitions))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS_SETTING, current_partitions)
        for key in unset_keys:
            spark.conf.unset(key)
