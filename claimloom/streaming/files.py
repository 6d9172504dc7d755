"""Jobs on arriving files: CSV deliveries and policy documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from claimloom.ingest.validation import ORIGIN_COLUMNS, REJECT_COLUMNS, validate_lines
from claimloom.schemas import TableSpec
from claimloom.search.index import IndexStore
from claimloom.sources.stage import explode_lines
from claimloom.sources.storage import Folder
from claimloom.sources.tables import ACCEPTED, REJECTED
from claimloom.streaming.base import AppendStreamJob, StreamJob, is_compaction_due


class DeliveryLoad(AppendStreamJob):
    """Loads each file from a stage's ``arriving_texts`` exactly once, with the same validation as a batch load.

    Accepted and quarantined lines are two partitions of one sink, so each micro-batch commits both atomically.
    """

    def __init__(self, folder: Folder, spec: TableSpec):
        super().__init__(folder)
        self.spec = spec
        self.columns = TableSpec(
            spec.name, {**spec.columns, **REJECT_COLUMNS, "outcome": StringType()}
        ).schema

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return validate_lines(explode_lines(stream_df), self.spec)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(stream_df).partitionBy("outcome")

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .where(col("outcome") == ACCEPTED)
            .select(*ORIGIN_COLUMNS, *self.spec.columns)
        )

    def rejects(self) -> DataFrame:
        """Return the lines quarantined so far, with their rejection reasons."""
        return (
            super().result().where(col("outcome") == REJECTED).select(*REJECT_COLUMNS)
        )


class PolicyIndexing(StreamJob):
    """Adds each micro-batch of documents to a persisted search index. ``result`` returns its document frequencies."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.store = IndexStore(folder)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.store.create_if_absent()
        return stream_df.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self.store.read().document_frequencies

    def _add(self, documents_df: DataFrame, batch_id: int) -> None:
        part_name = f"batch-{batch_id}"
        # Compaction discards part names, so it must not include a batch that could still be replayed.
        if is_compaction_due(batch_id) and not self.store.has(part_name):
            self.store.compact()
        self.store.add(documents_df, part_name)
