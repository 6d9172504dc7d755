"""Exact deduplication as a stateful streaming job.

For every digest seen, RocksDB stores the address of its first occurrence, the row to keep and the group size.
No watermark is set, so state never expires. Every digest match is verified by comparing the document's bytes
with those at the stored address, so hash collisions do not merge different texts in the result.
Duplicates are aggregated map-side, so a group of any size sends one row per task to the state store.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from claimloom.llm.corpus import ADDRESS_TYPE, Corpus, text_or_empty
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import (
    Folder,
    VersionedFolder,
    materialize,
    resolve_output_folder,
)
from claimloom.streaming.base import StreamJob

# Each batch rereads the files containing its digest matches, so a few large batches are cheaper than many small ones.
BYTES_PER_BATCH = 2**42

_LOG_SCHEMA = f"""
    digest binary, address {ADDRESS_TYPE}, doc_id long,
    first_address {ADDRESS_TYPE}, keeper struct<doc_id: long, address: {ADDRESS_TYPE}>, group_size long
"""


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class ExactDedupResult:
    """``decisions`` has one row of (address, doc_id, keep_id, group_size, kept, digest) per document."""

    corpus: Corpus
    decisions: DataFrame

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents, one per group, with all their columns."""
        return self.corpus.without(self.decisions.where(~col("kept")))


def find_exact_duplicates(
    documents: DataFrame,
    destination: str | None = None,
    normalize: Callable[[Column], Column] = fold_ascii_case,
    digest: Callable[[Column], Column] = sha256,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> ExactDedupResult:
    """Group documents (doc_id, text) by normalized text and keep the largest doc_id in each group.

    State is stored in ``destination``. If ``documents`` is an append-only Parquet folder, a later call with
    the same destination ingests only the new files and still returns results for all documents.

    Null text is treated as empty, and texts are compared in full regardless of length. A null doc_id sorts
    lowest. Among identical rows or rows that tie on doc_id, exactly one is ``kept``. Other columns are ignored,
    and empty input produces no rows.
    """
    corpus = Corpus.of(documents)
    job = _DigestStream(
        resolve_output_folder(documents.sparkSession, destination, "exact-copies"),
        corpus,
        normalize,
        digest,
    )
    stream_df = corpus.stream(
        col("doc_id").cast("long"), "text", bytes_per_batch=bytes_per_batch
    )
    return ExactDedupResult(corpus, job.catch_up(stream_df))


class _DigestStream(StreamJob):
    """Streaming job that publishes each batch's hashed rows, updated duplicate groups and hash collisions."""

    def __init__(
        self, folder: Folder, corpus: Corpus, normalize: Callable, digest: Callable
    ):
        super().__init__(folder)
        self.corpus = corpus
        self.content = normalize(text_or_empty()).alias("content")
        self.digest = digest

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records = stream_df.select(
            self.digest(self.content).alias("digest"), "address", "doc_id"
        )
        first_address = F.min(struct("batch_time", "address"))["address"].alias(
            "first_address"
        )
        timestamped = records.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            first_address, *_duplicate_group_aggs()
        )
        log = records.unionByName(
            state.where(col("group_size") > 1), allowMissingColumns=True
        )
        return log.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        log = self._published("log", _LOG_SCHEMA)
        records = log.where(col("group_size").isNull()).select(
            "digest", "address", "doc_id"
        )
        updates = log.where(col("group_size").isNotNull()).groupBy("digest")
        groups = materialize(
            updates.agg(
                F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
            )
        )
        grouped = join_parent(records, groups, "digest", "left")
        collisions = self._published("collisions", "digest binary")
        if not collisions.isEmpty():
            verified = join_parent(
                grouped, collisions, "digest", "left_anti", keys_of=records
            )
            grouped = verified.unionByName(
                self._regrouped(join_parent(records, collisions, "digest", "left_semi"))
            )
        kept_record = coalesce("keeper", struct("doc_id", "address"))
        return grouped.select(
            "address",
            "doc_id",
            kept_record["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (kept_record["address"] == col("address")).alias("kept"),
            "digest",
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's log and collisions. A retried batch publishes a new version that replaces the old one."""
        with VersionedFolder(self.folder / f"batches/{batch_id}").publish() as folder:
            batch_df.write.parquet((folder / "log").path)
            log = self.spark.read.schema(_LOG_SCHEMA).parquet((folder / "log").path)
            self._collisions(log).write.parquet((folder / "collisions").path)

    def _collisions(self, log: DataFrame) -> DataFrame:
        """Return digests with more than one distinct text across the batch and their first occurrence."""
        groups = materialize(
            log.where(col("group_size").isNotNull()).select("digest", "first_address")
        )
        matches = join_parent(
            log.where(col("group_size").isNull()), groups, "digest", "left_semi"
        ).select("address")
        texts = (
            self.corpus.lookup(matches.union(groups.select("first_address")), "text")
            .select(self.content)
            .distinct()
        )
        text_counts = texts.groupBy(self.digest(col("content")).alias("digest")).count()
        return text_counts.where(col("count") > 1).select("digest")

    def _regrouped(self, records: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the records on their full normalized text."""
        documents = self.corpus.lookup(records, "doc_id", "text")
        texts = materialize(
            documents.select("address", col("doc_id").cast("long"), self.content)
        )
        groups = materialize(texts.groupBy("content").agg(*_duplicate_group_aggs()))
        return (
            join_parent(texts, groups, "content")
            .withColumn("digest", self.digest(col("content")))
            .drop("content")
        )

    def _published(self, table: str, schema: str) -> DataFrame:
        batches = [
            VersionedFolder(self.folder / name)
            for name in self.folder.find("batches/*")
        ]
        paths = [(batch.current() / table).path for batch in batches if batch.exists()]
        return self.spark.read.schema(schema).parquet(*paths)


def _duplicate_group_aggs() -> list[Column]:
    return [
        F.max(struct("doc_id", "address")).alias("keeper"),
        count("*").alias("group_size"),
    ]
