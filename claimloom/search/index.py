"""Inverted index of passages and their term frequencies, stored as Parquet tables."""

import hashlib
import posixpath
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lower,
    size,
)

from claimloom.functions.literals import sql_list
from claimloom.functions.text import extract_words
from claimloom.operators.skew import join_parent, repartition_for_size
from claimloom.schemas import POLICY_DOCS
from claimloom.search.passages import split_passages
from claimloom.session import run_concurrently
from claimloom.sources.storage import Folder, VersionedFolder, materialize
from claimloom.sources.tables import PlanTables

PASSAGE_KEY = ["doc_id", "chunk_id"]

# Maximum number of search terms to inline in an IN filter. Longer lists use a semi join.
MAX_INLINE_TERMS = 1_000

# Estimated word length including the trailing space, used to size a shuffle before tokenization.
_CHARACTERS_PER_WORD = 6

_TABLE_SCHEMAS = {
    "passages": "doc_id long, chunk_id int, category string, title string, text string",
    "term_frequencies": "term string, doc_id long, chunk_id int, category string, chunk_length long, tf long",
    "document_frequencies": "term string, total_tf long, df long, doc_count long",
    "lengths": "doc_id long, chunk_id int, chunk_length long",
}


@dataclass(frozen=True)
class SearchIndex:
    """The four tables that make up a search index.

    ``tf`` is a term's frequency in a passage and ``chunk_length`` is the passage's token count. ``df`` and
    ``doc_count`` are the numbers of passages and documents containing a term. Passage length and category
    are denormalized into the term frequencies so that ranking avoids a join between the two large tables.

    If ``is_counted`` is false, the frequencies are a lazy query plan over the passages. ``models`` is the
    folder for models trained on this snapshot of a stored index.
    """

    passages: DataFrame
    term_frequencies: DataFrame
    document_frequencies: DataFrame
    lengths: DataFrame
    is_counted: bool = True
    models: Folder | None = None

    @classmethod
    def of(cls, documents: DataFrame) -> "SearchIndex":
        """Build a temporary index for this run. Term frequencies are computed lazily, as searches need them."""
        passages = materialize(_split_documents(documents).repartition(*PASSAGE_KEY))
        lengths = passages.select(
            *PASSAGE_KEY, size(_passage_words()).cast("long").alias("chunk_length")
        )
        counts = count_terms(passages)
        return cls(
            passages,
            counts,
            compute_term_statistics(counts),
            lengths.where("chunk_length > 0"),
            is_counted=False,
        )

    def with_counts_stored(self) -> "SearchIndex":
        """Return the index with its term frequencies materialized, for searches that read them repeatedly."""
        if self.is_counted:
            return self
        counts = materialize(self.term_frequencies)
        return replace(
            self,
            term_frequencies=counts,
            document_frequencies=compute_term_statistics(counts),
            is_counted=True,
        )

    def narrowed_to(self, terms: DataFrame) -> "SearchIndex":
        """Return the index with its frequency tables filtered to the ``term`` values in ``terms``.

        A short list is pushed down as a scan filter, which skips most Parquet pages of a stored index. In a
        temporary index, other terms are filtered out before they are counted or written.
        """
        terms = terms.select("term").distinct()
        term_list = [term for (term,) in terms.take(MAX_INLINE_TERMS + 1)]

        def filter_terms(counts: DataFrame) -> DataFrame:
            if len(term_list) > MAX_INLINE_TERMS:
                return join_parent(counts, terms, "term", "left_semi")
            return counts.where(
                f"term IN {sql_list(term_list)}" if term_list else "false"
            )

        filtered_tables = {
            name: filter_terms(getattr(self, name))
            for name in ("term_frequencies", "document_frequencies")
        }
        return replace(self, **filtered_tables, models=None).with_counts_stored()

    def entries(self) -> DataFrame:
        """Return one row per passage and term, with the statistics used for ranking."""
        entries = join_parent(
            self.term_frequencies,
            self.document_frequencies.select("term", "df"),
            "term",
        )
        return entries.select("term", *PASSAGE_KEY, "tf", "df", "chunk_length")


class IndexStore:
    """An index stored in ``<root>/index``, with one segment per batch of added documents.

    Each document belongs to one segment, so statistics are additive across segments and the cost of an append
    depends only on the new documents. A segment becomes visible once it is fully written. Each file is sorted
    by term to enable data skipping, while even the most frequent term stays distributed across all files.
    """

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.versions = VersionedFolder(root / "index")

    def replace(self, documents: DataFrame) -> SearchIndex:
        """Overwrite the stored index with one built from ``documents`` (doc_id, category, text)."""
        return self._replace_passages(_split_documents(documents))

    def create_if_absent(self) -> None:
        """Create an empty index if none exists."""
        if not self.versions.exists():
            with self.versions.publish() as folder:
                folder.create()

    def has(self, segment: str) -> bool:
        """Return whether the named segment has been added since the index was last replaced or compacted."""
        return VersionedFolder(self.versions.current() / segment).exists()

    def add(self, documents: DataFrame, segment: str) -> None:
        """Append new documents as the named segment. This is a no-op if the segment already exists."""
        if not self.has(segment):
            self._write_part(
                _split_documents(documents),
                VersionedFolder(self.versions.current() / segment),
            )

    def compact(self) -> SearchIndex:
        """Rewrite the index as a single segment to keep reads fast after many appends."""
        return self._replace_passages(self.read().passages)

    def read(self) -> SearchIndex:
        """Read the current version of the index."""
        folder = self.versions.current()
        segment_paths = [
            f"{folder.path}/{posixpath.dirname(marker)}"
            for marker in folder.find(f"*/*/{VersionedFolder.MARKER}")
        ]
        tables = {
            name: self._read_table(name, *segment_paths) for name in _TABLE_SCHEMAS
        }
        if len(segment_paths) > 1:
            counts = tables["document_frequencies"]
            sums = (F.sum(column).alias(column) for column in counts.columns[1:])
            tables["document_frequencies"] = counts.groupBy("term").agg(*sums)
        snapshot_hash = hashlib.sha256(
            " ".join(map(posixpath.basename, segment_paths)).encode()
        ).hexdigest()[:16]
        return SearchIndex(**tables, models=folder / f"models/{snapshot_hash}")

    def _replace_passages(self, passages: DataFrame) -> SearchIndex:
        with self.versions.publish() as folder:
            self._write_part(passages, VersionedFolder(folder / "initial"))
        return self.read()

    def _write_part(self, passages: DataFrame, versions: VersionedFolder) -> None:
        with versions.publish() as folder:

            def write_table(name: str, df: DataFrame) -> DataFrame:
                output_df = (
                    df.sortWithinPartitions("term") if "term" in df.columns else df
                )
                output_df.write.parquet(f"{folder.path}/{name}")
                return self._read_table(name, folder.path)

            counts = write_table(
                "term_frequencies", count_terms(write_table("passages", passages))
            )
            repartitioned = repartition_for_size(
                counts, counts.count(), "term", "doc_id"
            )
            summaries = {
                "document_frequencies": compute_term_statistics(repartitioned),
                "lengths": compute_passage_lengths(counts),
            }
            run_concurrently(
                self.spark, lambda summary: write_table(*summary), summaries.items()
            )

    def _read_table(self, name: str, *segment_paths: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            *(f"{path}/{name}" for path in segment_paths)
        )


def open_index(
    spark: SparkSession, tables: PlanTables, index_path: str | None = None
) -> SearchIndex:
    """The index that is ``stored`` in a folder, or else a new one of the plan's policy documents."""
    return (
        IndexStore(Folder(spark, index_path)).read()
        if index_path
        else SearchIndex.of(tables.policy_docs)
    )


def repartition_by_word_count(df: DataFrame, text: Column, *keys: str) -> DataFrame:
    """Repartition a materialized DataFrame into enough partitions to explode ``text`` into one row per word."""
    character_count = df.agg(F.sum(length(text))).first()[0] or 0
    return repartition_for_size(df, character_count / _CHARACTERS_PER_WORD, *keys)


def count_terms(passages: DataFrame) -> DataFrame:
    """Compute term frequencies over each passage's title and text.

    Repartitioning by passage first avoids skew from very long documents, and lets the far more numerous
    tokens be aggregated without another shuffle.
    """
    return (
        repartition_by_word_count(passages, _concat_title_and_text(), *PASSAGE_KEY)
        .select(*PASSAGE_KEY, "category", _passage_words().alias("words"))
        .withColumn("chunk_length", size("words").cast("long"))
        .withColumn("word", explode("words"))
        .groupBy(lower("word").alias("term"), *PASSAGE_KEY, "category", "chunk_length")
        .agg(count("*").alias("tf"))
    )


def compute_term_statistics(term_frequencies: DataFrame) -> DataFrame:
    """Compute each term's total frequency, passage count and document count."""
    return term_frequencies.groupBy("term").agg(
        F.sum("tf").alias("total_tf"),
        count("*").alias("df"),
        count_distinct("doc_id").alias("doc_count"),
    )


def compute_passage_lengths(term_frequencies: DataFrame) -> DataFrame:
    """Return the token count of each passage with at least one token."""
    return term_frequencies.select(*PASSAGE_KEY, "chunk_length").distinct()


def _concat_title_and_text() -> Column:
    return concat_ws("\n", "title", "text")


def _passage_words() -> Column:
    return extract_words(_concat_title_and_text())


def _split_documents(documents: DataFrame) -> DataFrame:
    return split_passages(documents.select(*POLICY_DOCS.columns))
