"""Parquet-backed documents with stable row addresses, so operators can select rows without shuffling text.

A ``doc_id`` may be null or duplicated, so it is not a unique key. A row's address (its Parquet file and row
index) is unique and stable across task retries. Operators therefore shuffle only addresses and digests,
then apply their results in one additional scan.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from claimloom.sources.storage import materialize

ADDRESS_TYPE = "struct<file: long, row: long>"

# Copy counts are packed into blocks of adjacent rows. A block takes under 500 bytes, so the broadcast
# stays under 50 MB. Above MAX_BROADCAST_BLOCKS, a shuffle join is used instead.
_BLOCK_BITS = 6
MAX_BROADCAST_BLOCKS = 100_000

# A lookup that needs at most this many files filters on them explicitly, so the other files are pruned.
_MAX_NAMED_FILES = 1_000


@dataclass(frozen=True)
class Corpus:
    """The ``rows`` of the Parquet file or folder at ``path``."""

    rows: DataFrame
    path: str

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Create a corpus, materializing the documents first unless they are already a plain Parquet scan."""
        parquet_df = (
            documents if _get_source_path(documents) else materialize(documents)
        )
        return cls(parquet_df, _get_source_path(parquet_df))

    def scan(self, *columns: Column | str) -> DataFrame:
        """Select each row's ``address`` and the given columns."""
        return self.rows.select(_row_address(self.rows), *columns)

    def stream(self, *columns: Column | str, bytes_per_batch: int) -> DataFrame:
        """Return a streaming version of ``scan`` that also picks up files added to the folder later."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        parent, name = posixpath.split(self.path)
        source = reader.option("maxBytesPerTrigger", bytes_per_batch).option(
            "maxFileAge", "36500d"
        )
        source = source.parquet(f"{parent}/{{{name}}}")
        return source.select(_row_address(source), *columns)

    def lookup(self, addresses: DataFrame, *column_names: str) -> DataFrame:
        """Return the ``address`` and named columns of the rows at the given addresses, once per row."""
        blocks = _group_by_block(addresses.select("address", lit(1).alias("copies")))
        files = [
            row["file"]
            for row in blocks.select("file").distinct().take(_MAX_NAMED_FILES + 1)
        ]
        rows = (
            self.rows.where(_file_hash(self.rows).isin(files))
            if len(files) <= _MAX_NAMED_FILES
            else self.rows
        )
        matched = _attach_copy_counts(rows, blocks, struct(*column_names)).where(
            col("copies").isNotNull()
        )
        return matched.select("address", "document.*")

    def repeat(self, copy_counts: DataFrame) -> DataFrame:
        """Replicate each document according to its (address, copies) row, defaulting to one copy."""
        counted = _attach_copy_counts(
            self.rows,
            _group_by_block(copy_counts.where(col("copies") != 1)),
            struct("*"),
        )
        explode_copies = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
        return counted.select("document", explode_copies).select("document.*")

    def without(self, addresses: DataFrame) -> DataFrame:
        """Return all documents except those at the given addresses."""
        return self.repeat(addresses.select("address", lit(0).alias("copies")))


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in the column with the empty string."""
    return coalesce(column, lit("")).alias(column)


def _get_source_path(rows: DataFrame) -> str | None:
    """Return the source path if ``rows`` is a full, unmodified scan of one unpartitioned Parquet table, else None."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    index = plan.relation().location()
    is_plain_scan = (
        index.getClass().getSimpleName() == "InMemoryFileIndex"
        and index.partitionSchema().isEmpty()
    )
    return (
        index.rootPaths().head().toString()
        if is_plain_scan and index.rootPaths().size() == 1
        else None
    )


def _file_hash(scan: DataFrame) -> Column:
    return xxhash64(scan.metadataColumn("_metadata")["file_path"])


def _row_address(scan: DataFrame) -> Column:
    row_index = scan.metadataColumn("_metadata")["row_index"]
    return struct(_file_hash(scan).alias("file"), row_index.alias("row")).alias(
        "address"
    )


def _block_and_slot() -> dict[str, Column]:
    row_index = col("address.row")
    slot = (row_index % 2**_BLOCK_BITS).cast("byte")
    return {
        "file": col("address.file"),
        "block": shiftright(row_index, _BLOCK_BITS),
        "slot": slot,
    }


def _group_by_block(counts: DataFrame) -> DataFrame:
    by_slot = map_from_entries(collect_set(struct("slot", col("copies").cast("int"))))
    return materialize(
        counts.withColumns(_block_and_slot())
        .groupBy("file", "block")
        .agg(by_slot.alias("by_slot"))
    )


def _attach_copy_counts(
    scan: DataFrame, blocks: DataFrame, document: Column
) -> DataFrame:
    """Return every row as (address, document, copies). Nesting the caller's columns avoids name collisions."""
    rows = scan.select(_row_address(scan), document.alias("document")).withColumns(
        _block_and_slot()
    )
    blocks = broadcast(blocks) if blocks.count() <= MAX_BROADCAST_BLOCKS else blocks
    copy_count = try_element_at("by_slot", "slot").alias("copies")
    return rows.join(blocks, ["file", "block"], "left").select(
        "address", "document", copy_count
    )
