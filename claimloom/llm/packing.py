"""Pack documents into training sequences using best-fit decreasing vector bin packing.

See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011. A chunk of n tokens uses
n of a sequence's tokens, one of its document slots and n * n of its attention budget (the cost of attention
with per-document masking). Chunks are processed from longest to shortest, and each is assigned to the
best-fitting sequence with enough remaining capacity in all three dimensions.

Chunks are hashed evenly into shards of bounded size, regardless of source, length or id. Each shard has the same
length distribution as the corpus and is packed by a single task, using only the chunk lengths.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.tasks import (
    Batches,
    lengths_to_offsets,
    enumerate_runs,
    flatten,
    map_batches,
    ship_library,
    unflatten,
)
from claimloom.llm.tokens import ID_TYPE, Vocabulary
from claimloom.sources.storage import materialize

CHUNKS_PER_SHARD = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. The attention budget defaults to the cost of one full-length document."""

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None

    def __post_init__(self):
        if self.vector.min() < 1:
            raise ValueError("Every capacity must be 1 at least")

    @property
    def vector(self) -> np.ndarray:
        """The limits as an array of (tokens, documents, attention cost)."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.vector[2]))


@dataclass(frozen=True)
class FitStrategy:
    """Heuristic for choosing among the sequences a chunk fits in. Each capacity is normalized to 1, then weighted.

    ``residual_norm`` minimizes the norm of the remaining capacity. ``dot_product`` picks the sequence whose remaining
    capacity is best aligned with the chunk, which balances attention cost but leaves more padding. Unused tokens
    are what wastes training time, so by default the other two dimensions only break near-ties.
    """

    rule: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown rule {self.rule!r}")


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize documents (doc_id, text) into chunks of (doc_id, piece, start, length, ids).

    A document is split only if it is too long for a sequence. Its first chunk holds the remainder and all
    later chunks have the maximum length.

    Null or empty text yields one chunk containing only the end token. Rows with null or duplicate doc_ids are
    kept and chunked independently. Other columns are ignored, and empty input returns no rows.
    """
    max_length = capacity.longest_piece

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in vocabulary.encode(batches):
            token_ids, doc_offsets = flatten(batch["ids"], ID_TYPE)
            extra_chunks, remainder = np.divmod(np.diff(doc_offsets) - 1, max_length)
            doc_index, chunk_index = enumerate_runs(extra_chunks + 1)
            lengths = np.where(chunk_index == 0, remainder[doc_index] + 1, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_index],
                    "length": lengths,
                    "ids": unflatten(token_ids, chunk_offsets),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    strategy: FitStrategy = FitStrategy(),
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Offsets are contiguous from 0. Duplicate rows are packed independently, and ties go to the first sequence.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Both are null for rows
    whose length is null, below 1 or too long for any sequence. Empty input returns no rows.
    """
    row_id = monotonically_increasing_id().alias("row")
    record = struct("*").alias("whole")
    with_row_ids = chunks.drop("sequence_id", "offset").select(row_id, "length", record)
    # Materialize to keep the row ids stable and avoid tokenizing twice.
    df = materialize(with_row_ids)
    length = col("length")
    is_valid = coalesce(length.between(1, capacity.longest_piece), lit(False))
    is_partial = is_valid & (length < capacity.tokens)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        assignments, offsets = pack_best_fit(
            shard["length"].to_numpy(), capacity, strategy
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": shard["row"].take(assignments),
                "offset": offsets,
            }
        )

    ship_library(chunks.sparkSession)
    partial_df = df.where(is_partial)
    shard_id = pmod(
        xxhash64("row"), lit(max(1, math.ceil(partial_df.count() / pieces_per_shard)))
    )
    shards = partial_df.select("row", "length", shard_id.alias("shard"))
    # Repartition explicitly to prevent AQE coalescing: packing costs far more per byte than AQE assumes.
    shards = shards.repartition(
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
    )
    placements = shards.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )

    standalone_cols = {
        "sequence_id": when(is_valid, col("row")),
        "offset": when(is_valid, lit(0).cast("long")),
    }
    packed = partial_df.join(placements, "row").unionByName(
        df.where(~is_partial).withColumns(standalone_cols)
    )
    return packed.select("whole.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row of (sequence_id, doc_ids, lengths, ids) per sequence. ``lengths`` defines the attention mask."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = {
        "doc_ids": col("parts.doc_id"),
        "lengths": col("parts.length"),
        "ids": token_ids,
    }
    return sequences.withColumns(columns).drop("parts")


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, strategy: FitStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order. For each, return the index of its sequence's first chunk and its token offset."""
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1
    )
    scale = np.array(strategy.weights) / capacity.vector.astype(float) ** 2
    remaining = np.empty((3, len(lengths)))
    first_chunk = np.empty(len(lengths), np.int64)
    num_sequences = 0
    assignments = np.empty_like(first_chunk)
    offsets = np.empty_like(first_chunk)
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        candidates = candidates[
            (remaining[1, candidates] >= demand[1])
            & (remaining[2, candidates] >= demand[2])
        ]
        if not len(candidates):
            best = num_sequences
            num_sequences = num_sequences + 1
            remaining[:, best], first_chunk[best] = capacity.vector, i
        elif strategy.rule == "residual_norm":
            best = candidates[
                np.argmin(
                    scale @ (remaining.take(candidates, axis=1) - demand[:, None]) ** 2
                )
            ]
        else:
            best = candidates[
                np.argmax((scale * demand) @ remaining.take(candidates, axis=1))
            ]
        assignments[i], offsets[i] = (
            first_chunk[best],
            capacity.tokens - remaining[0, best],
        )
        remaining[:, best] -= demand
    return assignments, offsets
