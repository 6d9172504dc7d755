"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, "LAESA", 1994).

The index stores each vector's distances to the pivots. By the triangle inequality, the largest difference between
a query's and a vector's pivot distances is a lower bound d on their own distance, and so (|q|² + |x|² - d²) / 2
is an upper bound on their inner product. Candidates are scored in descending order of bound until all remaining
bounds are below the k-th score. Vectors are integers, so scores and ties are exact. Pairs with a vector too large
for 64-bit arithmetic skip pruning and are scored by brute force with Python integers.

Queries and indexed rows are hashed by row id, not by value, into blocks of bounded size. Pruning depends on the
data's intrinsic dimension: it removes nearly all candidates when that is low, and none for uniform noise.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.tasks import Batches, enumerate_runs, map_batches, ship_library
from claimloom.operators.ranking import top_k_per_group
from claimloom.sources.storage import materialize

# Below this squared norm, every inner product and squared distance fits in 64 bits.
MAX_SQUARED_NORM = 2.0**60

_INITIAL_CANDIDATES = 32
_MATCH_COLUMNS = ["query_row", "query_id", "vec_id", "score"]


@dataclass(frozen=True)
class BlockSizes:
    """Number of indexed rows and queries that a task holds in memory at a time."""

    rows: int = 8192
    queries: int = 4096


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) as a double, or null if the product is null or not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled).cast("double")).when(
            F.abs(scaled) < math.inf, scaled
        )

    return transform(embedding, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and a materialized ``table`` of (row, vec_id, vector, excess, distances) for all valid vectors."""

    pivots: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, num_pivots: int = 32, sample_rows: int = 4096
    ) -> "PivotIndex":
        """Index all (vec_id, vector) rows, selecting pivots farthest-first from a sample of about ``sample_rows``.

        A row is skipped if its id, its vector or any component is null, or if any component is not finite.
        Short or empty vectors are treated as zero-padded. Other columns are ignored.
        """
        valid_df = _prepare_vectors(vectors, "vec_id")
        fraction = min(1.0, sample_rows / max(vectors.count(), 1))
        sample = (
            _prepare_vectors(vectors.sample(fraction, seed=0), "vec_id")
            .select("vector")
            .toArrow()
        )
        pivots = select_farthest_first(
            _zero_large_vectors(_to_matrix(sample["vector"])), num_pivots
        )
        return cls(
            pivots,
            _with_pivot_distances(
                valid_df.withColumn("row", monotonically_increasing_id()), pivots
            ),
        )

    def search(
        self, queries: DataFrame, k: int, block_sizes: BlockSizes = BlockSizes()
    ) -> DataFrame:
        """Return the top ``k`` matches for each (query_id, vector) as (query_id, rank, vec_id, score).

        Ties go to the smaller vec_id. Duplicate rows count as separate candidates or queries. If there are fewer
        than ``k`` candidates, all are returned; an empty index or an invalid query returns no rows. Pairs whose
        score overflows a long are dropped.
        """
        query_df = _prepare_vectors(queries, "query_id").withColumn(
            "row", -1 - monotonically_increasing_id()
        )
        return self._search(
            _with_pivot_distances(query_df, self.pivots), k, block_sizes
        )

    def neighbours(
        self, condition: Column, k: int, block_sizes: BlockSizes = BlockSizes()
    ) -> DataFrame:
        """Run ``search`` with the indexed rows matching ``condition`` as queries, excluding self-matches."""
        return self._search(self.table.where(condition), k, block_sizes)

    def _search(self, queries: DataFrame, k: int, block_sizes: BlockSizes) -> DataFrame:
        if k < 1:
            raise ValueError("k must be 1 at least")
        spark = queries.sparkSession
        num_row_blocks = max(1, math.ceil(self.table.count() / block_sizes.rows))
        num_query_blocks = max(1, math.ceil(queries.count() / block_sizes.queries))

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_col: str,
            num_other: int,
        ) -> DataFrame:
            other_block_ids = explode(sequence(lit(0), lit(num_other - 1))).alias(
                other_col
            )
            block_id = (
                pmod(xxhash64("row"), lit(num_blocks)).cast("int").alias(block_col)
            )
            return df.select(
                "*",
                block_id,
                other_block_ids,
                lit(block_col == "query_block").alias("is_query"),
            )

        tiles = assign_tiles(
            self.table, "row_block", num_row_blocks, "query_block", num_query_blocks
        ).unionByName(
            assign_tiles(
                queries, "query_block", num_query_blocks, "row_block", num_row_blocks
            )
        )
        # Repartition explicitly to prevent AQE coalescing: a tile costs far more per byte than AQE assumes.
        tiles = tiles.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            "row_block",
            "query_block",
        )
        ship_library(spark)
        matches = tiles.groupBy("row_block", "query_block").applyInArrow(
            lambda tile: _search_tile(tile, k),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        top_matches = top_k_per_group(
            matches, ["query_row"], [desc("score"), "vec_id"], k
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")


def select_farthest_first(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < num_pivots:
        min_distances = np.minimum(
            min_distances, distances(sample, pivots[-1][None])[:, 0]
        )
        if not min_distances.any():
            break
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances from their exact squares, rounded to float32."""
    dims = min(vectors.shape[1], pivots.shape[1])
    squared = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * vectors[:, :dims] @ pivots[:, :dims].T
    )
    return np.sqrt(squared).astype(np.float32)


class PivotTable:
    """One block of the index, held in memory by a task."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivot_distances: np.ndarray
    ):
        self.ids, self.vectors = ids, vectors
        self.by_pivot = np.ascontiguousarray(pivot_distances.T)
        self.squared_norms = _squared_norms(vectors).astype(float)
        self.farthest = pivot_distances.max(initial=0)
        self.evaluations = 0

    def best(
        self, query: np.ndarray, pivot_distances: np.ndarray, k: int, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows among those where ``mask`` is true."""
        bounds = self._score_bounds(query, pivot_distances)
        candidates = np.argsort(-bounds)
        candidates = candidates[mask[candidates]]
        batch_size = max(k, _INITIAL_CANDIDATES)
        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        cutoff = np.iinfo(np.int64).min
        while len(candidates):
            batch_scores = (
                self.vectors.take(candidates[:batch_size], axis=0) @ query
            ).astype(np.int64)
            self.evaluations += len(batch_scores)
            ids = np.concatenate(
                [ids, self.ids[candidates[:batch_size][batch_scores >= cutoff]]]
            )
            scores = np.concatenate([scores, batch_scores[batch_scores >= cutoff]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores, cutoff = ids[top_k], scores[top_k], scores[top_k[-1]]
            # Keep candidates whose bound equals the k-th score, since they can still win the tie-break.
            candidates = candidates[batch_size:][
                bounds[candidates[batch_size:]] >= cutoff
            ]
            batch_size = batch_size * 3
        return ids, scores

    def _score_bounds(
        self, query: np.ndarray, pivot_distances: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds. Both margins exceed the accumulated rounding error, so no true match is pruned."""
        diffs = self.by_pivot - pivot_distances[:, None]
        margin = float(max(self.farthest, pivot_distances.max())) * 2.0**-21
        min_distances = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0).astype(float) - margin, 0
        )
        return (
            (float(query @ query) + self.squared_norms) * (1 + 2.0**-46)
            - min_distances**2
        ) / 2


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return valid rows as (vec_id, vector, excess). ``excess`` holds components beyond 64 bits, or null if none."""
    df = df.select(col(id_column).cast("long").alias("vec_id"), "vector")
    is_long_array = df.dtypes[1][1] == "array<bigint>"

    def fits_long(x: Column) -> Column:
        return lit(is_long_array) | (F.abs(x.cast("double")) < 2.0**63)

    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform(
        "vector", lambda x: when(fits_long(x), x.cast("long")).otherwise(0)
    )
    excess = transform(
        "vector", lambda x: when(fits_long(x), 0.0).otherwise(x.cast("double"))
    )
    df = df.where(col("vec_id").isNotNull() & is_finite)
    return df.select(
        "vec_id",
        vector.alias("vector"),
        when(~forall("vector", fits_long), excess).alias("excess"),
    )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches: Batches) -> Batches:
        for batch in batches:
            values = distances(
                _zero_large_vectors(_to_matrix(batch["vector"])), pivots
            ).ravel()
            offsets = np.arange(0, len(values) + 1, len(pivots), dtype=np.int32)
            yield batch.append_column(
                "distances", pa.ListArray.from_arrays(offsets, values)
            )

    schema = "vec_id long, vector array<long>, excess array<double>, row long, distances array<float>"
    return materialize(map_batches(df, add_distances, schema))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_large = _is_large(_to_matrix(tile["vector"])) | np.asarray(
        tile["excess"].is_valid()
    )
    matches = (
        _find_bounded_matches(tile.filter(~is_large), k) if not is_large.all() else []
    )
    if is_large.any():
        matches += _find_large_vector_matches(tile, is_large, k)
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T),
        _MATCH_COLUMNS,
    )


def _find_bounded_matches(tile: pa.Table, k: int) -> list[tuple]:
    is_query, row_ids, ids = (
        np.asarray(tile[name]) for name in ("is_query", "row", "vec_id")
    )
    vectors, pivot_distances = _to_matrix(tile["vector"]), _to_matrix(tile["distances"])
    # Single precision is faster, and exact for integers up to 2^24.
    if _squared_norms(vectors).max() < 2**24:
        vectors = vectors.astype(np.float32)
    table = PivotTable(ids[~is_query], vectors[~is_query], pivot_distances[~is_query])
    indexed_rows = row_ids[~is_query]
    return [
        (row_ids[query], ids[query], *match)
        for query in np.flatnonzero(is_query)
        for match in zip(
            *table.best(
                vectors[query],
                pivot_distances[query],
                k,
                indexed_rows != row_ids[query],
            )
        )
    ]


def _find_large_vector_matches(
    tile: pa.Table, is_large: np.ndarray, k: int
) -> list[tuple]:
    """Return each query's top ``k`` matches among pairs where either vector is large and the score fits in a long."""
    is_query, row_ids, ids = (
        np.asarray(tile[name]) for name in ("is_query", "row", "vec_id")
    )
    vectors = _to_matrix(tile["vector"]).astype(object)
    matches = []
    for vector, excess in zip(vectors, tile["excess"].to_pylist()):
        for dim, value in enumerate(excess or ()):
            vector[dim] += int(value)
    for query in np.flatnonzero(is_query):
        is_candidate = (
            ~is_query & (row_ids != row_ids[query]) & (is_large | is_large[query])
        )
        scored = zip(vectors[is_candidate] @ vectors[query], ids[is_candidate])
        top_k = heapq.nsmallest(
            k,
            ((-score, vec_id) for score, vec_id in scored if -(2**63) <= score < 2**63),
        )
        matches += [
            (row_ids[query], ids[query], vec_id, -neg_score)
            for neg_score, vec_id in top_k
        ]
    return matches


def _is_large(vectors: np.ndarray) -> np.ndarray:
    return _squared_norms(vectors.astype(float)) >= MAX_SQUARED_NORM


def _zero_large_vectors(vectors: np.ndarray) -> np.ndarray:
    """Replace large vectors with zeros, since their distances would overflow and are never used."""
    return np.where(_is_large(vectors)[:, None], 0, vectors)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(lists))
    values = np.asarray(pc.list_flatten(lists))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[enumerate_runs(lengths)] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
