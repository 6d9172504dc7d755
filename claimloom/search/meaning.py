"""Semantic search using latent semantic analysis (LSA; Deerwester et al., 1990).

Passages are represented as TF-IDF vectors and projected onto the corpus's top singular vectors. Terms that occur
in similar contexts get similar embeddings, so a question can match a passage without sharing any of its words.

The singular vectors are computed by subspace iteration (Halko, Martinsson and Tropp, 2011) with fixed-width
feature hashing (Weinberger et al., 2009), so the broadcast size is independent of the vocabulary size. Every term,
however rare, then gets its own embedding from the passages that contain it. Term and passage embeddings are
both stored as tables.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    expr,
    lit,
    log,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.search.index import PASSAGE_KEY, SearchIndex
from claimloom.search.keyword import get_top_passages, extract_question_terms
from claimloom.sources.storage import (
    Folder,
    VersionedFolder,
    materialize,
    resolve_output_folder,
)

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These cap the two broadcast matrices at 17 MB and 26 MB, respectively, for 64 concepts.
HASH_WIDTH = 2**15
QUESTIONS_PER_SCAN = 50_000

# Passages below this cosine similarity are considered irrelevant to the question.
MIN_SIMILARITY = 0.05

POWER_ITERATIONS = 3

_QUESTION_BATCH_SIZE = 256


def semantic_search(
    index: SearchIndex, questions: DataFrame, k: int = 5, concepts: int = 64
) -> DataFrame:
    """Return the ``k`` most similar passages for each (question_id, text, category) row in ``questions``.

    ``score`` is the cosine similarity in a latent space of ``concepts`` dimensions; fewer dimensions generalize
    more. A question with only out-of-vocabulary terms returns no results.
    """
    space = ConceptSpace.of(index, concepts)
    return get_top_passages(index, space.nearest(space.place(questions), k), k)


@dataclass(frozen=True)
class ConceptSpace:
    """Term embeddings (term, vector) and L2-normalized passage embeddings (doc_id, chunk_id, category, vector)."""

    terms: DataFrame
    passages: DataFrame
    concepts: int

    @classmethod
    def of(cls, index: SearchIndex, concepts: int) -> "ConceptSpace":
        """Load or fit an index's LSA model. A persisted index caches its model until the index changes."""
        spark = index.passages.sparkSession
        model_dir = VersionedFolder(
            (index.models or resolve_output_folder(spark, None, "models"))
            / f"concepts-{concepts}"
        )
        if not model_dir.exists():
            with model_dir.publish() as folder:
                _fit_lsa(index.with_counts_stored(), concepts, folder)
        return cls(
            *(
                spark.read.parquet((model_dir.current() / name).path)
                for name in ("terms", "passages")
            ),
            concepts,
        )

    def place(self, questions: DataFrame) -> DataFrame:
        """Embed questions as (question_id, scope, vector), dropping those with no in-vocabulary terms."""
        known_terms = join_parent(extract_question_terms(questions), self.terms, "term")
        summed = known_terms.groupBy("question_id", "scope").agg(
            _vector_sum(self.concepts)
        )
        norm = sqrt(aggregate("vector", lit(1e-300), lambda acc, x: acc + x * x))
        normalized = transform("vector", lambda x: x / F.col("length")).alias("vector")
        return (
            materialize(summed)
            .withColumn("length", norm)
            .select("question_id", "scope", normalized)
        )

    def similarity(self, left_col: str, right_col: str) -> Column:
        """Return the cosine similarity of two vector columns as in ``nearest``, or 0 if below ``MIN_SIMILARITY``."""
        cosine = F.round(
            expr(
                " + ".join(
                    f"{left_col}[{i}] * {right_col}[{i}]" for i in range(self.concepts)
                )
            ),
            6,
        )
        return when(cosine >= MIN_SIMILARITY, cosine).otherwise(0.0)

    def nearest(self, embedded_questions: DataFrame, k: int) -> DataFrame:
        """Return scores for a superset of each question's top ``k``: the brute-force top ``k`` per passage batch."""
        num_scans = max(1, -(-embedded_questions.count() // QUESTIONS_PER_SCAN))
        buckets = (
            embedded_questions.where(pmod(xxhash64("question_id"), lit(num_scans)) == i)
            for i in range(num_scans)
        )
        return union_all(self._scan(bucket.toArrow(), k) for bucket in buckets)

    def _scan(self, bucket: pa.Table, k: int) -> DataFrame:
        concepts = self.concepts
        scopes = np.array(bucket["scope"].to_pylist(), object)
        questions_bc = self.passages.sparkSession.sparkContext.broadcast(
            (
                bucket["question_id"].to_numpy(),
                scopes,
                _to_numpy_matrix(bucket["vector"].combine_chunks(), concepts),
            )
        )

        def get_batch_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for unsorted_batch in batches:
                batch = unsorted_batch.sort_by(
                    [("doc_id", "ascending"), ("chunk_id", "ascending")]
                )
                passage_vectors = _to_numpy_matrix(batch["vector"], concepts)
                categories = np.asarray(batch["category"])
                for offset in range(
                    0, len(questions_bc.value[0]), _QUESTION_BATCH_SIZE
                ):
                    ids, scopes, question_vectors = (
                        arr[offset : offset + _QUESTION_BATCH_SIZE]
                        for arr in questions_bc.value
                    )
                    similarities = np.round(question_vectors @ passage_vectors.T, 6)
                    for scope in set(scopes) - {None}:
                        similarities[np.ix_(scopes == scope, categories != scope)] = 0
                    # Break ties in favor of earlier passages with a penalty smaller than the rounding precision.
                    sort_keys = (
                        np.linspace(0, 1e-7, len(passage_vectors)) - similarities
                    )
                    top_indices = np.argpartition(
                        sort_keys, min(k, len(passage_vectors)) - 1, axis=1
                    )[:, :k]
                    scores = np.take_along_axis(
                        similarities, top_indices, axis=1
                    ).ravel()
                    keys = (
                        batch.select(["doc_id", "chunk_id"])
                        .take(top_indices.ravel())
                        .columns
                    )
                    columns = [ids.repeat(top_indices.shape[1]), *keys, scores]
                    yield pa.record_batch(
                        columns, ["question_id", *PASSAGE_KEY, "score"]
                    )

        scores = self.passages.mapInArrow(
            get_batch_top_k, "question_id long, doc_id long, chunk_id int, score double"
        )
        candidates = materialize(scores.where(F.col("score") >= MIN_SIMILARITY))
        questions_bc.destroy()
        return candidates


def _fit_lsa(index: SearchIndex, concepts: int, folder: Folder) -> None:
    """Fit the LSA model and write the ``terms`` and ``passages`` embedding tables to ``folder``."""
    idf = log((index.lengths.count() + 1) / F.col("df")).alias("idf")
    term_stats = join_parent(
        index.term_frequencies,
        materialize(index.document_frequencies.select("term", idf)),
        "term",
    )
    entry = struct(
        "term",
        xxhash64("term").alias("hash"),
        "idf",
        ((1 + log("tf")) * F.col("idf")).alias("weight"),
    )
    rows = term_stats.groupBy(*PASSAGE_KEY, "category").agg(
        sort_array(collect_list(entry)).alias("cells")
    )
    rows = materialize(
        rows.select(
            *PASSAGE_KEY,
            "category",
            "cells.term",
            "cells.hash",
            "cells.idf",
            "cells.weight",
        )
    )

    basis = np.random.default_rng(0).standard_normal((HASH_WIDTH, concepts))
    for _ in range(POWER_ITERATIONS):
        basis, eigenvalues = _run_power_iteration(rows, basis)
    basis_bc = folder.spark.sparkContext.broadcast(basis)

    def embed_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = _SparseMatrix.hashed(batch).times(basis_bc.value)
            normalized = projected / np.maximum(
                np.linalg.norm(projected, axis=1, keepdims=True), 1e-300
            )
            yield batch.select([*PASSAGE_KEY, "category"]).append_column(
                "vector", _to_arrow_lists(normalized)
            )

    def embed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _SparseMatrix.hashed(batch)
            terms = batch["term"].flatten().dictionary_encode()
            values = np.abs(matrix.values) * batch["idf"].flatten().to_numpy()
            term_matrix = _SparseMatrix(matrix.rows, terms.indices.to_numpy(), values)
            sums = term_matrix.transposed_times(
                matrix.times(basis_bc.value), len(terms.dictionary)
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "vector": _to_arrow_lists(sums / eigenvalues),
                }
            )

    passages = rows.drop("term", "idf").mapInArrow(
        embed_passages,
        "doc_id long, chunk_id int, category string, vector array<double>",
    )
    passages.write.parquet((folder / "passages").path)
    partial_sums = rows.mapInArrow(embed_terms, "term string, vector array<double>")
    partial_sums.groupBy("term").agg(_vector_sum(concepts)).write.parquet(
        (folder / "terms").path
    )
    basis_bc.destroy()


def _run_power_iteration(
    rows: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the basis by the co-occurrence matrix in one pass over the corpus, then orthonormalize it.

    Returns the new basis and each component's estimated eigenvalue. Components beyond the rank of the corpus
    matrix are set to zero.
    """
    basis_bc = rows.sparkSession.sparkContext.broadcast(basis)
    concepts = basis.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis_bc.value)
        for matrix in map(_SparseMatrix.hashed, batches):
            product += matrix.transposed_times(
                matrix.times(basis_bc.value), len(product)
            )
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"slot": nonzero_rows, "vector": _to_arrow_lists(product[nonzero_rows])}
        )

    partial_sums = rows.select("hash", "weight").mapInArrow(
        multiply_partition, "slot long, vector array<double>"
    )
    sums = partial_sums.groupBy("slot").agg(_vector_sum(concepts)).toArrow()
    basis_bc.destroy()
    product = np.zeros_like(basis)
    product[sums["slot"].to_numpy()] = _to_numpy_matrix(
        sums["vector"].combine_chunks(), concepts
    )
    squared_norms, rotation = np.linalg.eigh(product.T @ product)
    eigenvalues = np.sqrt(
        np.where(squared_norms > squared_norms.max() * 1e-12, squared_norms, np.inf)
    )
    return product @ (rotation / eigenvalues), eigenvalues


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def hashed(cls, batch: pa.RecordBatch) -> "_SparseMatrix":
        """Build one L2-normalized row per passage, using signed feature hashing so that collisions tend to cancel."""
        rows = np.repeat(
            np.arange(batch.num_rows), batch["weight"].value_lengths().to_numpy()
        )
        hashes = batch["hash"].flatten().to_numpy()
        values = batch["weight"].flatten().to_numpy()
        norms = np.sqrt(np.bincount(rows, values**2))
        return cls(rows, hashes % HASH_WIDTH, np.copysign(values / norms[rows], hashes))

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.rows, self.values * col[self.columns])
                for col in dense.T.copy()
            ]
        )

    def transposed_times(self, dense: np.ndarray, size: int) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.columns, self.values * col[self.rows], size)
                for col in dense.T.copy()
            ]
        ).T


def _vector_sum(concepts: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(vector[{i}])' for i in range(concepts))})"
    ).alias("vector")


def _to_numpy_matrix(vectors: pa.Array, concepts: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, concepts)


def _to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
