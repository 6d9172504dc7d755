"""Test that the pivot table prunes candidates without dropping any true top-k result."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimloom.llm import jobs
from claimloom.llm.definitions import NEAREST_VECTORS_SQL
from claimloom.llm.pivot_search import (
    BlockSizes,
    PivotIndex,
    PivotTable,
    distances,
    select_farthest_first,
    quantize,
)
from tests.llm.support import (
    assert_matches_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query: list[int], candidates: list[tuple], k: int) -> list[tuple]:
    """Return the brute-force top k candidates by dot product as (rank, vec_id, score) rows."""
    ranked = sorted(
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    )
    return [
        (rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
    ]


def test_job_matches_reference_sql(spark):
    assert_matches_reference_sql(
        jobs.nearest_vectors(spark, sample_folder("sf0.01")),
        "embeddings",
        NEAREST_VECTORS_SQL,
    )


@pytest.mark.parametrize("scale", [1, 10**5])
def test_search_on_clustered_data_is_exact_with_few_evaluations(scale):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-200, 200, (40, 16))[rng.integers(0, 40, 4000)]
        + rng.integers(-1, 2, (4000, 16))
    ) * scale
    pivot_distances = distances(vectors, select_farthest_first(vectors, 32))
    index = PivotTable(np.arange(4000), vectors, pivot_distances)
    candidates = list(enumerate(vectors.tolist()))
    for query_id in range(20):
        ids, scores = index.best(
            vectors[query_id], pivot_distances[query_id], 5, np.ones(4000, bool)
        )
        assert list(zip(range(1, 6), ids, scores)) == reference_top_k(
            vectors[query_id].tolist(), candidates, 5
        )
    assert index.evaluations < 20 * 4000 / 5


def test_handles_ties_and_duplicate_rows_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (i % 250, [1, 1, 0] if i % 3 == 0 else rng.integers(-2, 3, 3).tolist())
        for i in range(300)
    ]
    index = PivotIndex.build(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA)), sample_rows=50
    )
    expected = [
        (vec_id, *match)
        for i, (vec_id, vector) in enumerate(rows)
        if vec_id % 10 == 0
        for match in reference_top_k(vector, rows[:i] + rows[i + 1 :], 40)
    ]
    assert_rows(
        index.neighbours(col("vec_id") % 10 == 0, 40, BlockSizes(rows=90, queries=8)),
        expected,
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [0.0] * 5000),
        (5, [1e9]),
        (6, [3e38]),
    ]
    invalid_rows = [
        (None, [1.0]),
        *((9, vector) for vector in (None, [None], [math.nan], [-math.inf])),
    ]
    embeddings = table(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    index = PivotIndex.build(
        embeddings.withColumn("vector", quantize("embedding", 256))
    )
    queries = table(
        spark, [(1, [2, 3]), (8, None)], "query_id long, vector array<long>"
    )
    expected = [
        (1, 1, 5, 512 * 10**9),
        (1, 2, 2, 512),
        (1, 3, 1, 253),
        (1, 4, 3, 0),
        (1, 5, 4, 0),
    ]
    assert_rows(index.search(queries, 9), expected)


@pytest.mark.parametrize(
    ("kind", "largest"), [("long", 2**63 - 1), ("double", 2**63), ("double", 2**130)]
)
def test_drops_only_pairs_whose_score_overflows_long(spark, kind, largest):
    vectors = [
        [1],
        [0, 3],
        [-1, 2],
        [],
        [2**30, 1],
        [2**40, 2**40],
        [2**40, -(2**40)],
        [-(2**63)],
        [largest, 7],
    ]
    rows, expected = list(enumerate(vectors)), []
    for vec_id, vector in rows:
        candidates = [
            row
            for row in rows
            if row[0] != vec_id
            and -(2**63) <= reference_top_k(vector, [row], 1)[0][2] < 2**63
        ]
        expected += [
            (vec_id, *match) for match in reference_top_k(vector, candidates, 7)
        ]
    if kind == "long":
        input_df = table(spark, rows, VECTOR_SCHEMA)
    else:
        embeddings = table(
            spark,
            [(n, [x / 256 for x in row]) for n, row in rows],
            "vec_id long, vector array<float>",
        )
        input_df = embeddings.withColumn("vector", quantize("vector", 256))
    assert_rows(
        PivotIndex.build(input_df).neighbours(
            lit(True), 7, BlockSizes(rows=3, queries=2)
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        PivotIndex.build(table(spark, rows, VECTOR_SCHEMA))
        .neighbours(lit(True), 5)
        .isEmpty()
    )
