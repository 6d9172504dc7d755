"""Tests for exact deduplication: SQL parity, hash collisions, and state across batches and restarts."""

import hashlib
import json

import pyarrow.parquet as pq
from pyspark.sql.functions import length

from claimloom.llm import jobs
from claimloom.llm.definitions import EXACT_DUPLICATES_SQL
from claimloom.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    arrow,
    assert_matches_reference_sql,
    table,
)
from tests.support import assert_rows, sample_folder
from tests.test_streaming import delete_last_commit

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def by_length(text):
    """Return a deliberately weak digest that collides for all texts of the same length."""
    return length(text).cast("string").cast("binary")


def test_job_matches_reference_sql(spark):
    assert_matches_reference_sql(
        jobs.exact_copies(spark, sample_folder("sf0.01")),
        "documents",
        EXACT_DUPLICATES_SQL,
    )


def test_case_folding_is_ascii_only(spark):
    texts = ["Éa", "ÉA", "éa", "K", "K", "k ", "k"]
    decisions = find_exact_duplicates(table(spark, enumerate(texts))).decisions
    digests = [hashlib.sha256(text.encode().lower()).digest() for text in texts]
    assert_rows(
        decisions.select("doc_id", "keep_id", "digest"),
        zip(range(7), [1, 1, 2, 3, 6, 5, 6], digests),
    )


def test_deduplicates_edge_cases_and_preserves_columns(odd_documents):
    result = find_exact_duplicates(odd_documents)
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, None, -7)]
    duplicate_rows = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (6, 6, 3, True),
        (6, 6, 3, False),
        (None, 6, 3, False),
    ]
    assert_rows(
        result.decisions.select(*DECISION_COLUMNS), unique_rows + duplicate_rows
    )
    assert_rows(
        result.kept_documents(),
        [
            (*EDGE_CASE_DOCUMENTS[i], *CONFLICTING_COLUMNS)
            for i in (1, 2, 3, 4, 5, 7, 9, 10)
        ],
    )


def test_empty_input_returns_empty_results(no_documents):
    result = find_exact_duplicates(no_documents)
    assert result.decisions.isEmpty() and result.kept_documents().isEmpty()


def test_recovers_state_after_restart_and_resolves_hash_collisions(spark, tmp_path):
    input_dir = tmp_path / "feed"
    state_dir = tmp_path / "state"
    input_dir.mkdir()

    def ingest_batches(*batches: list[tuple]):
        for batch in batches:
            pq.write_table(arrow(batch), input_dir / f"{batch[0][0]}.parquet")
        return find_exact_duplicates(
            spark.read.parquet(str(input_dir)),
            str(state_dir),
            digest=by_length,
            bytes_per_batch=1,
        )

    assert_rows(
        ingest_batches([(5, "cat"), (1, "horse")]).decisions.select(*DECISION_COLUMNS),
        [(5, 5, 1, True), (1, 1, 1, True)],
    )
    delete_last_commit(state_dir / "checkpoint")
    decisions = ingest_batches([(2, "CAT"), (7, "Horse")], [(9, "dog")]).decisions
    expected = [
        (5, 5, 2, True),
        (2, 5, 2, False),
        (1, 7, 2, False),
        (7, 7, 2, True),
        (9, 9, 1, True),
    ]
    assert_rows(decisions.select(*DECISION_COLUMNS), expected)

    checkpoint_conf = json.loads(
        (state_dir / "checkpoint/offsets/2").read_text().splitlines()[1]
    )["conf"]
    assert "RocksDB" in checkpoint_conf["spark.sql.streaming.stateStore.providerClass"]


def test_counts_all_rows_in_skewed_group(spark, large_scale):
    documents = table(
        spark, [(n, str(n) if n % 3 else "x") for n in range(600)]
    ).repartition(4)
    expected = [
        (n, n, 1, True) if n % 3 else (n, 597, 200, n == 597) for n in range(600)
    ]
    assert_rows(
        find_exact_duplicates(documents).decisions.select(*DECISION_COLUMNS), expected
    )
