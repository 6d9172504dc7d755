"""Tests that row addresses are unique and that decisions are applied by address."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from claimloom.llm import corpus as corpus_module
from claimloom.llm.corpus import Corpus
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    arrow,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_reuses_plain_scan_and_materializes_filtered_scan(spark, tmp_path):
    pq.write_table(arrow([(1, "a"), (2, "b")]), tmp_path / "documents.parquet")
    scan = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert Corpus.of(scan).path == f"file:{tmp_path}/documents.parquet"
    filtered = Corpus.of(scan.where("doc_id = 2"))
    assert_rows(spark.read.parquet(filtered.path), [(2, "b")])


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_repeat_applies_copy_counts_to_duplicate_rows_by_address(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    documents = table(spark, [(i // 100, None) for i in range(300)])
    corpus = Corpus.of(with_conflicting_columns(documents.coalesce(1)))
    copy_counts = (
        corpus.scan("doc_id")
        .where("address.row % 2 = 0")
        .withColumn("copies", col("doc_id") * 2)
    )
    expected_ids = [0] * 50 + [1] * 150 + [2] * 250
    assert_rows(
        corpus.repeat(copy_counts),
        [(doc_id, None, *CONFLICTING_COLUMNS) for doc_id in expected_ids],
    )
    assert corpus.lookup(copy_counts.union(copy_counts), "doc_id").count() == 150
