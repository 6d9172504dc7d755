"""Test that each stage processes the full output of the previous one. All texts, including abusive ones, are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    arrow,
    plain_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def write_data_folder(path, documents) -> str:
    documents.write.parquet(str(path / "documents.parquet"))
    pq.write_table(
        arrow([(4, 0), (None, None)], "doc_id long, toxic int"), path / "labels.parquet"
    )
    return str(path)


def test_all_stages_apply_to_edge_case_rows(spark, tmp_path):
    base_text = generate_text(3000, 9)
    injected_rows = [
        (20, "You are a worthless idiot"),
        (21, base_text),
        (22, base_text.replace("ka", "Ka")),
        (23, f"{base_text} fin"),
    ]
    documents = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS + injected_rows)
    )
    documents = documents.withColumn("source", when(col("doc_id") > 0, "small"))
    folder = write_data_folder(tmp_path, documents)
    results = []
    stage_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_df, folder).write.parquet(f"{folder}/{name}")
        results.append(stage_df := spark.read.parquet(f"{folder}/{name}"))

    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    non_toxic, deduped, near_deduped, mixed = (
        Counter(row[:2] for row in collect_tuples(result)) for result in results[:-1]
    )
    assert Counter(EDGE_CASE_DOCUMENTS + injected_rows) - non_toxic == Counter(
        injected_rows[:1]
    )
    assert Counter(doc_id for doc_id, _ in (non_toxic - deduped).elements()) == Counter(
        [1, 6, None, 21]
    )
    assert sorted(doc_id for doc_id, _ in deduped - near_deduped) == [3, 23]
    assert mixed.keys() == near_deduped.keys() and all(
        mixed[row] == 2 for row in mixed if (row[0] or 0) > 0
    )
    token_counts = Counter()
    for doc_id, text in mixed.elements():
        token_counts[doc_id] += len(plain_ids(text))
    assert (
        dict(collect_tuples(results[-1].groupBy("doc_id").sum("length")))
        == token_counts
    )
    assert (
        results[-1]
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
        .where("tokens > 1024")
        .isEmpty()
    )


def test_empty_input_produces_empty_output(spark, tmp_path, no_documents):
    assert corpus_pipeline.run(
        spark, write_data_folder(tmp_path, no_documents)
    ).isEmpty()
