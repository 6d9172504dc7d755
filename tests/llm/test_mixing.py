"""Tests for source mixing: hand-computed targets and Pareto sampling properties."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from claimloom.llm import jobs
from claimloom.llm.mixing import mix_sources
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    read_sample_rows,
    table,
)
from tests.support import assert_rows, sample_folder, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_source_documents(spark, **doc_counts: int):
    """Create the given number of ten-word documents per source. The name 'null' produces a null source."""
    sources = [
        None if source == "null" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return table(
        spark,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def taken(mix):
    return mix.decisions.groupBy("source", "source_size", "target").agg(
        F.sum(col("copies") * col("size"))
    )


def test_redistributes_excess_budget_from_capped_sources(spark, any_scale):
    # With a 3,000-word budget, Z is capped first. Redistribution then caps é, leaving 2,000 words to split 1:3.
    mix = jobs.build_standard_mix(
        make_source_documents(spark, a=50, null=100, Z=10, é=40)
    )
    expected = [
        ("Z", 100, 200.0, 200),
        ("a", 500, 500.0, 500),
        ("é", 400, 800.0, 800),
        (None, 1000, 1500.0, 1500),
    ]
    assert_rows(taken(mix), expected)


def test_supports_named_weights_and_unreachable_budget(spark):
    mix = mix_sources(
        make_source_documents(spark, a=4, b=4, null=2),
        {"a": 1, None: 5, "absent": 9},
        budget=9,
        max_copies=3,
    )
    assert_rows(
        taken(mix), [("a", 40, 120.0, 120), ("b", 40, 0.0, 0), (None, 20, 60.0, 60)]
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    documents = spark.range(8000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 5)) AS text", "'s' AS source"
    )
    mix = mix_sources(
        documents, [1], budget=1.5, preference=col("doc_id") % 2, tolerance=1
    )
    rates = collect_tuples(
        mix.decisions.groupBy("probability")
        .agg(avg("copies") - 1)
        .orderBy("probability")
    )
    assert [probability for probability, _ in rates] == [0.375, 0.625]
    assert all(
        rate == pytest.approx(probability, abs=0.02) for probability, rate in rates
    )
    assert mix.documents().count() == 12_000


def test_job_approximates_targets_and_is_independent_of_partitioning(spark):
    result = jobs.source_mix(spark, sample_folder("sf0.01")).toPandas()
    documents = read_sample_rows("documents", "doc_id", "text")
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in documents
    }
    assert dict(zip(result["doc_id"], result["size"])) == word_counts and set(
        result["copies"]
    ) <= {0, 1, 2}
    assert result.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for _, source_rows in result.groupby("source"):
        target = source_rows["target"].iloc[0]
        assert (
            abs(source_rows["taken"].sum() - target)
            <= target / 1000 + source_rows["size"].max() / 2
        )

    repartitioned_mix = jobs.build_standard_mix(
        jobs.read_table(spark, sample_folder("sf0.01"), "documents").repartition(7)
    )
    assert_rows(
        repartitioned_mix.decisions.select("doc_id", "copies"),
        zip(result["doc_id"], result["copies"]),
    )


def test_preserves_text_and_columns_of_edge_cases(odd_documents):
    mix = jobs.build_standard_mix(
        odd_documents.withColumn("source", lit(None).cast("string"))
    )
    decisions = collect_tuples(mix.decisions.select("size", "copies"))
    assert sorted(size for size, _ in decisions) == [
        0,
        0,
        0,
        1,
        4,
        25,
        30,
        40,
        40,
        40,
        70_000,
    ]
    input_counts = Counter(
        (*row, *CONFLICTING_COLUMNS, None) for row in EDGE_CASE_DOCUMENTS
    )
    output_counts = Counter(collect_tuples(mix.documents()))
    assert (
        input_counts <= output_counts <= input_counts + input_counts
        and output_counts.total() == sum(copies for _, copies in decisions)
    )


def test_empty_input_or_zero_words_returns_empty_mix(spark, no_documents):
    assert jobs.build_standard_mix(no_documents).documents().isEmpty()
    null_text_mix = jobs.build_standard_mix(
        table(spark, [(1, None, "a")], DOCUMENT_SCHEMA)
    )
    assert_rows(
        null_text_mix.decisions.select("size", "target", "copies"), [(0, 0.0, 0)]
    )
