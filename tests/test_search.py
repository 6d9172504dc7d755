"""Tests for passage splitting, the persisted index, semantic search and quote extraction. Policy texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from claimloom.plans import policies, get_reference_sql
from claimloom.search import meaning
from claimloom.search.hybrid import hybrid_search
from claimloom.search.index import IndexStore, SearchIndex
from claimloom.search.keyword import extract_question_terms, search
from claimloom.search.passages import split_passages, read_staged_documents
from claimloom.search.quotes import get_top_sentences
from claimloom.sources.stage import Stage
from claimloom.sources.storage import Folder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_rows,
    run_sql,
    sample_folder,
    collect_tuples,
)

# Each topic has two synonyms that never co-occur, and context words shared by both.
TOPICS = {
    ("spectacles", "eyeglasses"): "lenses frames optician vision",
    ("ambulance", "paramedics"): "siren stretcher transport urgent",
    ("dentist", "orthodontist"): "teeth braces crown cavity",
    ("pills", "tablets"): "dose refill pharmacy swallow",
}


def documents(spark, *texts: str):
    return make_df(spark, "policy_docs", make_rows("doc_id text", *enumerate(texts)))


def make_questions(spark, *texts: str | None, category: str | None = None):
    rows = make_rows(
        "question_id text category",
        *((i, text, category) for i, text in enumerate(texts)),
    )
    return make_df(spark, "policy_questions", rows)


def test_split_passages_respects_headings_and_max_lines(spark):
    text = "Title\n=====\n\n Empty \n---\n\tFees\r\n ----\r\none\n\n two \nthree\n\n---\nfour\n--\nLast\n---"
    expected = [
        (1, None, "Title\n====="),
        (2, "Fees", "one\n two "),
        (3, "Fees", "three\nfour"),
        (4, "Fees", "--"),
    ]
    assert_rows(
        split_passages(documents(spark, text, ""), max_lines=2).select(
            "chunk_id", "title", "text"
        ),
        expected,
    )


def test_files_with_same_numeric_prefix_get_distinct_doc_ids(spark, folder):
    names = ["7.txt", "07.txt", "7.md", "7.dental.txt"]
    stage = Stage.replace(
        folder,
        spark.createDataFrame(
            [(name, "text") for name in names], ["file_name", "text"]
        ),
    )
    ids = dict(
        collect_tuples(read_staged_documents(stage).select("file_name", "doc_id"))
    )
    assert ids["7.txt"] == 7 and len(set(ids.values())) == len(names)


def test_split_passages_does_not_truncate_long_document(spark):
    lines = [f"rule {i}" for i in range(200_000)] + [
        "word " * 100_000,
        " " * 100_000 + "end",
    ]
    passages_df = split_passages(documents(spark, "\n".join(lines))).orderBy("chunk_id")
    assert "\n".join(
        text for (text,) in collect_tuples(passages_df.select("text"))
    ) == "\n".join(lines)


def test_term_filter_is_pushed_down_and_long_list_fallback_matches_sql(
    spark, odd_folder, folder, monkeypatch, capsys
):
    policies.build_policy_index(spark, odd_folder, folder.path)
    policies.policy_search(spark, odd_folder, index=folder.path).explain("formatted")
    assert any(
        "In(term" in line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    monkeypatch.setattr("claimloom.search.index.MAX_INLINE_TERMS", 2)
    assert_matches_sql(
        policies.policy_search(spark, odd_folder),
        odd_folder,
        get_reference_sql("policy_search"),
    )


def test_rebuilt_index_replaces_persisted_index_and_is_searchable(
    spark, odd_folder, tmp_path
):
    policies.build_policy_index(spark, sample_folder("sf0.001"), str(tmp_path))
    policies.build_policy_index(spark, odd_folder, str(tmp_path))
    results_df = policies.policy_search(spark, odd_folder, index=str(tmp_path))
    assert_matches_sql(results_df, odd_folder, get_reference_sql("policy_search"))


def test_incremental_index_matches_full_build(spark, odd_rows, odd_folder, folder):
    store = IndexStore(folder)
    documents_df = make_df(spark, "policy_docs", odd_rows["policy_docs"])
    store.create_if_absent()
    for part, condition in (
        ("first", "doc_id < 5"),
        ("second", "doc_id >= 5"),
        ("first", "doc_id < 5"),
    ):
        store.add(documents_df.where(condition), part)
    assert_matches_sql(
        store.read().entries(), odd_folder, get_reference_sql("build_policy_index")
    )
    assert_matches_sql(
        store.compact().entries(), odd_folder, get_reference_sql("build_policy_index")
    )


@pytest.fixture(scope="module")
def topic_index(spark, tmp_path_factory):
    """Build an index where each topic's first synonym appears only in category 'old', and its second only in 'new'."""
    rng, rows = random.Random(0), []
    for synonyms, context in TOPICS.items():
        for term, category in list(zip(synonyms, ("old", "new"))) * 10:
            rows.append(
                (
                    len(rows),
                    category,
                    " ".join(
                        ["the plan covers", term, *rng.sample(context.split(), 3)]
                    ),
                )
            )
    store = IndexStore(Folder(spark, str(tmp_path_factory.mktemp("topics"))))
    return store.replace(
        make_df(
            spark,
            "policy_docs",
            make_rows("doc_id category text", *rows, (-1, None, "?!")),
        )
    )


def test_semantic_search_finds_passages_without_term_overlap(
    spark, topic_index, monkeypatch
):
    monkeypatch.setattr(meaning, "QUESTIONS_PER_SCAN", 3)
    questions_df = make_questions(
        spark, *(old for old, _ in TOPICS), None, "unheard", category="new"
    )
    assert search(topic_index, questions_df).isEmpty()
    results = meaning.semantic_search(topic_index, questions_df, concepts=4).collect()
    assert sorted((row.question_id, row.rank) for row in results) == [
        (n, rank) for n in range(4) for rank in range(1, 6)
    ]
    assert all(list(TOPICS)[row.question_id][1] in row.text for row in results)


def test_semantic_search_finds_sections_named_in_sample_questions(spark):
    folder = sample_folder("sf0.01")
    passages = collect_tuples(run_sql(folder, get_reference_sql("policy_chunks")))
    titles = {title.lower() for _, _, title, _ in passages if title}
    questions = dict(
        collect_tuples(
            run_sql(folder, "SELECT question_id, lower(text) FROM policy_questions")
        )
    )
    hits = [
        any(title in f"{row.title} {row.text}".lower() for title in mentioned_titles)
        for row in policies.policy_search_by_meaning(spark, folder)
        .where("rank = 1")
        .collect()
        if (
            mentioned_titles := [
                title for title in titles if title in questions[row.question_id]
            ]
        )
    ]
    assert len(hits) > 30 and sum(hits) / len(hits) >= 0.9


def test_semantic_search_finds_rarest_term_in_large_vocabulary(spark):
    texts = [
        " ".join(f"t{doc_id}x{position}" for position in range(101))
        for doc_id in range(1000)
    ]
    index = SearchIndex.of(documents(spark, *texts, *texts[:500], "zzzrare"))
    results_df = meaning.semantic_search(
        index, make_questions(spark, "zzzrare", "t999x100"), k=1
    )
    assert_rows(results_df.select("question_id", "doc_id"), [(0, 1500), (1, 999)])


def test_concept_space_is_refit_only_when_persisted_index_changes(spark, folder):
    store = IndexStore(folder)
    initial_space = meaning.ConceptSpace.of(
        store.replace(documents(spark, "one two")), 2
    )
    assert (
        meaning.ConceptSpace.of(store.read(), 2).terms.inputFiles()
        == initial_space.terms.inputFiles()
    )
    store.add(documents(spark, "", "three"), "later")
    assert_rows(
        meaning.ConceptSpace.of(store.read(), 2).terms.select("term"),
        [("one",), ("two",), ("three",)],
    )


def test_only_query_terms_are_materialized_without_persisted_index(spark):
    index = SearchIndex.of(documents(spark, "One two two", "two three"))
    filtered_index = index.narrowed_to(
        extract_question_terms(make_questions(spark, "one four"))
    )
    materialized_df = spark.read.parquet(*filtered_index.term_frequencies.inputFiles())
    assert_rows(materialized_df.select("term", "chunk_length"), [("one", 3)])


def test_top_sentence_is_returned_regardless_of_passage_rank(spark):
    texts = [f"Braces {i}.\nCrowns {i}." for i in range(60)] + [
        "Braces and crowns.\n" + "filler " * 500
    ]
    index = SearchIndex.of(documents(spark, *texts))
    questions_df = make_questions(spark, "braces crowns")
    assert search(index, questions_df, k=61).where("doc_id = 60").first().rank == 61
    assert_rows(
        get_top_sentences(index, questions_df, 2).select("rank", "answer"),
        [(1, "Braces and crowns."), (2, "Braces 0.")],
    )


def test_hybrid_search_ranks_shared_matches_first_and_falls_back_to_semantic(
    spark, topic_index
):
    questions = make_rows(
        "question_id text category", (0, "pills", None), (1, "pills", "new")
    )
    results = hybrid_search(
        topic_index, make_df(spark, "policy_questions", questions), concepts=4
    ).collect()
    assert Counter((row.question_id, row.text.split()[3]) for row in results) == {
        (0, "pills"): 5,
        (1, "tablets"): 5,
    }


def test_hybrid_job_returns_exact_top_k_by_fused_score(spark, tmp_path):
    folder = sample_folder("sf0.01")
    index_path = str(tmp_path)
    fused_scores = defaultdict(Counter)
    policies.build_policy_index(spark, folder, index_path)
    keyword_results = policies.policy_search(
        spark, folder, index_path, k=10**6
    ).collect()
    max_scores = {
        row.question_id: row.score for row in keyword_results if row.rank == 1
    }
    for row in keyword_results:
        fused_scores[row.question_id][row.doc_id, row.chunk_id] += (
            row.score / max_scores[row.question_id] / 2
        )
    for row in (
        policies.policy_search_by_meaning(spark, folder, index_path, k=10**6)
        .drop("text")
        .collect()
    ):
        fused_scores[row.question_id][row.doc_id, row.chunk_id] += row.score / 2
    results = policies.policy_search_hybrid(spark, folder, index_path).collect()
    assert (
        len(results)
        == sum(min(len(scores), 5) for scores in fused_scores.values())
        > 250
    )
    for row in results:
        scores = fused_scores[row.question_id]
        expected = [
            scores[row.doc_id, row.chunk_id],
            scores.most_common(5)[row.rank - 1][1],
        ]
        assert [row.score] * 2 == pytest.approx(expected, abs=2e-6)


def test_policy_answers_are_quoted_from_cited_passage(spark, odd_rows, odd_folder):
    passages = {
        row[:2]: row[3]
        for row in collect_tuples(
            run_sql(odd_folder, get_reference_sql("policy_chunks"))
        )
    }
    answers = policies.answer_questions_in_batch(spark, odd_folder).collect()
    assert {row.question_id for row in answers} == {
        row["question_id"] for row in odd_rows["policy_questions"]
    }
    quotes = [row for row in answers if row.source == "policy"]
    assert quotes and all(
        row.answer in passages[row.doc_id, row.chunk_id] for row in quotes
    )
    assert all(
        re.match(
            rf"policy document {row.doc_id}, passage {row.chunk_id}\b", row.citation
        )
        for row in quotes
    )
