"""Test clause-level grammar scoring and held-out accuracy. All insults and threats are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest

from claimloom.llm import abuse_grammar, jobs
from claimloom.llm.abuse_grammar import GRAMMAR, Symbol, Transducer
from claimloom.llm.toxicity import ToxicityModel
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    arrow,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"

WEIGHTS = {
    "What an idiot": 1.0,
    "You're an IDIOT": 2.5,
    "You are such an idiot": 2.75,
    "You are not an idiot": 0.1,
    "I don’t think you are an idiot": 0.1,
    "No, you idiot": 2.5,
    "Not bad but you are an idiot": 2.5,
    "He said you are an idiot": 0.1,
    "I said you are an idiot": 2.5,
    '"Go. You idiot," she wrote': 0.1,
    'A 5" nail, you idiot': 2.5,
    "I'm going to hurt you": 3.5,
    "I will never hurt you": 0,
    "She said I will hurt you": 0,
    "I will kill the process": 0.25,
    "Smoking will kill you": 0,
    "Go hang yourself": 3.0,
    "Don't hurt yourself": 0,
    "Idiotypes and skills": 0,
}


def run(transducer: Transducer, symbols: list[Symbol]) -> tuple[list[Symbol], float]:
    state, output, total_weight = 0, [], 0.0
    for symbol in symbols:
        state, output_symbol, weight = transducer.arcs[state][symbol]
        output.append(output_symbol)
        total_weight += weight
    return output, total_weight


def test_composed_grammar_matches_transducers_applied_in_sequence():
    rng = random.Random(0)
    for _ in range(2000):
        symbols = output = rng.choices(list(Symbol), k=12)
        total_weight = 0.0
        for name in ("REPORTED_SPEECH", "NEGATION", "INSULTS", "THREATS", "TARGETS"):
            output, weight = run(getattr(abuse_grammar, name), output)
            total_weight += weight
        assert run(GRAMMAR, symbols) == (output, pytest.approx(total_weight))


@pytest.mark.parametrize("text", WEIGHTS)
def test_clause_weight_depends_on_speaker_content_and_target(text):
    lexicon = abuse_grammar.Lexicon({"idiot": 1.0}, {}, abuse_grammar.WORD_CLASSES)
    assert sum(weight for _, weight in lexicon.clauses(text)) == pytest.approx(
        WEIGHTS[text]
    )


def test_model_without_labels_rejects_abuse_unless_negated_or_reported(
    spark, no_documents
):
    model = ToxicityModel.fit(no_documents, table(spark, [], LABEL_SCHEMA))
    clean_df = model.keep_clean(
        table(spark, enumerate(WEIGHTS)), jobs.TOXICITY_THRESHOLD
    )
    assert {text for _, text in collect_tuples(clean_df)} == {
        text for text, weight in WEIGHTS.items() if weight < 1
    }
    assert model.score(no_documents).isEmpty()


def test_keeps_edge_case_rows_and_rejects_long_text_ending_in_threat(spark):
    documents = with_conflicting_columns(
        table(
            spark,
            [*EDGE_CASE_DOCUMENTS, (6, generate_text(70_000, 4) + ". I will hurt you")],
        )
    )
    labels = table(spark, [(None, 1), (4, None), (5, 0), (5, 0)], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents, with_conflicting_columns(labels))
    assert_rows(
        model.keep_clean(documents, jobs.TOXICITY_THRESHOLD),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS],
    )


def test_detects_unseen_forms_of_learned_stem_without_leaking_held_out_labels(
    spark, tmp_path
):
    held_out_ids = {
        key
        for (key,) in collect_tuples(
            spark.range(400).toDF("doc_id").where(jobs.is_held_out())
        )
    }

    def make_text(doc_id: int) -> str:
        stem = "blarg" if doc_id in held_out_ids else "zorf"
        return " ".join(
            f"{generate_text(30, 3 * doc_id + n)} "
            + f"{stem}{doc_id + n}" * (doc_id % 8 == 0)
            for n in range(3)
        )

    pq.write_table(
        arrow((key, make_text(key)) for key in range(400)),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        arrow(((key, int(key % 8 == 0)) for key in range(400)), LABEL_SCHEMA),
        tmp_path / "labels.parquet",
    )
    texts = [
        f"{generate_text(40, 0)} {word} {generate_text(40, 1)} {word}s"
        for word in ("zorfling", "blargling", "plain")
    ]
    scores = jobs.train_standard_toxicity_model(spark, str(tmp_path)).score(
        table(spark, enumerate(texts))
    )
    assert_rows(
        scores.selectExpr("doc_id", "score >= 0.3"), [(0, True), (1, False), (2, False)]
    )


def test_learns_stem_from_two_texts_whose_low_hash_bits_collide(spark):
    # Synthetic insults. With 65 texts, at least two hashes must collide in their low six bits.
    texts = table(spark, [(n, f"zorfa{n} zorfb{n} zorfc{n}") for n in range(65)])
    buckets = (
        texts.selectExpr("text", "xxhash64(text) & 63 AS bits")
        .groupBy("bits")
        .agg({"text": "collect_list"})
    )
    first, second, *_ = min(
        sorted(group) for _, group in buckets.collect() if len(group) > 1
    )
    documents = table(spark, enumerate([first, second, generate_text(120, 0)]))
    assert (
        "zorf"
        in ToxicityModel.fit(
            documents, table(spark, enumerate([1, 1, 0]), LABEL_SCHEMA)
        ).lexicon.stems
    )


def test_meets_recall_and_precision_targets_on_held_out_sample(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scores = jobs.toxicity_scores(spark, sample_folder("sf0.1")).collect()
    assert len(scores) == len(read_sample_rows("documents", "doc_id", scale="sf0.1"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_pos = outcomes.count((1, 1))
    assert (
        true_pos / (true_pos + outcomes.count((1, 0))) >= 0.9
        and true_pos / (true_pos + outcomes.count((0, 1))) >= 0.95
    )
