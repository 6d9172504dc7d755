"""Extractive question answering over the sentences of policy documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from claimloom.functions.text import extract_words
from claimloom.operators.ranking import top_k_per_group
from claimloom.operators.skew import join_parent
from claimloom.search.index import PASSAGE_KEY, SearchIndex, repartition_by_word_count
from claimloom.search.keyword import in_scope, extract_question_terms, compute_term_idf
from claimloom.sources.storage import materialize

# Weight of a term that appears in the passage title but not in the sentence.
TITLE_WEIGHT = 0.8

_SENTENCE_SPLIT_PATTERN = r"\n|(?<=[.!?]) +(?=\p{Lu})"


def get_top_sentences(index: SearchIndex, questions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct sentences per question as (question_id, rank, answer, citation, doc_id, chunk_id).

    Candidates are all sentences of passages that share a term with a question. Each is scored by the weighted
    sum of the IDFs of its matching question terms. Ties go to the shorter sentence, then to the earlier one.
    """
    question_terms = extract_question_terms(questions)
    index = index.narrowed_to(question_terms)
    weighted_terms, _ = compute_term_idf(index, question_terms)
    matched_passages = index.passages.join(
        index.term_frequencies.select(PASSAGE_KEY).distinct(), PASSAGE_KEY, "left_semi"
    )
    sentences = materialize(
        matched_passages.select(
            "*",
            posexplode(split("text", _SENTENCE_SPLIT_PATTERN)).alias(
                "position", "sentence"
            ),
        )
        .groupBy(btrim("sentence", lit(" \t")).alias("answer"), "title", "category")
        .agg(F.min(struct(*PASSAGE_KEY, "position")).alias("place"))
        .select("answer", "title", "category", "place.*")
    )
    # Aggregate each sentence's terms within its partition. Later stages carry a hash instead of the full text.
    sentence_key = [*PASSAGE_KEY, "position"]
    term = lower("run").alias("term")
    sentence_cols = [*sentence_key, "digest", "length"]
    words = concat(extract_words("answer"), extract_words(coalesce("title", lit(""))))
    sentence_terms = (
        repartition_by_word_count(
            sentences, concat_ws(" ", "answer", "title"), *sentence_key
        )
        .withColumns(
            {
                "digest": xxhash64("answer"),
                "length": length("answer"),
                "own": size(extract_words("answer")),
            }
        )
        .select(
            *sentence_cols, "category", "own", posexplode(words).alias("number", "run")
        )
        .groupBy(*sentence_cols, "category", term)
        .agg(
            F.max(when(col("number") < col("own"), 1.0).otherwise(TITLE_WEIGHT)).alias(
                "weight"
            )
        )
    )
    scores = (
        join_parent(sentence_terms, weighted_terms, "term")
        .where(in_scope())
        .groupBy("question_id", *sentence_cols)
        .agg(F.round(F.sum(col("weight") * col("idf")), 6).alias("score"))
    )
    sort_key = struct((-col("score")).alias("shortfall"), "length", *sentence_key)
    deduplicated = scores.groupBy("question_id", "digest").agg(
        F.min(sort_key).alias("standing")
    )
    top_k = top_k_per_group(deduplicated, ["question_id"], ["standing"], k).select(
        "question_id", "rank", "standing.*"
    )
    citation = concat_ws(
        ": ", format_string("policy document %d, passage %d", *PASSAGE_KEY), "title"
    )
    return top_k.join(sentences, sentence_key).select(
        "question_id", "rank", "answer", citation.alias("citation"), *PASSAGE_KEY
    )
