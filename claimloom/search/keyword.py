"""Keyword search with BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, count, explode, lit, log1p

from claimloom.functions.text import tokens
from claimloom.operators.ranking import top_k_per_group
from claimloom.operators.skew import join_parent
from claimloom.search.index import PASSAGE_KEY, SearchIndex
from claimloom.sources.storage import materialize

# BM25 parameters: K1 controls term frequency saturation and B controls passage length normalization.
K1, B = 1.2, 0.75


def extract_question_terms(questions: DataFrame) -> DataFrame:
    """Return each question's distinct terms, with its category filter as ``scope``."""
    terms = explode(array_distinct(tokens("text")))
    return questions.select(
        "question_id", col("category").alias("scope"), terms.alias("term")
    )


def in_scope() -> Column:
    """Return whether a passage's ``category`` matches the question's ``scope``. A null scope matches all passages."""
    return col("scope").isNull() | (col("scope") == col("category"))


def compute_term_idf(
    index: SearchIndex, question_terms: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the ``question_terms`` found in the corpus with their ``idf``, and the mean passage length."""
    corpus_size, mean_length = index.lengths.agg(
        count("*"), avg("chunk_length")
    ).first()
    idf = log1p((corpus_size - col("df") + 0.5) / (col("df") + 0.5))
    matched_terms = join_parent(
        question_terms, index.document_frequencies.select("term", "df"), "term"
    )
    return (
        materialize(
            matched_terms.select("question_id", "scope", "term", idf.alias("idf"))
        ),
        mean_length,
    )


def compute_keyword_scores(index: SearchIndex, questions: DataFrame) -> DataFrame:
    """Compute the BM25 ``score`` of every passage that shares a term with a question (question_id, text, category).

    A question with a category only matches passages in that category, but IDF weights are always computed
    over the whole corpus.
    """
    question_terms = extract_question_terms(questions)
    index = index.narrowed_to(question_terms)
    weighted_terms, mean_length = compute_term_idf(index, question_terms)
    saturation = (
        (K1 + 1)
        * col("tf")
        / (col("tf") + K1 * (1 - B + B * col("chunk_length") / lit(mean_length)))
    )
    # Repartition by passage first so that its scores for all questions are summed within one partition.
    by_passage = index.term_frequencies.repartition(*PASSAGE_KEY).withColumn(
        "saturation", saturation
    )
    return (
        join_parent(by_passage, weighted_terms, "term")
        .where(in_scope())
        .groupBy("question_id", *PASSAGE_KEY)
        .agg(F.sum(col("idf") * col("saturation")).alias("score"))
    )


def search(index: SearchIndex, questions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` passages for each question, ranked by ``compute_keyword_scores``."""
    return get_top_passages(index, compute_keyword_scores(index, questions), k)


def get_top_passages(index: SearchIndex, scores: DataFrame, k: int) -> DataFrame:
    """Rank each question's scored passages and return the top ``k`` with their title and text.

    Scores are compared at six decimal places so that floating-point summation order does not affect tie-breaking.
    """
    top_scores = top_k_per_group(
        scores, ["question_id"], [F.round("score", 6).desc(), *PASSAGE_KEY], k
    )
    return top_scores.join(index.passages, PASSAGE_KEY).select(
        "question_id", "rank", *PASSAGE_KEY, "title", "text", "score"
    )


def attach_passages(
    df: DataFrame, text_column: str, index: SearchIndex, k: int = 3
) -> DataFrame:
    """Join each row to the top ``k`` passages matching its ``text_column``.

    Texts are deduplicated before searching. Unmatched rows are kept with rank 0.
    """
    df = materialize(df)
    text = col(text_column)
    questions = df.select(
        text.alias("question_id"),
        text.alias("text"),
        lit(None).cast("string").alias("category"),
    )
    matches = search(index, questions.distinct(), k).withColumnsRenamed(
        {"text": "passage", "question_id": text_column}
    )
    return df.join(matches, text_column, "left").fillna(0, "rank")
