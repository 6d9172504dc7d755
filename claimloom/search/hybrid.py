"""Hybrid keyword and semantic search using a convex combination of scores (Bruch, Gai and Ingber, 2023).

Keyword search matches exact terms such as rare drug names, while semantic search matches paraphrases. Keyword
scores are normalized by each question's maximum score to put them on the same scale as cosine similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimloom.operators.skew import join_parent
from claimloom.search.index import PASSAGE_KEY, SearchIndex
from claimloom.search.keyword import get_top_passages, compute_keyword_scores
from claimloom.search.meaning import ConceptSpace
from claimloom.sources.storage import materialize


def hybrid_search(
    index: SearchIndex,
    questions: DataFrame,
    k: int = 5,
    keyword_weight: float = 0.5,
    concepts: int = 64,
) -> DataFrame:
    """Return each question's top ``k`` passages in the corpus by the weighted mean of keyword and semantic scores.

    All passages that share a term with the question are scored. Any other passage is scored on cosine similarity
    alone, so it can reach the top ``k`` only if it is one of the ``k`` nearest neighbors.
    """
    space = ConceptSpace.of(index, concepts)
    pair_key = ["question_id", *PASSAGE_KEY]
    question_vectors = space.place(questions)
    keyword_scores = materialize(compute_keyword_scores(index, questions))
    max_scores = materialize(
        keyword_scores.groupBy("question_id")
        .agg(F.max("score").alias("best"))
        .join(question_vectors, "question_id")
    )
    with_vectors = join_parent(
        keyword_scores,
        space.passages.select(*PASSAGE_KEY, col("vector").alias("other")),
        PASSAGE_KEY,
    )
    fused_score = keyword_weight * col("score") / col("best") + (
        1 - keyword_weight
    ) * space.similarity("vector", "other")
    hybrid_scores = join_parent(
        with_vectors, max_scores, "question_id", keys_of=keyword_scores
    ).select(*pair_key, fused_score.alias("score"))
    semantic_only = space.nearest(question_vectors, k).join(
        keyword_scores, pair_key, "left_anti"
    )
    return get_top_passages(
        index,
        hybrid_scores.union(
            semantic_only.select(*pair_key, (1 - keyword_weight) * col("score"))
        ),
        k,
    )
