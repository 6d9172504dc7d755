"""Answer a table of questions using measures, policy documents or both.

A question that matches a verified report returns that report's rows. Other questions are split into sub-questions.
A sub-question that mentions a measure returns the measure's values if all its words resolve, or a rejection reason
otherwise. The remaining sub-questions are routed to policy search. No text is generated: each answer is a computed
value or a quoted sentence, and its citation identifies the source.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    to_json,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.functions.text import tokens
from claimloom.metrics import Metrics
from claimloom.metrics.verified import build_report_rows
from claimloom.operators.frames import union_all
from claimloom.operators.ranking import number_distinct_rows
from claimloom.operators.skew import join_children, join_parent
from claimloom.search import figures, routing
from claimloom.search.index import SearchIndex
from claimloom.search.quotes import get_top_sentences
from claimloom.search.reports import match_reports, collect_matched_reports
from claimloom.sources.storage import materialize

# A question starting with one of these words may be about a policy even if it mentions a measure.
_POLICY_QUESTION_PREFIXES = ("are", "can", "do", "does", "is", "may", "must", "who")
_QUESTION_SPLIT_PATTERN = rf"(?i)(?:[?;]|, and)\s+(?=(?:{'|'.join(_POLICY_QUESTION_PREFIXES)}|how|what|when|where|which)\b)"

_EVIDENCE_COLUMNS = (
    "source",
    "answer",
    "citation",
    "measure_value",
    "doc_id",
    "chunk_id",
)


def answer_questions(
    questions: DataFrame,
    metrics: Metrics,
    index: SearchIndex,
    measure_terms: DataFrame | None = None,
    k: int = 3,
) -> DataFrame:
    """Return one row per question and evidence item: all measure values in descending order, then ``k`` quotes.

    ``route`` is 'measures', 'policy' or 'both'. A question without evidence gets one 'unanswered' row. ``reason``
    explains why a question or sub-question has no evidence. A term that maps to several measures returns each value.
    """
    report_matches = materialize(
        match_reports(questions, metrics.model)
        .where(all_not_null("report"))
        .drop("reason")
    )
    parts = _split_questions(
        questions.join(report_matches, "question_id", "left_anti"),
        metrics,
        measure_terms,
    )
    requests = materialize(figures.build_measure_requests(parts, metrics.model))
    errors = (
        requests.where(all_not_null("reason"))
        .groupBy("question_id")
        .agg(F.min("reason").alias("reason"))
    )
    parts = parts.join(errors, "question_id", "left")
    is_policy_question = ~routing.mentions_measure() | (
        all_not_null("reason") & get("words", 0).isin(*_POLICY_QUESTION_PREFIXES)
    )

    parent_question_id = col("question_id.question_id").alias("question_id")
    policy_groups = parts.where(is_policy_question).groupBy(
        parent_question_id, "category"
    )
    search_terms = array_except(flatten(collect_list("words")), routing.filler_words())
    quotes = get_top_sentences(
        index,
        materialize(policy_groups.agg(array_join(search_terms, " ").alias("text"))),
        k,
    )
    evidence = [
        quotes.withColumns(
            {"source": lit("policy"), "measure_value": lit(None).cast("double")}
        )
    ]
    measure_values = figures.compute_measure_values(
        requests.join(errors, "question_id", "left_anti"), metrics
    )
    if measure_values is not None:
        rank = coalesce(-col("measure_value"), lit(math.inf))
        columns = {
            "question_id": parent_question_id,
            "source": lit("measures"),
            "rank": rank,
        }
        evidence.append(measure_values.withColumns(columns))
    if reports := collect_matched_reports(report_matches):
        evidence.append(_build_report_evidence(report_matches, metrics, reports))
    evidence = materialize(union_all(evidence))

    route = when(F.min("source") == F.max("source"), F.min("source")).when(
        count("source") > 0, "both"
    )
    rejection_reasons = parts.where(~is_policy_question).select(
        parent_question_id, "reason"
    )
    summaries = union_all(
        [
            questions.select("question_id", "text"),
            evidence.select("question_id", "source"),
            rejection_reasons,
        ]
    )
    summaries = summaries.groupBy("question_id").agg(
        F.max("text").alias("question"),
        coalesce(route, lit("unanswered")).alias("route"),
        coalesce(
            F.min("reason"), when(route.isNull(), "Nothing matches the question")
        ).alias("reason"),
    )
    ranked_evidence = number_distinct_rows(
        evidence, ["question_id"], ["source", "rank", "citation"], "evidence_no"
    )
    answers = join_children(
        materialize(summaries), ranked_evidence, "question_id"
    ).fillna(0, "evidence_no")
    return answers.select(
        "question_id", "question", "route", "evidence_no", *_EVIDENCE_COLUMNS, "reason"
    )


def _split_questions(
    questions: DataFrame, metrics: Metrics, measure_terms: DataFrame | None
) -> DataFrame:
    """Split into sub-questions with words and mentions. ``question_id`` becomes a (question_id, part) struct."""
    exploded = questions.select(
        "*", posexplode(split("text", _QUESTION_SPLIT_PATTERN)).alias("part", "wording")
    )
    part_id = struct("question_id", "part").alias("question_id")
    tokenized = exploded.select(part_id, "category", tokens("wording").alias("words"))
    phrases = routing.build_model_phrases(metrics, measure_terms)
    parts = materialize(routing.with_mentions(tokenized, phrases))
    # Scan the plan tables for dimension values only if a measure request still has unmatched words.
    if parts.where(
        routing.mentions_measure() & (size(routing.unmatched_words()) > 0)
    ).isEmpty():
        return parts
    phrases = materialize(union_all([phrases, *routing.build_value_phrases(metrics)]))
    return materialize(routing.with_mentions(tokenized, phrases))


def _build_report_evidence(
    report_matches: DataFrame, metrics: Metrics, reports: list[str]
) -> DataFrame:
    """Return every row of each question's matched report, serialized as JSON."""
    report_rows = build_report_rows(
        metrics, reports, lambda _: to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    return join_parent(report_rows, report_matches, "report").select(
        "question_id",
        lit("measures").alias("source"),
        col("row_no").alias("rank"),
        col("row").alias("answer"),
        concat(lit("verified query "), "report").alias("citation"),
    )
