"""Match natural-language questions to verified reports.

Questions and report phrasings are normalized to terms, with each synonym replaced by its canonical form.
A question matches a report if it covers nearly all the term weight of one phrasing and contains nothing that
is absent from all of that report's phrasings. A negation, period, value or breakdown that the report does not
support is therefore never silently ignored, even when it is expressed in out-of-vocabulary words.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    flatten,
    format_string,
    lit,
    map_filter,
    map_values,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from claimloom.functions.claims import all_not_null
from claimloom.functions.text import tokens
from claimloom.metrics import Metrics, Model
from claimloom.metrics.query import DATE_GRAINS
from claimloom.metrics.verified import cells, build_report_rows
from claimloom.operators.frames import constant_array, create_literal_df
from claimloom.operators.skew import join_children
from claimloom.search import routing
from claimloom.sources.storage import materialize

MIN_OVERLAP = 0.9

_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_TRAILING_YEAR_PHRASES = [
    f"{prefix} {period}"
    for prefix in (
        "last",
        "past",
        "within",
        "over the last",
        "over the past",
        "within the last",
        "within the past",
    )
    for period in ("year", "twelve months", "12 months")
]

# Domain-independent synonym groups. The first entry in each group is the canonical form.
_COMMON_GLOSSARY = (
    (
        "not",
        "no",
        "without",
        "lack",
        "lacking",
        "overdue",
        "missed",
        "didn't",
        "don't",
        "hasn't",
        "haven't",
    ),
    (
        "highest",
        "most",
        "top",
        "largest",
        "biggest",
        "greatest",
        "rank",
        "ranked",
        "ranking",
        "highest to lowest",
    ),
    ("avg", "average", "mean"),
    ("trend", "moved", "changed", "developed", "over time"),
    ("recent", "twelve months", "12 months", "within a year", *_TRAILING_YEAR_PHRASES),
    *(
        (
            f"{grain}ly",
            *(f"{word} {grain}" for word in (*routing.GROUPING_WORDS, f"{grain} by")),
        )
        for grain in DATE_GRAINS
    ),
    *((word, str(number)) for number, word in enumerate(_NUMBER_WORDS, start=1)),
)

# These terms keep full weight however many reports use them, since omitting one changes the question's meaning.
_MUST_MATCH_TERMS = ("not", "highest", "avg", "recent")


def match_reports(questions: DataFrame, model: Model) -> DataFrame:
    """Return the matching ``report`` for each (question_id, text), or the ``reason`` that none matched."""
    spark = questions.sparkSession
    phrases = create_literal_df(
        spark, _iter_phrases(model), "phrase string, sense string, terms array<string>"
    )
    synonyms = [
        (query.name, text)
        for query in model.verified_queries
        for text in query.synonyms
    ]
    parsed = _read(
        create_literal_df(
            spark,
            enumerate(text for _, text in synonyms),
            "question_id int, text string",
        ),
        phrases,
    )
    phrasings = [(synonyms[row.question_id][0], row) for row in parsed.collect()]
    reports_per_term = Counter(
        term
        for _, term in {
            (report, term) for report, row in phrasings for term in row.terms
        }
    )
    rows = [
        (
            report,
            {
                term: 1 if term in _MUST_MATCH_TERMS else 1 / reports_per_term[term]
                for term in row.terms
            },
            sorted(
                {
                    sense
                    for name, phrasing in phrasings
                    if name == report
                    for part in phrasing.parts
                    for sense in part.senses
                }
            ),
            row.negations,
        )
        for report, row in phrasings
        if row.terms
    ]

    def score_phrasing(phrasing: Column) -> Column:
        def sum_weights(weights: Column) -> Column:
            return aggregate(map_values(weights), lit(0.0), lambda acc, x: acc + x)

        matched_weights = map_filter(
            phrasing["weights"], lambda term, _: array_contains("terms", term)
        )
        overlap = F.round(
            sum_weights(matched_weights) / sum_weights(phrasing["weights"]), 6
        )
        unsupported = F.filter(
            "parts", lambda part: ~arrays_overlap(part["senses"], phrasing["applies"])
        )["wording"]
        is_match = (
            (overlap >= MIN_OVERLAP)
            & (size(unsupported) == 0)
            & (col("negations") == phrasing["negations"])
        )
        fields = {
            "fits": is_match,
            "overlap": overlap,
            "closeness": -size(unsupported),
            "unapplied": unsupported,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            phrasing["report"].alias("report"),
        )

    schema = "report string, weights map<string, double>, applies array<string>, negations int"
    candidates = constant_array(rows, schema)
    best = col("best")
    unsupported_reason = format_string(
        "%s does not apply: %s", best["report"], array_join(best["unapplied"], ", ")
    )
    is_partial_match = (best["overlap"] >= 0.5) & (size(best["unapplied"]) > 0)
    reason = when(is_partial_match, unsupported_reason).otherwise(
        "No verified report is close enough to the question"
    )
    scored = _read(questions, phrases).withColumn(
        "best", array_max(transform(candidates, score_phrasing))
    )
    return scored.select(
        "question_id",
        when(best["fits"], best["report"]).alias("report"),
        when(~best["fits"].eqNullSafe(True), reason).alias("reason"),
    )


def answer_from_reports(questions: DataFrame, metrics: Metrics) -> DataFrame:
    """Return the matching report's rows for each (question_id, text) as ``label`` and ``figure``, numbered from 1.

    ``label`` is the report's first column unless it is numeric, and ``figure`` is its first numeric column.
    An unmatched question gets a single row with ``row_no`` 0, the status 'unanswered' and a reason.
    """

    def summarize(report: DataFrame) -> Column:
        row = cells(report)
        label = coalesce(row[0]["text_value"], row[0]["date_value"].cast("string"))
        numeric_indices = [
            i
            for i, field in enumerate(report.schema)
            if isinstance(field.dataType, NumericType)
        ]
        return struct(
            label.alias("label"),
            row[(*numeric_indices, 0)[0]]["number_value"].alias("figure"),
        )

    matched = materialize(match_reports(questions, metrics.model))
    answers = join_children(
        matched,
        materialize(
            build_report_rows(metrics, collect_matched_reports(matched), summarize)
        ),
        "report",
    )
    answers = answers.where(all_not_null("row_no") | all_not_null("reason"))
    status = (
        when(all_not_null("report"), "answered").otherwise("unanswered").alias("status")
    )
    return answers.select(
        "question_id", "row_no", status, "report", "row.*", "reason"
    ).fillna(0, "row_no")


def collect_matched_reports(matched: DataFrame) -> list[str]:
    """Collect the distinct matched report names to the driver. The model's report count bounds the result size."""
    return sorted(matched.agg(collect_set("report")).first()[0])


def _iter_phrases(model: Model) -> Iterator[tuple[str, str, list[str]]]:
    """Yield (phrase, sense, terms) for each known phrase. A field's terms are derived from the words in its name."""
    glossary = {
        phrase: group[0]
        for group in _COMMON_GLOSSARY + model.glossary
        for phrase in group
    }
    yield from ((phrase, sense, [sense]) for phrase, sense in glossary.items())
    for field in model.measures + model.dimensions:
        words = [
            word
            for word in field.name.lower().split("_")
            if word not in (*routing.FILLER_WORDS, "id", "name")
        ]
        terms = [glossary.get(word, word) for word in words]
        for name in (field.name, *field.synonyms):
            yield name, field.name, terms
            if field in model.dimensions:
                yield from (
                    (f"{word} {name}", f"by {field.name}", terms)
                    for word in routing.GROUPING_WORDS
                )


def _read(questions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Parse each question into ``terms``, ``parts`` as (wording, senses) structs, and a count of ``negations``."""

    def mention_to_part(mention: Column) -> Column:
        span_mentions = F.filter(
            "mentions", lambda other: other["start"] == mention["start"]
        )
        return struct(
            routing.wording(mention).alias("wording"),
            span_mentions["sense"].alias("senses"),
        )

    def word_to_part(word: Column) -> Column:
        return struct(
            word.alias("wording"), array(routing.singular(word)).alias("senses")
        )

    tokenized = questions.select(
        "question_id", coalesce(tokens("text"), array()).alias("words")
    )
    annotated = routing.with_mentions(tokenized, phrases).withColumn(
        "others", routing.unmatched_words()
    )
    return annotated.select(
        "question_id",
        array_union(
            flatten("mentions.terms"), transform("others", routing.singular)
        ).alias("terms"),
        array_union(
            transform("mentions", mention_to_part), transform("others", word_to_part)
        ).alias("parts"),
        size(F.filter("mentions", lambda mention: mention["sense"] == "not")).alias(
            "negations"
        ),
    )
