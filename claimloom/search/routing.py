"""Map questions to the metrics model by joining their tokens to the plan's phrase vocabulary.

A phrase identifies a ``measure``, a ``dimension`` to group by, or a single ``value`` of a dimension.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from claimloom.functions.text import tokens
from claimloom.metrics import Metrics
from claimloom.metrics.profile import resolve_terms
from claimloom.metrics.query import DATE_GRAINS
from claimloom.operators.frames import create_literal_df, union_all
from claimloom.operators.skew import join_parent

GROUPING_WORDS = ("by", "per", "each")

# Stop words that carry no information about a question's subject.
FILLER_WORDS = (
    "a all an and are at be been by can did do does for from give had has have how i in is it list many me much "
    "of on only or our overall please say show tell that the their there to total was we were what when where which "
    "who why with you"
).split()

YEARS = range(1990, 2101)

_PHRASE_SCHEMA = "phrase string, measure string, dimension string, value string"


def build_model_phrases(metrics: Metrics, measure_terms: DataFrame | None) -> DataFrame:
    """Build phrases for measures (names, synonyms, business terms), breakdowns ("by"/"per" a dimension) and years."""
    model = metrics.model
    date_dims = [table.dated_by for table in metrics.model.tables if table.dated_by]
    rows = [
        (name, measure.name, None, None)
        for measure in model.measures
        for name in (measure.name, *measure.synonyms)
    ]
    breakdowns = [
        (name, dim.name)
        for dim in model.dimensions
        for name in (dim.name, *dim.synonyms)
    ]
    breakdowns += [
        (grain, f"{name}:{grain}") for name in date_dims for grain in DATE_GRAINS
    ]
    rows += [
        (f"{word} {name}", None, dimension, None)
        for name, dimension in breakdowns
        for word in GROUPING_WORDS
    ]
    rows += [
        (f"{grain}ly", None, f"{name}:{grain}", None)
        for name in date_dims
        for grain in DATE_GRAINS
    ]
    rows += [
        (str(year), None, f"{name}:year", f"{year}-01-01")
        for name in date_dims
        for year in YEARS
    ]
    model_phrases = create_literal_df(metrics.spark, rows, _PHRASE_SCHEMA)
    if measure_terms is None:
        return model_phrases
    terms = (
        resolve_terms(metrics, measure_terms)
        .select("term", explode("candidates"))
        .toDF("phrase", "measure")
    )
    return union_all([model_phrases, terms])


def build_value_phrases(metrics: Metrics) -> Iterator[DataFrame]:
    """Yield phrases for each distinct categorical value, alone and prefixed or suffixed with its dimension's names."""
    for table in metrics.model.tables:
        categorical_dims = [dim for dim in table.dimensions if dim.is_category]
        if not categorical_dims:
            continue
        columns = [
            expr(dim.expr).cast("string").alias(dim.name) for dim in categorical_dims
        ]
        df = metrics.tables[table.name].select(*columns)
        values = (
            df.distinct()
            .unpivot([], None, "dimension", "value")
            .where(size(tokens("value")) > 0)
            .distinct()
        )
        template_rows = [
            (dim.name, *affixes)
            for dim in categorical_dims
            for name in ("", dim.name, *dim.synonyms)
            for affixes in {(name, ""), ("", name)}
        ]
        templates = create_literal_df(
            metrics.spark,
            template_rows,
            "dimension string, before string, after string",
        )
        variants = values.join(broadcast(templates), "dimension")
        yield variants.select(
            concat_ws(" ", "before", "value", "after").alias("phrase"),
            "dimension",
            "value",
        )


def singular(word: Column) -> Column:
    """Strip an English plural suffix. The stem need not be a real word, since both sides of a match are stemmed."""
    return regexp_replace(
        regexp_replace(word, "(?<=..)ies$", "y"), "(?<=ss)es$|(?<=..[^su])s$", ""
    )


def with_mentions(questions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add a ``mentions`` column of phrases matched in ``words``. Overlaps resolve to the longest, then earliest, match.

    Each mention is a struct of the 0-based token offsets ``start`` and ``stop`` and the other columns of ``phrases``.
    """
    attribute_cols = [column for column in phrases.columns if column != "phrase"]
    phrases = phrases.withColumn("phrase", transform(tokens("phrase"), singular))
    phrases = phrases.withColumn("word", get("phrase", 0))
    stemmed = questions.select(
        "question_id", transform("words", singular).alias("words")
    )
    start, length = col("start"), size("phrase")
    matches = (
        join_parent(
            stemmed.select("*", posexplode("words").alias("start", "word")),
            phrases,
            "word",
        )
        .where(F.slice("words", start + 1, length) == col("phrase"))
        .groupBy("question_id")
        .agg(
            collect_set(
                struct(start, (start + length).alias("stop"), *attribute_cols)
            ).alias("mentions")
        )
    )

    def get_sort_key(mention: Column) -> Column:
        return array(mention["start"] - mention["stop"], mention["start"])

    def should_keep(mention: Column) -> Column:
        def takes_precedence(other: Column) -> Column:
            overlaps = (other["start"] < mention["stop"]) & (
                mention["start"] < other["stop"]
            )
            return overlaps & (get_sort_key(other) < get_sort_key(mention))

        return ~exists("mentions", takes_precedence)

    mentions = coalesce(sort_array(F.filter("mentions", should_keep)), array())
    return questions.join(matches, "question_id", "left").withColumn(
        "mentions", mentions
    )


def mentions_measure() -> Column:
    """Return whether a question mentions a measure."""
    return exists("mentions", lambda mention: mention["measure"].isNotNull())


def unmatched_words() -> Column:
    """Return the words in a question that are neither stop words nor part of a mention."""

    def is_unmatched(word: Column, position: Column) -> Column:
        in_mention = exists(
            "mentions",
            lambda mention: (mention["start"] <= position)
            & (position < mention["stop"]),
        )
        return ~in_mention & ~array_contains(filler_words(), word)

    return F.filter("words", is_unmatched)


def filler_words() -> Column:
    """Return ``FILLER_WORDS`` as an array column."""
    return split(lit(" ".join(FILLER_WORDS)), " ")


def wording(mention: Column) -> Column:
    """Return a mention's unstemmed text from the question."""
    return array_join(
        F.slice("words", mention["start"] + 1, mention["stop"] - mention["start"]), " "
    )
