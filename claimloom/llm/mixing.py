"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), with built-in functions only.

A source's target is so many whole copies of all its documents, which are certain, and a rest. For the rest,
each document gets an inclusion probability p and a uniform draw u, and is ranked by the odds of u divided by
the odds of p. The sample is the first n documents, where n is fixed as the sum of the probabilities.
Ranks come from one range-partitioned order over all sources, so a source of any size is spread over the tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from claimloom.llm.corpus import Corpus, text_or_empty
from claimloom.operators.frames import create_literal_df
from claimloom.operators.ranking import assign_total_order
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Unless the caller has a better measure, whole articles are preferred to fragments. This size is halfway.
_TYPICAL_WORD_COUNT = 200

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixResult:
    """``decisions`` has one row per document.

    Its columns are address, doc_id, source, size, source_size, target, probability (of one copy more than the
    certain ones) and copies.
    """

    corpus: Corpus
    decisions: DataFrame

    def documents(self) -> DataFrame:
        """The mix itself: every document, with all its columns, as often as it is taken."""
        return self.corpus.repeat(self.decisions)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    tolerance: float = 0.001,
    seed: int = 0,
) -> MixResult:
    """Choose how often each document (doc_id, text, source) is taken. Sizes are counted in words.

    The sources share ``budget`` times the size of the corpus by ``weights``. These are given by source name,
    where a source that is not named gets nothing, or as a sequence that repeats over the sources in code point
    order. No target exceeds ``max_copies`` times its source's size; the excess goes to the others by weight.

    ``preference``, from 0 to 1, makes a document likelier to be in its source's sample. A sample of fixed size
    meets the target only on average. Where it is off by more than the share ``tolerance`` of the target, which
    happens in small sources, the cut moves along the same order until it is within that and half a document.

    The result depends only on the rows and the seed. A null source is a source, the last. A null or empty text
    has size 0, and long texts are counted and taken whole. Repeated rows are documents of their own, a null
    preference is 0, other columns are ignored, and an empty table gives no rows.
    """
    if budget < 0 or max_copies < 1 or tolerance < 0:
        raise ValueError(
            "budget and tolerance must not be negative, and max_copies must be 1 at least"
        )
    corpus = Corpus.of(documents)
    sized = _compute_document_stats(corpus, preference, seed)
    sources = _compute_source_targets(sized, weights, budget, max_copies)

    # Preferences tilt the probabilities within (0, 1), and leave the expected number of words as it is.
    share = col("share")
    tilt = col("preference") - col("mean_preference")
    candidates = join_parent(sized, sources, "source_key").withColumn(
        "probability", share + share * (1 - share) * tilt
    )
    candidates = candidates.withColumn(
        "odds_ratio", try_divide(_odds(col("draw")), _odds(col("probability")))
    )
    ranked = assign_total_order(
        candidates, ["source_key", "odds_ratio", "draw", "address"], col("size")
    ).rows
    samples = ranked.groupBy("source_key").agg(
        # Decimals add up to the same sum in any order.
        F.round(F.sum(col("probability").cast("decimal(12,10)")))
        .cast("long")
        .alias("sample_size"),
        (F.min("position") - 1).alias("rows_before"),
        F.min(col("running_sum") - col("size")).alias("words_before"),
    )

    in_fixed_sample = col("position") - col("rows_before") <= col("sample_size")
    excess = (
        col("running_sum")
        - col("words_before")
        - col("size") / 2
        - share * col("source_size")
    )
    allowed = tolerance * col("target")
    sampled = (share > 0) & (
        excess <= when(in_fixed_sample, allowed).otherwise(-allowed)
    )
    copies = (col("certain_copies") + sampled.cast("int")).alias("copies")
    decisions = join_parent(ranked, materialize(samples), "source_key")
    return MixResult(
        corpus,
        decisions.select(
            *"address doc_id source size source_size target probability".split(), copies
        ),
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _source_key() -> Column:
    """A key that joins for a null source too, and sorts it last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("~")).alias(
        "source_key"
    )


def _compute_document_stats(
    corpus: Corpus, preference: Column | None, seed: int
) -> DataFrame:
    """All that sampling needs to know of each document, from the only pass over the texts."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    draw = (shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5) / 2**52
    stated = (
        lit(None) if preference is None else least(greatest(preference, lit(0)), lit(1))
    )
    columns = (
        "doc_id",
        "source",
        size,
        draw.alias("draw"),
        stated.cast("double").alias("stated"),
    )
    sized = materialize(corpus.scan(*columns))
    liking = coalesce("stated", col("size") / (col("size") + _TYPICAL_WORD_COUNT))
    return sized.select(
        "*", _source_key(), liking.cast("decimal(7,6)").alias("preference")
    ).drop("stated")


def _compute_source_targets(
    sized: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Each source's target, as its ``certain_copies`` and the ``share`` of its words that is sampled besides."""
    mean_preference = try_divide(
        F.sum(col("preference") * col("size")).cast("double"), F.sum("size")
    )
    sources = sized.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        coalesce(mean_preference, lit(0.0)).alias("mean_preference"),
    )
    sources = materialize(_assign_weights(materialize(sources), weights))
    ceiling = col("source_size") * max_copies
    target = least(
        ceiling.cast("double"),
        col("weight") * _solve_words_per_weight(sources, ceiling, budget),
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    plan = {
        "target": target,
        "certain_copies": floor(rate).cast("int"),
        "share": rate - floor(rate),
    }
    return sources.withColumns(plan).drop("weight")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must not be empty or negative")
    if isinstance(weights, Mapping):
        named = create_literal_df(
            sources.sparkSession, zip(weights, values), "source string, weight double"
        )
        return sources.join(
            named.select(_source_key(), "weight"), "source_key", "left"
        ).fillna({"weight": 0.0})
    in_turn = lit(values)[((col("position") - 1) % len(values)).cast("int")]
    return assign_total_order(sources, ["source_key"]).rows.select(
        *sources.columns, in_turn.alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, ceiling: Column, budget: float
) -> float:
    """Raise the level, by resharing what the full sources cannot take, until no further source is full."""
    level, known_full = 0.0, -1
    while True:
        is_full = col("weight") * level >= ceiling
        total, full, held, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, ceiling).otherwise(0)),
            F.sum(when(~is_full, col("weight").cast("decimal(28,12)"))),
        ).first()
        if full <= known_full or not open_weight:
            return level
        level = (budget * total - held) / float(open_weight)
        known_full = full
