"""Score text toxicity from the clauses matched by ``abuse_grammar``.

Training has two stages. Spark first counts words in toxic and clean examples to find insults, in any language,
that are missing from the grammar's lexicon. Logistic regression then maps a text's clause weights to a probability.
It is fitted on examples held out from the word counts, so it is calibrated to the lexicon's performance on unseen text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from claimloom.functions.literals import sql_list
from claimloom.llm.abuse_grammar import (
    SEED_INSULTS,
    STEM_LENGTHS,
    WORD_CLASSES,
    Lexicon,
    Symbol,
)
from claimloom.llm.corpus import Corpus, text_or_empty
from claimloom.llm.tasks import Batches, map_batches
from claimloom.operators.frames import constant_array, create_literal_df
from claimloom.sources.storage import materialize

MAX_EXAMPLES = 100_000

# Ratio of a word's frequency in toxic text to clean text: the value for insults, and the upper bound for other words.
_INSULT_LIFT, _ORDINARY_LIFT = 100.0, 3.0
# Prior log-odds of being an insult: for any word or stem, and for a word whose stem is an insult.
_PRIOR, _PRIOR_UNDER_STEM = -6.0, 3.0
_FEW_TEXTS_THRESHOLD = 16

# Mean (used without labels) and standard deviation of the coefficients' Gaussian prior, in ``_features`` order.
_PRIOR_MEAN = (-4.0, 1.0, 2.0, 1.0)
_PRIOR_SPREAD = (3.0, 2.0, 3.0, 0.1)

_CLAUSES_TYPE = pa.list_(pa.struct([("text", pa.string()), ("weight", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. The defaults provide an English model that requires no training."""

    lexicon: Lexicon = Lexicon(SEED_INSULTS, {}, WORD_CLASSES)
    curve: tuple[float, ...] = _PRIOR_MEAN

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        classes: Mapping[str, Symbol] = WORD_CLASSES,
    ) -> "ToxicityModel":
        """Fit a model on the documents (doc_id, text) that have labels (doc_id, toxic).

        At most ``max_examples`` labelled ids are sampled by hash, which bounds the model size and the data collected
        to the driver. Null ids and labels are dropped, and an id with conflicting labels is treated as toxic.
        The built-in lexicon is left unchanged unless there are both toxic and clean examples.
        """
        valid_labels_df = labels.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        deduped_df = (
            valid_labels_df.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64("doc_id"), "doc_id")
        )
        labelled_df = documents.select("doc_id", text_or_empty()).join(
            broadcast(deduped_df.limit(max_examples)), "doc_id"
        )
        is_holdout = pmod(xxhash64("text"), lit(3)) == 0
        examples_df = materialize(
            labelled_df.withColumns(
                {"size": octet_length("text"), "for_curve": is_holdout}
            )
        )
        train_lexicon, full_lexicon = _learn_lexicons(examples_df, classes)
        holdout_df = _with_clauses(
            examples_df.where("for_curve").select("doc_id", "toxic", "text"),
            train_lexicon,
        )
        holdout_rows = (
            holdout_df.groupBy("doc_id")
            .agg(F.max(array(col("toxic").cast("double"), *_features())))
            .collect()
        )
        holdout_matrix = np.array(sorted(row for _, row in holdout_rows)).reshape(
            -1, 1 + len(_PRIOR_MEAN)
        )
        return cls(
            full_lexicon,
            _fit_logistic_regression(holdout_matrix[:, 1:], holdout_matrix[:, 0]),
        )

    def score(self, documents: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return (key, score, clauses) for each input row, based only on its full ``text``.

        ``clauses`` lists the grammar matches as (text, weight). Null or empty text has no clauses and gets the lowest
        score. Null keys and duplicate rows are kept, other columns are ignored, and empty input returns no rows.
        """
        parsed_df = _with_clauses(
            documents.select(col(key).alias("key"), text_or_empty()), self.lexicon
        )
        log_odds = sum(
            weight * feature for weight, feature in zip(self.curve, _features())
        )
        return parsed_df.select(
            col("key").alias(key), _chance(log_odds).alias("score"), "clauses"
        )

    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        corpus = Corpus.of(documents)
        return corpus.without(
            self.score(corpus.scan("text"), "address").where(col("score") >= threshold)
        )


def _with_clauses(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with its word count (``words``) and matched ``clauses``."""

    def parse_partition(batches: Batches) -> Batches:
        for batch in batches:
            word_counts, clauses = [], []
            for value in batch["text"]:
                text = value.as_py()
                word_counts.append(len(text.split()))
                clauses.append(list(lexicon.clauses(text)))
            parsed_batch = batch.drop_columns(["text"]).append_column(
                "words", pa.array(word_counts, pa.int64())
            )
            yield parsed_batch.append_column(
                "clauses", pa.array(clauses, _CLAUSES_TYPE)
            )

    passthrough_ddl = df.drop("text").schema.toDDL()
    return map_batches(
        df,
        parse_partition,
        f"{passthrough_ddl}, words long, clauses array<struct<text: string, weight: double>>",
    )


def _features() -> list[Column]:
    """Return the features: intercept, log total clause weight, log weight per 100 words, and maximum clause weight."""
    total_weight = aggregate(
        "clauses.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    max_weight = coalesce(array_max("clauses.weight"), lit(0.0))
    return [
        lit(1.0),
        log1p(total_weight),
        log1p(100 * total_weight / (col("words") + 25)),
        max_weight,
    ]


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _count_words(examples_df: DataFrame) -> DataFrame:
    """For each ``term``, return a row per toxic ``example`` containing it and a row with its ``clean_texts`` count.

    Toxic occurrences are deduplicated by bigram (the term and its preceding word), so duplicate texts and shared
    passages add no extra evidence that their words are insults.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    tokenized_df = examples_df.select(
        "for_curve", "toxic", xxhash64("text").alias("example"), words
    )
    clean_df = tokenized_df.where(~col("toxic")).select(
        "for_curve", explode(array_distinct("words")).alias("term")
    )
    bigrams = arrays_zip(
        col("words").alias("term"), array_prepend("words", "").alias("neighbour")
    )
    toxic_df = (
        tokenized_df.where("toxic")
        .select("for_curve", "example", inline(bigrams))
        .where(col("term").isNotNull())
        .groupBy("for_curve", "term", "neighbour")
        .agg(F.min("example").alias("example"))
        .drop("neighbour")
        .distinct()
    )
    clean_df = clean_df.groupBy("for_curve", "term").agg(
        count("*").alias("clean_texts")
    )
    return toxic_df.unionByName(clean_df, allowMissingColumns=True).fillna(
        0, "clean_texts"
    )


def _learn_lexicons(
    examples_df: DataFrame, classes: Mapping[str, Symbol]
) -> list[Lexicon]:
    """Learn two lexicons in shared passes: one excluding the holdout (``for_curve``) examples, and one from all examples.

    Each word and stem is classified by whether its counts better fit an insult or an ordinary word.
    """
    weights_df = create_literal_df(
        examples_df.sparkSession,
        _compute_evidence_weights(examples_df),
        "lexicon int, for_curve boolean, pro double, contra double",
    )
    counts_df = materialize(_count_words(examples_df)).join(
        broadcast(weights_df), "for_curve"
    )
    key_cols = ["lexicon", "term"]
    stems = expr(
        f"array({', '.join(f'if(length(term) >= {n}, left(term, {n}), NULL)' for n in STEM_LENGTHS)})"
    )
    terms_df = counts_df.select(
        "*", posexplode(array_prepend(stems, col("term"))).alias("cut", "form")
    )
    terms_df = terms_df.where(col("form").isNotNull()).withColumns(
        {"term": col("form"), "is_stem": col("cut") > 0}
    )
    clean_penalty = col("clean_texts") * col("contra")

    seed_prob = map_from_entries(
        constant_array(SEED_INSULTS.items(), "word string, chance double")
    )[col("term")]
    prior = coalesce(
        when(~col("is_stem"), log(seed_prob / (1 - seed_prob))), lit(_PRIOR)
    )
    scored_df = _score_terms(
        terms_df.where("clean_texts = 0"), [*key_cols, "is_stem"], prior
    )
    # Look up clean counts only for terms with enough toxic evidence. The sample size bounds the number of candidates.
    candidates_df = materialize(scored_df.where("log_odds >= 0"))
    clean_df = terms_df.where("clean_texts > 0").join(
        broadcast(candidates_df), [*key_cols, "is_stem"], "left_semi"
    )
    grouped_evidence = candidates_df.union(
        clean_df.select(*key_cols, "is_stem", clean_penalty)
    ).groupBy(*key_cols, "is_stem")
    entries = (
        grouped_evidence.agg(_rounded_probability(F.sum("log_odds")))
        .where("chance >= 0.5")
        .collect()
    )

    # Include every word with an insulting stem, so that harmless words are recorded as exceptions to the stem.
    if stem_keys := [f"{row.lexicon} {row.term}" for row in entries if row.is_stem]:
        predicates = (
            f"lexicon || ' ' || left(term, {length}) IN {sql_list(stem_keys)}"
            for length in STEM_LENGTHS
        )
        log_odds = (
            _PRIOR_UNDER_STEM + count("example") * F.max("pro") + F.sum(clean_penalty)
        )
        entries += (
            counts_df.where(" OR ".join(predicates))
            .groupBy(*key_cols)
            .agg(lit(False), _rounded_probability(log_odds))
            .collect()
        )

    lexicons = [(dict(SEED_INSULTS), {}) for _ in range(2)]
    for lexicon_id, term, is_stem, probability in entries:
        insults, insult_stems = lexicons[lexicon_id]
        if is_stem:
            insult_stems[term] = probability
        else:
            # Never lower a seed's probability: clean texts may negate or quote insults, which the grammar handles.
            insults[term] = max(
                insults.get(term, 0.0), probability if probability >= 0.5 else 0.0
            )
    return [Lexicon(*lexicon, classes) for lexicon in lexicons]


def _score_terms(
    occurrences_df: DataFrame, key_cols: list[str], prior: Column
) -> DataFrame:
    """Return the key columns and ``log_odds`` of each term with enough occurrences to outweigh its prior.

    A stem that occurs often in very few texts only reflects their topic, so occurrences in n texts are capped at
    n * (n + 1). A bitmap of text hashes gives a lower bound on n and, unlike distinct ids, can be combined map-side.
    An exact distinct count is computed only where that bound does not rule out exceeding the cap.
    """
    min_texts = expr("bit_count(bit_or(shiftleft(1L, int(example & 63))))").alias(
        "texts"
    )
    occurrences = col("sightings")
    cap = col("texts") * (col("texts") + 1)
    totals_df = occurrences_df.groupBy(*key_cols).agg(
        count("*").alias("sightings"), min_texts, F.max("pro").alias("pro")
    )
    totals_df = materialize(totals_df.where(prior + occurrences * col("pro") >= 0))
    over_cap_df = occurrences_df.join(
        broadcast(totals_df.where(occurrences > cap).select(*key_cols)),
        key_cols,
        "left_semi",
    )
    exact_counts_df = materialize(
        over_cap_df.groupBy(*key_cols).agg(count_distinct("example").alias("counted"))
    )
    merged_df = totals_df.join(broadcast(exact_counts_df), key_cols, "left").withColumn(
        "texts", coalesce("counted", "texts")
    )
    return merged_df.select(
        *key_cols, (prior + least(occurrences, cap) * col("pro")).alias("log_odds")
    )


def _compute_evidence_weights(
    examples_df: DataFrame,
) -> Iterator[tuple[int, bool, float, float]]:
    """Yield the log-likelihood ratios of a toxic occurrence and a clean occurrence for each lexicon and data split."""
    sizes = examples_df.groupBy("for_curve", "toxic").sum("size").collect()
    for lexicon_id, splits in enumerate([(False,), (False, True)]):
        toxic_bytes = sum(
            size for split, is_toxic, size in sizes if split in splits and is_toxic
        )
        clean_bytes = sum(
            size for split, is_toxic, size in sizes if split in splits and not is_toxic
        )
        if toxic_bytes and clean_bytes:
            p_insult, p_ordinary = (
                lift * toxic_bytes / (lift * toxic_bytes + clean_bytes)
                for lift in (_INSULT_LIFT, _ORDINARY_LIFT)
            )
            for split in splits:
                yield lexicon_id, split, math.log(p_insult / p_ordinary), math.log(
                    (1 - p_insult) / (1 - p_ordinary)
                )


def _rounded_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability, rounding off summation-order noise so that training is reproducible."""
    return F.round(_chance(log_odds), 6).alias("chance")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior using Newton's method.

    Coefficients other than the intercept are constrained to be non-negative, so more abuse never lowers a score.
    """
    prior = np.array(_PRIOR_MEAN)
    precision = np.array(_PRIOR_SPREAD) ** -2
    lower_bounds = np.where(np.arange(len(prior)) == 0, -np.inf, 0.0)

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + precision @ (weights - prior) ** 2 / 2
        )

    weights = prior
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probabilities - labels) + precision * (weights - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(precision)
        is_free, step = (weights > lower_bounds) | (gradient < 0), np.zeros(len(prior))
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        weights = min(
            (
                np.maximum(weights - step / 2**halvings, lower_bounds)
                for halvings in range(8)
            ),
            key=loss,
        )
    return tuple(weights.round(6).tolist())
