"""Licence detection with a paragraph-level classifier, using only built-in Spark functions.

A multinomial logistic regression over sparse word n-grams classifies each paragraph as a licence family, an
``unknown`` licence or ordinary text. The temperature and the ``unknown`` bias are calibrated on held-out
examples. A predicted family is confirmed only if the paragraph also contains most of one of its templates.

Every word is looked up through a broadcast join with the model, whose size is determined by the templates.
Only in-vocabulary n-grams are shuffled, partitioned by paragraph, so there are no hot keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    get,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.corpus import Corpus
from claimloom.llm.licence_texts import (
    FUNCTION_WORDS,
    GRANT_PHRASES,
    HARD_NEGATIVES,
    OTHER_LICENCES,
    TEMPLATES,
)
from claimloom.operators.frames import create_literal_df
from claimloom.sources.storage import materialize

NONE, UNKNOWN = "none", "unknown"

MAX_NGRAM_WORDS = 3
BACKGROUND_PARAGRAPHS = 2_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# Split on a blank line or a newline after a sentence, so notices wrapped mid-sentence stay in one paragraph.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

_VARIANTS = 6
_DROPPED_SHARE = 0.1
_HELD_OUT_SHARE = 0.25


@dataclass(frozen=True)
class LicenceModel:
    """A linear licence classifier. ``weights`` has shape ``(len(ngrams), len(classes))``."""

    classes: Sequence[str]
    ngrams: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    ) -> "LicenceModel":
        """Train on augmented templates, with up to ``background_paragraphs`` corpus paragraphs as negatives."""
        spark = documents.sparkSession
        classes = [NONE, UNKNOWN, *templates]
        seed_rows = [
            (text,)
            for texts in [GRANT_PHRASES, HARD_NEGATIVES, *templates.values()]
            for text in texts
        ]
        vocabulary = (
            _explode_ngrams(create_literal_df(spark, seed_rows, "text string"))
            .select("ngram")
            .distinct()
        )
        ngrams = sorted(ngram for (ngram,) in vocabulary.collect())
        untrained = cls(
            classes,
            ngrams,
            np.zeros((len(ngrams), len(classes))),
            np.zeros(len(classes)),
            templates,
        )

        texts = _augment_notices(spark, templates).unionByName(
            _sample_background_paragraphs(documents, background_paragraphs)
        )
        texts = materialize(
            texts.withColumn("example", xxhash64("example", "family", "text")).coalesce(
                1
            )
        )
        examples = texts.drop("text").join(
            untrained._features(texts, ["example"]), "example", "left"
        )
        # The corpus contains real licence notices, which must not be used as negative examples.
        notices = untrained._compare(
            untrained._features(texts, ["example"]), every_family=True
        )
        notices = notices.where(col("similarity") >= MIN_SIMILARITY).select(
            "example", lit(NONE).alias("family")
        )
        examples = examples.join(notices, ["example", "family"], "left_anti").select(
            "example",
            (array_position(lit(classes), col("family")) - 1)
            .cast("double")
            .alias("label"),
            coalesce("ngrams", array()).alias("ngrams"),
            (_uniform_hash("example") < _HELD_OUT_SHARE).alias("held_out"),
        )
        examples = materialize(examples.repartition(1).sortWithinPartitions("example"))

        vectorizer = CountVectorizerModel.from_vocabulary(
            ngrams, "ngrams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        lr_model = estimator.fit(vectorizer.transform(examples.where(~col("held_out"))))
        weights = lr_model.coefficientMatrix.toArray().T
        intercepts = lr_model.interceptVector.toArray()
        model = replace(untrained, weights=weights, intercepts=intercepts)
        return model._calibrated(
            examples.where("held_out").select("label", "ngrams").collect()
        )

    def classify(self, paragraphs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return (key_cols, family, probability, similarity) for each ``text`` classified as a licence notice.

        The family falls back to ``unknown`` if the probability or template similarity is below its threshold.
        The model can also predict ``unknown`` directly.
        """
        exp_logits = transform("logits", lambda logit: exp(logit - array_max("logits")))
        argmax_position = array_position("logits", array_max("logits")).cast("int")
        predictions = self._features(paragraphs, key_cols).select(
            *key_cols,
            "ngrams",
            element_at(lit(list(self.classes)), argmax_position).alias("family"),
            (1 / aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)).alias(
                "probability"
            ),
        )
        candidates = self._compare(predictions.where(col("family") != NONE))
        is_confirmed = (col("probability") >= MIN_PROBABILITY) & (
            col("similarity") >= MIN_SIMILARITY
        )
        family = when(is_confirmed, col("family")).otherwise(UNKNOWN).alias("family")
        return candidates.select(
            *key_cols,
            family,
            F.round("probability", 6).alias("probability"),
            "similarity",
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Classify every paragraph and return one (doc_id, families, notices) row per (doc_id, text) input row.

        ``notices`` lists (paragraph, family, probability, similarity), sorted by zero-based paragraph index.
        ``families`` holds their distinct families. Ties between families are broken by their order in ``classes``.

        Null or empty texts have no notices, and long texts are not truncated. Null doc_ids and duplicate rows are
        preserved, other columns are ignored, and empty input produces no rows.
        """
        corpus = Corpus.of(documents)
        paragraphs = corpus.scan("text").select("address", _explode_paragraphs())
        notice = struct("paragraph", "family", "probability", "similarity")
        notices_by_doc = self.classify(paragraphs, ["address", "paragraph"]).groupBy(
            "address"
        )
        notices_by_doc = notices_by_doc.agg(
            array_sort(collect_list(notice)).alias("notices")
        )
        notices = coalesce("notices", array())
        families = array_sort(array_distinct(notices["family"]))
        joined = corpus.scan("doc_id").join(notices_by_doc, "address", "left")
        return joined.select(
            "doc_id", families.alias("families"), notices.alias("notices")
        )

    def _features(self, texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each text's in-vocabulary ``ngrams`` and its ``logits``, omitting texts with no matches."""
        spark = texts.sparkSession
        weight_rows = zip(self.ngrams, self.weights.round(6).tolist())
        weights = create_literal_df(spark, weight_rows, "ngram string, w array<double>")
        first_words = create_literal_df(
            spark, sorted({(ngram.split()[0],) for ngram in self.ngrams}), "word string"
        )
        matches = _explode_ngrams(texts.select(*key_cols, "text"), first_words).join(
            broadcast(weights), "ngram", "left_semi"
        )
        features = (
            matches.repartition(*key_cols).distinct().join(broadcast(weights), "ngram")
        )
        logits = [
            F.sum(col("w")[i]) + bias
            for i, bias in enumerate(self.intercepts.round(6).tolist())
        ]
        return features.groupBy(*key_cols).agg(
            collect_list("ngram").alias("ngrams"), array(*logits).alias("logits")
        )

    def _compare(self, df: DataFrame, every_family: bool = False) -> DataFrame:
        """Add ``similarity``, the highest fraction of any one template's n-grams contained in ``ngrams``.

        Rows are compared with their own family's templates, or exploded to one row per family if ``every_family``.
        """
        template_rows = [
            (family, text, text)
            for family, texts in self.templates.items()
            for text in texts
        ]
        templates = (
            _explode_ngrams(
                create_literal_df(
                    df.sparkSession,
                    template_rows,
                    "family string, template string, text string",
                )
            )
            .groupBy("family", "template")
            .agg(collect_set("ngram").alias("ngrams"))
            .groupBy("family")
            .agg(collect_list("ngrams").alias("templates"))
        )
        if every_family:
            df = df.withColumn("family", explode(lit(list(self.templates))))
        scores = transform(
            "templates",
            lambda template: size(array_intersect(template, "ngrams")) / size(template),
        )
        return df.join(broadcast(templates), "family", "left").withColumn(
            "similarity", array_max(scores)
        )

    def _calibrated(self, held_out: list) -> "LicenceModel":
        """Return a model with the temperature and ``unknown`` bias grid-searched to minimize held-out log loss."""
        ngram_index = {ngram: i for i, ngram in enumerate(self.ngrams)}
        logits = np.array(
            [
                self.weights[[ngram_index[ngram] for ngram in ngrams]].sum(axis=0)
                for _, ngrams in held_out
            ]
        )
        labels = [int(label) for label, _ in held_out]
        is_unknown = np.array(self.classes) == UNKNOWN

        def log_loss(params: tuple[float, float]) -> float:
            adjusted = (logits + self.intercepts) / params[0] + params[1] * is_unknown
            return np.sum(
                np.logaddexp.reduce(adjusted, axis=1)
                - adjusted[np.arange(len(labels)), labels]
            )

        temperature, bias = min(
            product(np.geomspace(0.5, 4, 13), np.linspace(-2, 4, 13)), key=log_loss
        )
        intercepts = self.intercepts / temperature + bias * is_unknown
        return replace(self, weights=self.weights / temperature, intercepts=intercepts)


def _explode_paragraphs() -> Column:
    return posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text")


def _explode_ngrams(
    texts: DataFrame, first_words: DataFrame | None = None
) -> DataFrame:
    """Explode ``text`` into one row per ``ngram``, building only those that start with one of ``first_words``.

    Without ``first_words``, any word that is not in ``FUNCTION_WORDS`` can start an n-gram.
    """
    other_cols = texts.drop("text").columns
    words = split(
        F.replace(lower("text"), lit("licence"), lit("license")), r"[^\p{L}\p{N}]+"
    )
    tokens = texts.select(*other_cols, words.alias("words")).select(
        "*", posexplode("words").alias("place", "word")
    )
    if first_words is None:
        tokens = tokens.where(~col("word").isin("", *FUNCTION_WORDS))
    else:
        tokens = tokens.join(broadcast(first_words), "word", "left_semi")
    ngrams = [col("word")]
    for offset in range(1, MAX_NGRAM_WORDS):
        ngrams.append(
            concat(
                ngrams[-1],
                lit(" "),
                nullif(get("words", col("place") + offset), lit("")),
            )
        )
    return tokens.select(*other_cols, explode(array(*ngrams)).alias("ngram")).where(
        col("ngram").isNotNull()
    )


def _uniform_hash(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(2**20)) / 2**20


def _augment_notices(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Generate augmented (example, family, text) training rows.

    Notices are prefixed with each grant phrase and mixed with unrelated text. Long notices also get word dropout.
    """
    labelled_notices = [
        (family, text) for family, texts in templates.items() for text in texts
    ]
    prefixed = product(
        GRANT_PHRASES,
        [*labelled_notices, *((UNKNOWN, name) for name in OTHER_LICENCES)],
    )
    unprefixed = [
        ("", notice)
        for notice in [*labelled_notices, *((NONE, text) for text in HARD_NEGATIVES)]
        for _ in range(3)
    ]
    rows = [
        (i, grant, *notice)
        for i, (grant, notice) in enumerate([*prefixed, *unprefixed])
    ]
    df = create_literal_df(
        spark, rows, "number int, grant string, family string, notice string"
    )
    df = df.withColumn("variant", explode(sequence(lit(1), lit(_VARIANTS))))
    example_id = xxhash64("number", "variant")
    words = split("notice", " ")
    sampled_words = F.filter(
        words,
        lambda _, i: (size(words) < 8)
        | (_uniform_hash(example_id, i) >= _DROPPED_SHARE),
    )
    noise = when(
        col("variant") % 2 == 0,
        lit(HARD_NEGATIVES)[pmod(example_id, lit(len(HARD_NEGATIVES))).cast("int")],
    )
    return df.select(
        example_id.alias("example"),
        "family",
        concat_ws(" ", noise, "grant", sampled_words).alias("text"),
    )


def _sample_background_paragraphs(
    documents: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Return up to ``max_paragraphs`` distinct paragraphs from a hash-based sample of about that many documents."""
    fraction = max_paragraphs / max(documents.count(), 1)
    paragraphs = (
        documents.select("text")
        .where(_uniform_hash("text") <= fraction)
        .select(_explode_paragraphs())
    )
    deduped = paragraphs.select(
        xxhash64("text").alias("example"), lit(NONE).alias("family"), "text"
    ).distinct()
    return deduped.orderBy("example").limit(max_paragraphs)
