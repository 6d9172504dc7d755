"""Logistic regression trained with Spark ML and scored with native column expressions and lookup joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from claimloom.functions.literals import sql_literal
from claimloom.sources.storage import materialize

# Each categorical feature is hashed into this many buckets, which bounds model size regardless of cardinality.
HASH_BUCKETS_PER_CATEGORY = 2**18

# Gaussian prior precisions for numeric weights (per standard deviation) and categorical weights, respectively.
# Their influence decreases as the training set grows. The categorical prior shrinks rare values' weights most.
NUMBER_PRIOR, VALUE_PRIOR = 10.0, 2.0


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients: an intercept, a weight per numeric feature and a weight per categorical hash bucket."""

    intercept: float
    numbers: dict[str, float] = field(default_factory=dict)
    categories: dict[str, dict[int, float]] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability as ``score``. Nulls and unseen categories contribute 0 to the log-odds."""
        terms = (
            f"{_numeric_feature_sql(column)} * {sql_literal(weight)}"
            for column, weight in self.numbers.items()
        )
        scored = df.withColumn(
            "score", F.expr(" + ".join([sql_literal(self.intercept), *terms]))
        )
        for column, weights in self.categories.items():
            lookup = df.sparkSession.createDataFrame(
                pa.table({"_slot": [*weights], "_weight": [*weights.values()]})
            )
            scored = scored.join(
                broadcast(lookup), _slot(column) == col("_slot"), "left"
            )
            scored = scored.withColumn(
                "score", F.expr("score + coalesce(_weight, 0D)")
            ).drop("_slot", "_weight")
        return scored.withColumn("score", 1 / (1 + exp(-col("score"))))


def fit_logistic(
    examples: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> LogisticModel:
    """Fit a logistic regression for the boolean ``label``, using all ``examples`` and all categorical values.

    Identical examples are collapsed into one weighted row, so with rounded features each optimizer iteration reads
    far fewer rows than the input has. If either class is absent, return an intercept-only, smoothed base rate model.
    """
    weighted_df = materialize(
        examples.groupBy(label, *numeric, *categorical).agg(
            count("*").alias("examples")
        )
    )

    def mean_sql(expr: str) -> str:
        return f"sum(examples * {expr}) / sum(examples)"

    class_counts = (
        f"coalesce(sum(examples) FILTER (WHERE {negation} `{label}`), 0)"
        for negation in ("", "NOT")
    )
    variances = (
        f"{mean_sql(f'pow({x}, 2)')} - pow({mean_sql(x)}, 2)"
        for x in map(_numeric_feature_sql, numeric)
    )
    positives, negatives, *variances = weighted_df.selectExpr(
        *class_counts, *variances
    ).first()
    if not (positives and negatives):
        return LogisticModel(math.log((positives + 0.5) / (negatives + 0.5)))

    # A single L2 penalty applies to all weights, so rescale the numeric features to match their own prior.
    scales = [
        math.sqrt(VALUE_PRIOR / NUMBER_PRIOR / variance) if variance > 1e-12 else 0.0
        for variance in variances
    ]
    scaled_exprs = (
        f"{_numeric_feature_sql(column)} * {sql_literal(scale)}"
        for column, scale in zip(numeric, scales)
    )
    bucket_tokens = (
        concat(_slot(column).cast("string"), lit(f" {column}"))
        for column in categorical
    )
    train_df = weighted_df.select(
        array_to_vector(F.expr(f"array({', '.join([*scaled_exprs, '0D'])})")).alias(
            "numbers"
        ),
        array_compact(array(lit(None).cast("string"), *bucket_tokens)).alias("slots"),
        col(label).cast("double").alias("label"),
        "examples",
    )
    vocab = sorted(
        token for (token,) in train_df.select(explode("slots")).distinct().collect()
    )
    train_df = CountVectorizerModel.from_vocabulary(
        [*vocab, "unused"], "slots", "values"
    ).transform(train_df)
    train_df = VectorAssembler(
        inputCols=["values", "numbers"], outputCol="features"
    ).transform(train_df)
    reg_param = VALUE_PRIOR / (positives + negatives)
    estimator = LogisticRegression(
        weightCol="examples", regParam=reg_param, standardization=False
    )
    spark_model = estimator.fit(train_df)

    # Round off floating-point noise caused by summation order, so reruns produce the same scores.
    weights = spark_model.coefficients.toArray().tolist()
    numeric_weights = {
        name: round(w * scale, 6)
        for name, w, scale in zip(numeric, weights[len(vocab) + 1 :], scales)
    }
    model = LogisticModel(round(spark_model.intercept, 6), numeric_weights)
    for token, weight in zip(vocab, weights):
        bucket, column = token.split(" ", 1)
        model.categories.setdefault(column, {})[int(bucket)] = round(weight, 6)
    return model


def _numeric_feature_sql(column: str) -> str:
    return f"coalesce(double(`{column}`), 0D)"


def _slot(column: str) -> Column:
    return when(
        col(column).isNotNull(), pmod(xxhash64(column), lit(HASH_BUCKETS_PER_CATEGORY))
    )
