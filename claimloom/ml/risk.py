"""Risk scores for care management: the probability of a claim denial and of a high-cost member year.

Each model is trained only on data available before the period it scores.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    quarter,
    when,
)

from claimloom.analytics.cost import medical, payments, pharmacy
from claimloom.functions.claims import is_approved, is_denied, is_in_network
from claimloom.functions.dates import year_end, year_start
from claimloom.functions.money import total
from claimloom.ml.features import decades_past_fifty, log_amount, member_feature_aggs
from claimloom.ml.logistic import fit_logistic
from claimloom.operators.enrollment import build_coverage_spans, row_covers, spans_cover
from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize

# Weight, in claims, of the prior that smooths a provider's denial rate toward the overall rate.
PROVIDER_PRIOR_CLAIMS = 50


def claim_denial_risk(
    claims: DataFrame, members: DataFrame, providers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict denial probability for claims on or after ``cutoff_date``, training on earlier adjudicated claims.

    Features are limited to what is known at submission: service type, billed amount, member coverage,
    and the provider's network status and denial history. A claim with multiple rows gets the
    maximum of their scores.
    """
    is_training_claim = (col("service_date") < cutoff_date) & (
        is_approved() | is_denied()
    )
    outcomes = claims.where(is_training_claim).select(
        "provider_id", is_denied().alias("denied")
    )
    provider_stats = materialize(
        union_all(
            [
                outcomes,
                providers.select("provider_id", is_in_network().alias("in_network")),
            ]
        )
        .groupBy("provider_id")
        .agg(
            count("denied").alias("decided"),
            count_if("denied").alias("denials"),
            bool_or("in_network").cast("string").alias("network"),
        )
    )
    total_adjudicated, total_denials = (
        provider_stats.agg(F.sum("decided"), F.sum("denials")).fillna(0).first()
    )
    base_rate = (total_denials + 0.5) / (total_adjudicated + 1)
    spans = materialize(build_coverage_spans(members))

    def add_features(df: DataFrame, leave_one_out: bool) -> DataFrame:
        # Exclude each training example from its own provider's statistics to avoid target leakage.
        claim_count = coalesce("decided", lit(int(leave_one_out))) - int(leave_one_out)
        denial_count = coalesce(
            col("denials") - (is_denied().cast("int") if leave_one_out else 0), lit(0)
        )
        smoothed_rate = (denial_count + PROVIDER_PRIOR_CLAIMS * base_rate) / (
            claim_count + PROVIDER_PRIOR_CLAIMS
        )
        with_provider_stats = join_parent(df, provider_stats, "provider_id", "left")
        return join_parent(
            with_provider_stats, spans, "member_id", "left", keys_of=df
        ).withColumns(
            {
                "provider_record": F.round(log(smoothed_rate / base_rate), 1),
                "billed": F.round(log_amount("billed_amt") * 2) / 2,
                "covered": spans_cover(col("service_date")).cast("string"),
            }
        )

    train_df = add_features(
        claims.where(is_training_claim), leave_one_out=True
    ).withColumn("denied", is_denied())
    model = fit_logistic(
        train_df,
        "denied",
        ["provider_record", "billed"],
        ["service_type", "network", "covered"],
    )
    scoring_df = add_features(
        claims.where(col("service_date") >= cutoff_date), leave_one_out=False
    )
    return (
        model.score(scoring_df).groupBy("claim_id").agg(F.max("score").alias("score"))
    )


def member_cost_risk(
    members: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    year: int,
    threshold: int = 10_000,
) -> DataFrame:
    """Predict the probability that a member's cost in ``year`` is at least ``threshold``.

    Scores members covered on the last day of ``year - 1``. The model is trained to predict ``year - 1`` cost
    from ``year - 2`` utilization, then applied one year later. ``high_cost`` is the observed outcome in ``year``,
    based on the available claims.
    """
    event_year = F.year("event_date")
    paid = col("paid_amt")
    utilization_aggs = {
        "medical_paid": total(medical("paid_amt")),
        "pharmacy_paid": total(pharmacy("paid_amt")),
        "late_pharmacy_paid": total(
            when(quarter("event_date") == 4, pharmacy("paid_amt"))
        ),
        "inpatient_paid": total(when(col("setting") == "Inpatient", paid)),
        "medical_rows": count_if(~col("is_pharmacy")),
        "pharmacy_rows": count_if("is_pharmacy"),
    }
    yearly = materialize(
        payments(claims, fills)
        .where(col("event_date").between(year_start(year - 2), year_end(year)))
        .groupBy("member_id", event_year.alias("year"))
        .agg(
            (total(paid) >= threshold).alias("was_high_cost"),
            *(
                log_amount(value).alias(name)
                for name, value in utilization_aggs.items()
            ),
        )
    )
    labels = yearly.select(
        "member_id",
        (col("year") - 1).alias("year"),
        col("was_high_cost").alias("high_cost"),
    )
    covered_members = union_all(
        members.where(row_covers(year_end(base))).withColumn("year", lit(base))
        for base in (year - 2, year - 1)
    )
    squared_terms = {
        f"{name}_squared": col(name) ** 2 for name in ("pharmacy_paid", "medical_rows")
    }
    features = (
        covered_members.groupBy("member_id", "year")
        .agg(*member_feature_aggs())
        .join(yearly, ["member_id", "year"], "left")
        .join(labels, ["member_id", "year"], "left")
        .fillna(False, "high_cost")
        .withColumns({**squared_terms, "age": decades_past_fifty(col("year"))})
    )
    numeric = [*utilization_aggs, *squared_terms, "was_high_cost", "age", "smoker"]
    model = fit_logistic(
        features.where(col("year") == year - 2), "high_cost", numeric, ["condition"]
    )
    return model.score(features.where(col("year") == year - 1)).select(
        "member_id", "high_cost", "score"
    )
