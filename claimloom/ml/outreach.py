"""Member response propensity scoring and outreach planning for care gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from claimloom.functions.claims import is_service, all_not_null
from claimloom.ml.features import decades_past_fifty, log_amount, member_feature_aggs
from claimloom.ml.logistic import fit_logistic
from claimloom.operators.frames import union_all
from claimloom.operators.skew import merge_and_colocate, join_parent
from claimloom.sources.storage import materialize

CHANNELS = ("letter", "phone", "physician", "portal", "text message")


def predict_responses(
    contacts: DataFrame, members: DataFrame, claims: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the distinct contacts on or after ``cutoff_date``, with the response probability as ``score``.

    The model is trained on earlier contacts. Features are the channel, its interaction with age, the topic,
    member attributes, claims before the contact and responses before ``cutoff_date``.
    """
    known_response = when(col("contact_date") < cutoff_date, col("responded"))
    contacts = (
        contacts.where(all_not_null("contact_date"))
        .withColumn("responded", known_response)
        .distinct()
    )
    member_features = members.groupBy("member_id").agg(*member_feature_aggs())
    history = _build_history_features(contacts, claims).join(
        member_features, "member_id", "left"
    )
    age = decades_past_fifty(year("contact_date"))
    age_band = when(age < -1, "young").when(age < 1, "middle").when(age >= 1, "old")
    features = materialize(
        join_parent(
            contacts, history, ["member_id", "contact_date"], "left"
        ).withColumns(
            {"age": age, "channel_for_age": concat("channel", lit("/"), age_band)}
        )
    )
    numeric = [
        "age",
        "smoker",
        "claims_last_year",
        "preventive_last_year",
        "answered",
        "ignored",
    ]
    categorical = ["channel", "channel_for_age", "topic", "plan_type", "condition"]
    model = fit_logistic(
        features.where(all_not_null("responded")), "responded", numeric, categorical
    )
    return model.score(features.where(col("contact_date") >= cutoff_date)).select(
        *contacts.columns, "score"
    )


def build_contact_plan(
    gaps: DataFrame,
    contacts: DataFrame,
    members: DataFrame,
    claims: DataFrame,
    day: date,
) -> DataFrame:
    """Return the best topic and its response probability on ``day``, per channel and member with care ``gaps``.

    ``preference`` 1 is the member's highest-scoring channel; the others are fallbacks for when it is at capacity.
    One contact can address all of a member's gaps, so ``expected_gaps_reached`` is the gap count times the
    probability. Prioritizing a channel's list by that value reaches the most gaps for a given number of contacts.
    """
    candidates = materialize(gaps).select(
        "member_id",
        "open_gaps",
        lit(day).alias("contact_date"),
        col("measure").alias("topic"),
        explode(lit(list(CHANNELS))).alias("channel"),
    )
    score_window = Window.partitionBy("member_id").orderBy(desc("score"), "channel")
    return (
        predict_responses(
            union_all([contacts.where(col("contact_date") < day), candidates]),
            members,
            claims,
            day,
        )
        .groupBy("member_id", "channel", "open_gaps")
        .agg(
            F.max(struct("score", "topic"))["topic"].alias("topic"),
            F.max("score").alias("score"),
        )
        .withColumn("preference", row_number().over(score_window))
        .withColumn("expected_gaps_reached", col("open_gaps") * col("score"))
    )


def _build_history_features(contacts: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute log-scaled counts of prior claims and responses for each member and contact date.

    Claims and contacts are unioned into one daily timeline per member to avoid a many-to-many join.
    Claims use a one-year lookback: a cumulative count grows over time and would inflate later scores.
    """
    is_preventive = is_service("Preventive").eqNullSafe(True)
    events = [
        claims.select(
            "member_id",
            col("service_date").alias("day"),
            is_preventive.alias("preventive"),
        ),
        contacts.select(
            "member_id",
            col("contact_date").alias("day"),
            "responded",
            lit(True).alias("contacted"),
        ),
    ]

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("member_id", "day").agg(
            F.count("preventive").alias("claims"),
            count_if("preventive").alias("preventive"),
            count_if("responded").alias("answered"),
            count_if(~col("responded")).alias("ignored"),
            bool_or("contacted").alias("contacted"),
        )

    valid_events = union_all(events).where(all_not_null("member_id", "day"))
    daily = merge_and_colocate(
        valid_events, aggregate_daily, "member_id", "day"
    ).withColumn("day_no", unix_date("day"))
    window = Window.partitionBy("member_id").orderBy("day_no")
    trailing_year = window.rangeBetween(-365, -1)
    all_prior_days = window.rangeBetween(Window.unboundedPreceding, -1)
    counts = {
        "claims_last_year": F.sum("claims").over(trailing_year),
        "preventive_last_year": F.sum("preventive").over(trailing_year),
        "answered": F.sum("answered").over(all_prior_days),
        "ignored": F.sum("ignored").over(all_prior_days),
    }
    history = daily.withColumns(
        {name: log_amount(count) for name, count in counts.items()}
    )
    return history.where("contacted").select(
        "member_id", col("day").alias("contact_date"), *counts
    )
