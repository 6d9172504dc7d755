"""Worklists for authorization teams: renewals, therapy continuation, formulary exceptions and referrals.

The tables contain no authorization records, so these jobs infer from claims where one is required.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    floor,
    months_between,
    trunc,
    when,
)

from claimloom.benefits.courses import build_treatment_courses
from claimloom.benefits.medical import filter_approved_services
from claimloom.benefits.pharmacy import in_therapy_class, prior_auth_flags
from claimloom.benefits.schedule import (
    STANDARD_MEDICAL,
    STANDARD_PHARMACY,
    MedicalSchedule,
    PharmacySchedule,
)
from claimloom.functions.claims import is_service, all_not_null
from claimloom.functions.labs import is_hba1c, latest_result
from claimloom.functions.money import total
from claimloom.operators.enrollment import build_coverage_spans, spans_cover
from claimloom.operators.skew import join_parent
from claimloom.quality.adherence import aggregate_daily_supply
from claimloom.sources.storage import materialize


def find_prior_auth_renewals(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return the authorization periods in which a member filled a drug that requires prior authorization.

    The first period starts on the first such fill. Each later period with a fill required a renewal.
    """
    period_months = schedule.authorization_months
    member_drug_key = ("member_id", "drug_name")
    fill_date = col("fill_date")
    start_date = col("start")
    candidate_period = floor(
        months_between(trunc(fill_date, "month"), trunc(start_date, "month"))
        / period_months
    ).cast("int")
    period = candidate_period - (
        fill_date < add_months(start_date, candidate_period * period_months)
    ).cast("int")
    return (
        prior_auth_flags(
            fills.where(all_not_null("member_id", "fill_date")), formulary, schedule
        )
        .groupBy(*member_drug_key, "fill_date")
        .count()
        .withColumn(
            "start", F.min(fill_date).over(Window.partitionBy(*member_drug_key))
        )
        .groupBy(*member_drug_key, "start", period.alias("renewal_no"))
        .agg(F.sum("count").alias("fill_count"))
        .select(
            *member_drug_key,
            "renewal_no",
            add_months(start_date, col("renewal_no") * period_months).alias(
                "valid_from"
            ),
            date_sub(
                add_months(start_date, (col("renewal_no") + 1) * period_months), 1
            ).alias("valid_until"),
            "fill_count",
        )
    )


def glp1_continuation_check(
    fills: DataFrame,
    lab_results: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Find GLP-1 diabetes treatment courses that continued past the initial period and check for HbA1c improvement.

    A supply gap longer than the schedule allows starts a new course with its own initial period. The latest HbA1c
    on or before a course's first fill is compared with the latest after that fill and on or before
    ``continued_on``. The ``outcome`` is 'improved', 'not_improved', or 'not_tested' if either result is missing.
    """
    first_fill_date = col("first_fill_date")
    continued_on = col("continued_on")
    result_date = col("result_date")
    daily_supply = aggregate_daily_supply(
        fills, formulary.where(in_therapy_class("glp1")).select("drug_name"), date.max
    )
    continued_courses = materialize(
        build_treatment_courses(daily_supply, ["member_id"], schedule.glp1_max_gap_days)
        .withColumn(
            "first_fill_date",
            F.min("fill_date").over(Window.partitionBy("member_id", "course_no")),
        )
        .where(
            col("fill_date")
            >= add_months(first_fill_date, schedule.glp1_initial_months)
        )
        .groupBy("member_id", first_fill_date)
        .agg(F.min("fill_date").alias("continued_on"))
    )
    hba1c_results = (
        join_parent(lab_results.where(is_hba1c()), continued_courses, "member_id")
        .groupBy("member_id", first_fill_date)
        .agg(
            latest_result(result_date <= first_fill_date)["result_value"].alias(
                "baseline_hba1c"
            ),
            latest_result(
                (result_date > first_fill_date) & (result_date <= continued_on)
            )["result_value"].alias("follow_up_hba1c"),
        )
    )
    is_improved = (
        col("baseline_hba1c") - col("follow_up_hba1c") >= schedule.glp1_min_hba1c_drop
    )
    outcome = (
        when(is_improved, "improved")
        .when(~is_improved, "not_improved")
        .otherwise("not_tested")
    )
    return continued_courses.join(
        hba1c_results, ["member_id", "first_fill_date"], "left"
    ).withColumn("outcome", outcome)


def formulary_exceptions(fills: DataFrame, formulary: DataFrame) -> DataFrame:
    """Aggregate non-formulary fills by member and drug. These drugs are covered only by exception."""
    non_formulary_fills = join_parent(
        fills.where(all_not_null("member_id", "drug_name")),
        formulary,
        "drug_name",
        "left_anti",
    )
    return non_formulary_fills.groupBy("member_id", "drug_name").agg(
        count_distinct("rx_id").alias("fill_count"),
        total("paid_amt").alias("total_paid"),
        F.max("fill_date").alias("last_fill_date"),
    )


def audit_referrals(
    members: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Return specialist office visit dates for members whose plan requires referrals.

    Referrals come from primary care visits, so a date without a recent one is flagged ``likely_unreferred``.
    Providers with a primary care or exempt specialty on any row need no referral. For mental health, only the
    date of a member's first office visit is exempt.
    """
    specialty = col("specialty")
    exempt_specialties = (
        schedule.primary_care_specialties + schedule.referral_free_specialties
    )
    provider_flags = providers.groupBy("provider_id").agg(
        bool_or(specialty.isin(*schedule.primary_care_specialties)).alias(
            "primary_care"
        ),
        bool_and(~specialty.isin(*exempt_specialties)).alias("needs_referral"),
        bool_or(specialty.isin(*schedule.first_visit_free_specialties)).alias(
            "first_is_free"
        ),
    )
    needs_referral = col("needs_referral")
    is_first_visit_exempt = col("first_is_free")
    coverage = build_coverage_spans(
        members.where(col("plan_type").isin(*schedule.referral_plan_types))
    )
    service_date = col("service_date")
    last_pcp_date = col("last_primary_care_date")
    member_window = Window.partitionBy("member_id").orderBy(service_date)
    has_recent_pcp_visit = (
        datediff(service_date, last_pcp_date) <= schedule.referral_valid_days
    )
    return (
        join_parent(filter_approved_services(claims), provider_flags, "provider_id")
        .where(col("primary_care") | (needs_referral & is_service("Office Visit")))
        .groupBy("member_id", service_date)
        .agg(
            bool_or("primary_care").alias("primary_care"),
            bool_or(needs_referral & is_first_visit_exempt).alias("mental_health"),
            bool_or(needs_referral & ~is_first_visit_exempt).alias("other_specialist"),
        )
        .withColumn(
            "last_primary_care_date",
            F.max(when(col("primary_care"), service_date)).over(member_window),
        )
        .withColumn(
            "mental_health_visits", count_if("mental_health").over(member_window)
        )
        .where(
            col("other_specialist")
            | (col("mental_health") & (col("mental_health_visits") > 1))
        )
        .join(coverage, "member_id")
        .where(spans_cover(service_date))
        .select(
            "member_id",
            service_date,
            last_pcp_date,
            (~has_recent_pcp_visit.eqNullSafe(True)).alias("likely_unreferred"),
        )
    )
