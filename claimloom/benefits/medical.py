"""Medical benefit rules for approved claims: copays, visit limits and authorization thresholds.

Claims are reduced to one row per member and day before any window function is applied, so window
partition size is bounded by the number of days rather than the number of claims.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_set,
    date_sub,
    exists,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    when,
    year,
)

from claimloom.benefits.schedule import (
    STANDARD_MEDICAL,
    MedicalSchedule,
    PreventiveService,
)
from claimloom.functions.claims import (
    is_approved,
    is_in_network,
    is_service,
    all_not_null,
)
from claimloom.functions.lookup import lookup
from claimloom.functions.money import MONEY_TOTAL_TYPE, amount_or_zero
from claimloom.operators.code_sets import CodeSets
from claimloom.operators.skew import join_parent
from claimloom.schemas import MONEY


def filter_approved_services(claims: DataFrame) -> DataFrame:
    """Return approved claims with a non-null member ID and service date."""
    return claims.where(is_approved() & all_not_null("member_id", "service_date"))


def with_provider_flags(
    claims: DataFrame, providers: DataFrame, schedule: MedicalSchedule
) -> DataFrame:
    """Add ``in_network`` and ``is_specialist``. Each is true if it holds for any row of the claim's provider."""
    provider_flags = providers.groupBy("provider_id").agg(
        bool_or(is_in_network()).alias("in_network"),
        bool_or(~col("specialty").isin(*schedule.primary_care_specialties)).alias(
            "is_specialist"
        ),
    )
    joined = join_parent(claims, provider_flags, "provider_id", "left", by_rows=True)
    return joined.fillna(False, ["in_network", "is_specialist"])


def compute_claim_copays(
    claims: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Return the benefit and copay for each approved claim. Duplicate rows represent the same visit.

    Each claim is assigned the first matching benefit. Claims with no matching benefit are excluded.
    """
    is_copay_service = col("service_type").isin("ER", "Preventive", "Office Visit")
    copay_code_sets = ["mental_health_visit", "physical_therapy"]
    flagged = CodeSets(code_sets).matching(
        filter_approved_services(claims), copay_code_sets, or_where=is_copay_service
    )
    benefit = (
        when(is_service("ER"), "emergency")
        .when(is_service("Preventive") & col("in_network"), "preventive")
        .when(col("mental_health_visit"), "mental_health")
        .when(col("physical_therapy"), "physical_therapy")
        .when(is_service("Office Visit") & col("is_specialist"), "specialist")
    )
    return (
        with_provider_flags(flagged, providers, schedule)
        .select(
            "member_id",
            "service_date",
            "provider_id",
            benefit.alias("benefit"),
            "in_network",
        )
        .where(all_not_null("benefit"))
        .withColumn("copay", lookup("benefit", schedule.copays).cast(MONEY))
    )


def visit_cost_share(
    claims: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Return the benefit and copay for each visit, before waivers and the annual out-of-pocket maximum."""
    return compute_claim_copays(claims, providers, code_sets, schedule).distinct()


def get_therapy_claims(
    claims: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Return the member, therapy type and date of each approved therapy claim. Duplicate rows are the same visit."""
    therapy_claims = CodeSets(code_sets).per_set(
        filter_approved_services(claims), schedule.therapy_types
    )
    return therapy_claims.select(
        "member_id", col("set_name").alias("therapy_type"), "service_date"
    )


def flag_therapy_visit_limits(
    claims: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Number visits per member, therapy type and year; flag those over the authorization threshold or visit limit."""
    year_window = Window.partitionBy(
        "member_id", "therapy_type", year("service_date")
    ).orderBy("service_date")
    return (
        get_therapy_claims(claims, code_sets, schedule)
        .distinct()
        .withColumn("visit_no", row_number().over(year_window))
        .withColumn(
            "needs_authorization",
            col("visit_no") > schedule.therapy_visits_without_authorization,
        )
        .withColumn("over_limit", col("visit_no") > schedule.therapy_visit_limit)
    )


def get_emergency_events(
    claims: DataFrame, schedule: MedicalSchedule = STANDARD_MEDICAL
) -> DataFrame:
    """Return inpatient claims and approved ER visits as (member_id, day, admission_date).

    ``admission_date`` is null for ER visits. Each admission is exploded into one row per day of its waiver
    period, which replaces a range join between visits and admissions with a single group-by on member and day.
    """
    is_admission = is_service("Inpatient")
    waiver_dates = array(
        *(
            date_sub("service_date", days)
            for days in range(schedule.admission_within_days + 1)
        )
    )
    return claims.where(
        all_not_null("member_id", "service_date")
        & (is_admission | is_approved() & is_service("ER"))
    ).select(
        "member_id",
        explode(
            when(is_admission, waiver_dates).otherwise(array("service_date"))
        ).alias("day"),
        when(is_admission, col("service_date")).alias("admission_date"),
    )


def er_admission_waiver(
    claims: DataFrame, schedule: MedicalSchedule = STANDARD_MEDICAL
) -> DataFrame:
    """Return each ER visit with its copay, waived if there is an inpatient claim on the same or the next day."""
    has_admission = all_not_null("admission_date")
    return (
        get_emergency_events(claims, schedule)
        .groupBy("member_id", "day")
        .agg(
            bool_or(~has_admission).alias("visited"),
            F.min("admission_date").alias("admission_date"),
        )
        .where("visited")
        .select(
            "member_id",
            col("day").alias("service_date"),
            "admission_date",
            has_admission.alias("waived"),
            when(has_admission, 0)
            .otherwise(schedule.copays["emergency"])
            .cast(MONEY)
            .alias("copay"),
        )
    )


def flag_equipment_cost_auth(
    claims: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Compute daily and cumulative allowed cost per member and equipment item; flag costs needing authorization."""
    item_keys = ("member_id", "procedure_code")
    cumulative_window = Window.partitionBy(*item_keys).orderBy("service_date")
    return (
        CodeSets(code_sets)
        .matching(
            filter_approved_services(claims).where(all_not_null("procedure_code")),
            ["equipment"],
        )
        .distinct()
        .groupBy(*item_keys, "service_date")
        .agg(amount_or_zero(F.sum("allowed_amt")).alias("day_cost"))
        .withColumn(
            "cumulative_cost",
            F.sum("day_cost").over(cumulative_window).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn(
            "needs_authorization",
            greatest("day_cost", "cumulative_cost")
            > schedule.equipment_authorization_above,
        )
    )


def preventive_frequency_audit(
    members: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Check each day's preventive services against the age, gender, network and frequency rules for free coverage."""
    services = schedule.preventive_services
    preventive = CodeSets(code_sets).per_set(
        filter_approved_services(claims), [service.set_name for service in services]
    )
    window = Window.partitionBy("member_id", "set_name").orderBy("service_date")
    daily_services = (
        with_provider_flags(preventive, providers, schedule)
        .groupBy("member_id", "set_name", "service_date")
        .agg(bool_or("in_network").alias("in_network"))
        .withColumn("previous_date", lag("service_date").over(window))
    )
    # Keep only birth years and the genders referenced by a rule, to bound the size of each member's collected set.
    gender = when(
        col("gender").isin([service.gender for service in services if service.gender]),
        col("gender"),
    )
    demographics = members.groupBy("member_id").agg(
        collect_set(
            struct(year("dob").alias("birth_year"), gender.alias("gender"))
        ).alias("identities")
    )

    def check_per_service(predicate: Callable[[PreventiveService], Column]) -> Column:
        return lookup(
            "set_name", {service.set_name: predicate(service) for service in services}
        ).eqNullSafe(True)

    return daily_services.join(demographics, "member_id", "left").select(
        "member_id",
        "set_name",
        "service_date",
        check_per_service(_is_eligible).alias("eligible"),
        "in_network",
        "previous_date",
        check_per_service(_is_too_soon).alias("too_soon"),
    )


def _is_eligible(service: PreventiveService) -> Column:
    def meets_criteria(member: Column) -> Column:
        age = year("service_date") - member["birth_year"]
        condition = lit(True)
        if service.min_age is not None:
            condition &= age >= service.min_age
        if service.max_age is not None:
            condition &= age <= service.max_age
        if service.gender is not None:
            condition &= member["gender"] == service.gender
        return condition

    return exists("identities", meets_criteria)


def _is_too_soon(service: PreventiveService) -> Column:
    if service.every_years == 1:
        return year("previous_date") == year("service_date")
    return col("service_date") < add_months("previous_date", 12 * service.every_years)
