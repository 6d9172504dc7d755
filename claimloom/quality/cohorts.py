"""Components of quality measure denominators and numerators, exposed as standalone reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    inline,
    last_day,
    lit,
    struct,
)

from claimloom.functions.claims import all_not_null
from claimloom.functions.dates import age_at_year_end
from claimloom.functions.labs import is_complete_result, latest_result
from claimloom.operators.code_sets import CodeSets
from claimloom.operators.enrollment import months_enrolled

COHORT_CODE_SETS = (
    "diabetes",
    "hypertension",
    "cardiovascular_disease",
    "colorectal_exclusion",
    "mastectomy",
)


def measure_eligibility(members: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each member's age and number of fully enrolled months in each measurement year."""
    yearly_enrollment = (
        struct(lit(year).alias("year"), months_enrolled(year).alias("months"))
        for year in years
    )
    return (
        members.groupBy("member_id")
        .agg(F.min("dob").alias("dob"), array(*yearly_enrollment).alias("years"))
        .select("member_id", "dob", inline("years"))
        .select(
            "member_id",
            col("year").alias("measurement_year"),
            age_at_year_end(col("year")).alias("age"),
            col("months").alias("months_enrolled"),
            (col("months") == 12).alias("full_year"),
            (col("months") >= 11).alias("eleven_months"),
        )
    )


def code_set_cohort(
    members: DataFrame,
    claims: DataFrame,
    code_sets: DataFrame,
    as_of: date,
    set_names: Sequence[str] = COHORT_CODE_SETS,
) -> DataFrame:
    """Return the known members with a claim of any status in each code set on or before ``as_of``."""
    return (
        CodeSets(code_sets)
        .per_set(claims.where(col("service_date") <= as_of), set_names)
        .groupBy("set_name", "member_id")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            count_distinct("claim_id").alias("claim_count"),
        )
        .join(members.select("member_id").distinct(), "member_id")
        .select("set_name", "member_id", "first_date", "last_date", "claim_count")
    )


def lookback_evidence(
    claims: DataFrame, code_sets: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest service date and service day count per member and code set with a lookback period.

    The period starts after the last day of the month ``lookback_months`` before ``as_of`` and ends on ``as_of``.
    """
    claims_to_date = claims.where(
        all_not_null("member_id") & (col("service_date") <= as_of)
    )
    return (
        CodeSets(code_sets)
        .per_lookback(claims_to_date)
        .where(
            col("service_date")
            > last_day(add_months(lit(as_of), -col("lookback_months")))
        )
        .groupBy("member_id", "set_name")
        .agg(
            F.max("service_date").alias("last_service_date"),
            count_distinct("service_date").alias("service_days"),
        )
    )


def get_latest_lab_results(lab_results: DataFrame) -> DataFrame:
    """Return the latest lab result and the result count per member, test and year."""
    group_cols = ("member_id", "test_name", "result_year")
    return (
        lab_results.where(is_complete_result())
        .withColumn("result_year", F.year("result_date"))
        .distinct()
        .groupBy(*group_cols)
        .agg(latest_result().alias("latest"), count("*").alias("result_count"))
        .select(
            *group_cols,
            "latest.result_id",
            "latest.result_date",
            "latest.result_value",
            "result_count"
        )
    )
