"""The six standard cost and utilization reports, and the row counts that verify a load.

These reports follow SQL join semantics: a member or provider with two rows matches each of their
claims twice. Duplicate counts are applied as weights, so the join fan-out is never materialized.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    when,
)

from claimloom.functions.claims import (
    is_active,
    is_approved,
    is_in_network,
    is_service,
    all_not_null,
)
from claimloom.functions.dates import month_start, one_year_before
from claimloom.functions.money import (
    MONEY_TOTAL_TYPE,
    cents,
    divide_to_cents,
    cents_to_dollars,
    mean_to_cents,
    total,
)
from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.schemas import PLAN_TABLES
from claimloom.sources.tables import PlanTables


def top_conditions_by_cost(
    members: DataFrame, claims: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` chronic conditions by approved medical spend. 'None' is treated as a condition."""
    conditions = _count_duplicates(members, "member_id", "chronic_condition")
    approved = claims.where(is_approved()).select("member_id", "claim_id", "paid_amt")
    return (
        join_parent(approved, conditions, "member_id")
        .groupBy("chronic_condition")
        .agg(
            _weighted_paid_total().alias("total_paid_amt"),
            count_distinct("claim_id").alias("claim_count"),
            count_distinct("member_id").alias("member_count"),
        )
        .orderBy(*_desc_with_tiebreaks("total_paid_amt", "chronic_condition"))
        .limit(k)
    )


def pharmacy_spend_by_drug_class(fills: DataFrame) -> DataFrame:
    """Aggregate spend, fill count and mean cost per fill by drug class, highest spend first."""
    return (
        fills.groupBy("drug_class")
        .agg(
            *_pharmacy_spend_aggs(),
            mean_to_cents("paid_amt").alias("avg_cost_per_fill")
        )
        .orderBy(*_desc_with_tiebreaks("total_pharmacy_spend", "drug_class"))
    )


def members_without_preventive_visit(
    members: DataFrame, claims: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count active members with no preventive claim, of any status, since one year before ``as_of``."""
    is_recent_preventive = is_service("Preventive") & (
        col("service_date") >= one_year_before(as_of)
    )
    members_with_visit = (
        claims.where(is_recent_preventive).select("member_id").distinct()
    )
    active_members = members.where(is_active()).select("member_id").distinct()
    members_without_visit = active_members.join(
        members_with_visit, "member_id", "left_anti"
    )
    return members_without_visit.agg(
        count("*").alias("members_without_preventive_visit")
    )


def provider_avg_cost_by_specialty_in_network(
    providers: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute the mean paid per approved claim by specialty for in-network providers, highest first."""
    specialties = _count_duplicates(
        providers.where(is_in_network()), "provider_id", "specialty"
    )
    approved = claims.where(is_approved()).select("provider_id", "claim_id", "paid_amt")
    weighted_paid_count = F.sum(when(all_not_null("paid_amt"), col("copies")))
    return (
        join_parent(approved, specialties, "provider_id")
        .groupBy("specialty")
        .agg(
            divide_to_cents(_weighted_paid_total(), weighted_paid_count).alias(
                "avg_paid_per_claim"
            ),
            count_distinct("claim_id").alias("claim_count"),
            count_distinct("provider_id").alias("provider_count"),
        )
        .orderBy(*_desc_with_tiebreaks("avg_paid_per_claim", "specialty"))
    )


def monthly_pharmacy_trend(fills: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate spend and fill count by month since one year before ``as_of``. The first month may be partial."""
    return (
        fills.where(col("fill_date") >= one_year_before(as_of))
        .groupBy(month_start("fill_date").alias("month"))
        .agg(*_pharmacy_spend_aggs())
        .orderBy("month")
    )


def get_top_members_by_pharmacy_spend(
    members: DataFrame, fills: DataFrame, condition: str = "Diabetes", k: int = 10
) -> DataFrame:
    """Return the top ``k`` members by pharmacy spend among those with the given chronic condition."""
    cohort = members.where(col("chronic_condition") == condition)
    cohort_fills = join_parent(
        fills.select("member_id", "rx_id", "paid_amt"),
        cohort.select("member_id").distinct(),
        "member_id",
    )
    spend = cohort_fills.groupBy("member_id").agg(*_pharmacy_spend_aggs())
    return (
        _count_duplicates(cohort, "member_id", "name", "chronic_condition")
        .join(spend, "member_id")
        .withColumn(
            "total_pharmacy_spend",
            (col("total_pharmacy_spend") * col("copies")).cast(MONEY_TOTAL_TYPE),
        )
        .drop("copies")
        .orderBy(*_desc_with_tiebreaks("total_pharmacy_spend", "member_id", "name"))
        .limit(k)
    )


def table_row_counts(tables: PlanTables) -> DataFrame:
    """Count the rows in each of the four plan tables, labelled by uppercase table name."""
    return union_all(
        tables[spec.name].agg(
            lit(spec.name.upper()).alias("tbl"), count("*").alias("row_count")
        )
        for spec in PLAN_TABLES
    )


def _count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def _weighted_paid_total() -> Column:
    return cents_to_dollars(F.sum(cents("paid_amt") * col("copies")))


def _pharmacy_spend_aggs() -> list[Column]:
    return [
        total("paid_amt").alias("total_pharmacy_spend"),
        count_distinct("rx_id").alias("fill_count"),
    ]


def _desc_with_tiebreaks(sort_column: str, *tiebreaks: str) -> list[Column]:
    return [desc_nulls_last(sort_column), *map(asc_nulls_last, tiebreaks)]
