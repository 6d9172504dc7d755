"""Reports on cost, utilization, providers and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import (
    attribution,
    audits,
    cost,
    network,
    providers,
    sketches,
    standard_reports,
    trend,
)
from claimloom.functions.dates import year_end, year_start
from claimloom.plans.periods import AS_OF, FIRST_YEAR, MEASUREMENT_YEAR
from claimloom.sources.tables import PlanTables


def top_conditions_by_cost(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank the chronic conditions with the highest approved medical spend."""
    tables = PlanTables.from_folder(spark, data_dir)
    return standard_reports.top_conditions_by_cost(
        tables.members, tables.medical_claims, k
    )


def pharmacy_spend_by_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drug classes by pharmacy spend."""
    return standard_reports.pharmacy_spend_by_drug_class(
        PlanTables.from_folder(spark, data_dir).pharmacy_claims
    )


def members_without_preventive_visit(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Count the active members who had no preventive visit in the last twelve months."""
    tables = PlanTables.from_folder(spark, data_dir)
    return standard_reports.members_without_preventive_visit(
        tables.members, tables.medical_claims, as_of
    )


def provider_avg_cost_by_specialty_in_network(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the average approved claim cost by specialty for in-network providers."""
    tables = PlanTables.from_folder(spark, data_dir)
    return standard_reports.provider_avg_cost_by_specialty_in_network(
        tables.providers, tables.medical_claims
    )


def monthly_pharmacy_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Aggregate pharmacy spend and fills by month for the last twelve months."""
    return standard_reports.monthly_pharmacy_trend(
        PlanTables.from_folder(spark, data_dir).pharmacy_claims, as_of
    )


def diabetes_members_top_pharmacy_spend(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the members flagged with diabetes who have the highest pharmacy spend."""
    tables = PlanTables.from_folder(spark, data_dir)
    return standard_reports.get_top_members_by_pharmacy_spend(
        tables.members, tables.pharmacy_claims, "Diabetes", k
    )


def member_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per member with demographics, medical totals and pharmacy totals."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cost.member_360(
        tables.members, tables.medical_claims, tables.pharmacy_claims
    )


def cost_per_member_month(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = MEASUREMENT_YEAR,
) -> DataFrame:
    """Compute each plan's cost of care per member per month (PMPM)."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cost.cost_per_member_month(
        tables.members,
        tables.medical_claims,
        tables.pharmacy_claims,
        first_year,
        last_year,
    )


def cost_of_care_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cost of care cube over year, care setting and chronic condition."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cost.cost_of_care_cube(
        tables.members, tables.medical_claims, tables.pharmacy_claims
    )


def spend_concentration(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Rank all members by annual cost to show the highest-cost members' share of total spend."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cost.spend_concentration(
        tables.members, tables.medical_claims, tables.pharmacy_claims, year
    )


def cost_trend_drivers(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Decompose the annual change in cost per member into utilization, price and mix, by setting and drug class."""
    tables = PlanTables.from_folder(spark, data_dir)
    return trend.cost_trend_drivers(
        tables.members, tables.medical_claims, tables.pharmacy_claims, year
    )


def pcp_attribution(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MEASUREMENT_YEAR - 1,
    last_year: int = MEASUREMENT_YEAR,
) -> DataFrame:
    """Attribute each member to their most frequently visited primary care provider."""
    tables = PlanTables.from_folder(spark, data_dir)
    period = (year_start(first_year), year_end(last_year))
    return attribution.pcp_attribution(
        tables.members, tables.medical_claims, tables.providers, *period
    )


def provider_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every provider's claims, denials, patients, payments and prescriptions."""
    tables = PlanTables.from_folder(spark, data_dir)
    return providers.compute_provider_utilization(
        tables.providers, tables.medical_claims, tables.pharmacy_claims
    )


def provider_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's cost and volume with peers of the same specialty."""
    tables = PlanTables.from_folder(spark, data_dir)
    return providers.provider_efficiency(tables.providers, tables.medical_claims)


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster directory IDs that likely refer to the same provider (entity resolution)."""
    return network.provider_identity_clusters(
        PlanTables.from_folder(spark, data_dir).providers
    )


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's centrality in the patient flow graph."""
    tables = PlanTables.from_folder(spark, data_dir)
    return network.provider_flow_rank(tables.providers, tables.medical_claims)


def claim_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with inconsistent amounts or an unknown status or service type."""
    return audits.audit_claim_values(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )


def claims_outside_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims and fills dated outside the member's enrollment, with the amounts at risk."""
    tables = PlanTables.from_folder(spark, data_dir)
    return audits.claims_outside_enrollment(
        tables.members, tables.medical_claims, tables.pharmacy_claims
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were approved more than once under different claim IDs."""
    return audits.duplicate_billing(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )


def approx_distinct_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients, providers and claims by service type, per month and over all time."""
    return sketches.distinct_utilization(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )


def approx_paid_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of the amount paid per procedure."""
    return sketches.paid_percentiles(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the providers, diagnoses and procedures that each account for at least 1% of all claim rows."""
    return sketches.frequent_values(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )
