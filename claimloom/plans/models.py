"""Risk scoring and segmentation jobs. Each trains and applies its model in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import year_start
from claimloom.ml import outreach, risk, segments
from claimloom.plans.periods import MEASUREMENT_YEAR, SCORING_START
from claimloom.quality.gaps import care_gaps
from claimloom.quality.measures import member_outcomes
from claimloom.sources.tables import PlanTables


def claim_denial_risk(
    spark: SparkSession, data_dir: str, since: date = SCORING_START
) -> DataFrame:
    """Predict each recent claim's denial probability, to estimate how much pending cost will be approved."""
    tables = PlanTables.from_folder(spark, data_dir)
    return risk.claim_denial_risk(
        tables.medical_claims, tables.members, tables.providers, since
    )


def member_cost_risk(
    spark: SparkSession,
    data_dir: str,
    year: int = MEASUREMENT_YEAR,
    threshold: int = 10_000,
) -> DataFrame:
    """Predict from earlier years which members will be high-cost in ``year``, for care management."""
    tables = PlanTables.from_folder(spark, data_dir)
    return risk.member_cost_risk(
        tables.members, tables.medical_claims, tables.pharmacy_claims, year, threshold
    )


def outreach_response_score(
    spark: SparkSession, data_dir: str, since: date = SCORING_START
) -> DataFrame:
    """Train on past outreach and predict the response probability of each recent contact."""
    tables = PlanTables.from_folder(spark, data_dir)
    scored = outreach.predict_responses(
        tables.outreach_contacts, tables.members, tables.medical_claims, since
    )
    return scored.select("contact_id", "member_id", "score")


def outreach_contact_plan(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Rank outreach channels, each with its best topic, for every member with open care gaps at year end."""
    tables = PlanTables.from_folder(spark, data_dir)
    gaps = care_gaps(member_outcomes(tables, year))
    as_of = year_start(year + 1)
    return outreach.build_contact_plan(
        gaps, tables.outreach_contacts, tables.members, tables.medical_claims, as_of
    )


def member_segments(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR, k: int = 5
) -> DataFrame:
    """Cluster members into segments with similar medical and pharmacy utilization."""
    tables = PlanTables.from_folder(spark, data_dir)
    utilization = segments.compute_yearly_utilization(
        tables.members, tables.medical_claims, tables.pharmacy_claims, year
    )
    return segments.member_segments(utilization, k)
