"""Claims-based primary care provider (PCP) attribution. ``members.pcp`` is only a display name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, struct, unix_date

from claimloom.benefits.schedule import STANDARD_MEDICAL, MedicalSchedule
from claimloom.functions.claims import is_approved, all_not_null
from claimloom.operators.skew import colocate, join_parent


def pcp_attribution(
    members: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    start_date: date,
    end_date: date,
    schedule: MedicalSchedule = STANDARD_MEDICAL,
) -> DataFrame:
    """Attribute each member to their most visited PCP in the period, or to null if they have no visits.

    A visit is a distinct service date with an approved office or preventive claim from a provider with a primary
    care specialty on any row. Ties are broken by the latest visit, then by the smallest provider ID.
    """
    primary_care = providers.where(
        col("specialty").isin(*schedule.primary_care_specialties)
    ).select("provider_id")
    in_period = col("service_date").between(start_date, end_date)
    is_visit = (
        is_approved()
        & col("service_type").isin("Office Visit", "Preventive")
        & all_not_null("member_id")
    )
    visit_claims = claims.where(is_visit & in_period).select(
        "member_id", "provider_id", "service_date"
    )
    pcp_visits = join_parent(visit_claims, primary_care, "provider_id", "left_semi")
    sort_key = struct(-col("visit_count"), -unix_date("last_visit_date"), "provider_id")
    attributed = (
        colocate(pcp_visits, "member_id", keys_of=visit_claims)
        .groupBy("member_id", "provider_id")
        .agg(
            count_distinct("service_date").alias("visit_count"),
            F.max("service_date").alias("last_visit_date"),
        )
        .groupBy("member_id")
        .agg(
            min_by(
                struct("provider_id", "visit_count", "last_visit_date"), sort_key
            ).alias("usual"),
            F.sum("visit_count").alias("total_visits"),
        )
        .select("member_id", "usual.*", "total_visits")
    )
    all_members = (
        members.select("member_id").distinct().join(attributed, "member_id", "left")
    )
    return all_members.fillna(0, ["visit_count", "total_visits"])
