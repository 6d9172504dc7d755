"""Streaming jobs that incrementally update stored tables.

Each job processes the available data and returns its output table. Rerunning it with the same ``destination``
resumes from its checkpoint. To run a job continuously, call ``start`` on its class in ``claimloom.streaming``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.ingest.loading import get_deliveries
from claimloom.plans.periods import AS_OF
from claimloom.schemas import PHARMACY_CLAIMS
from claimloom.sources.stage import Stage
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables
from claimloom.streaming import claims, files, labs
from claimloom.streaming.base import (
    FILES_PER_BATCH,
    count_source_rows,
    read_table_stream,
)


def stream_pharmacy_file_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest each pharmacy delivery file exactly once as it lands in the staging folder."""
    folder = resolve_output_folder(spark, destination, "pharmacy-load")
    stage = Stage(folder / "stage")
    stage.add(
        get_deliveries(
            PlanTables.from_folder(spark, data_dir).staged_files, PHARMACY_CLAIMS
        )
    )
    return files.DeliveryLoad(folder, PHARMACY_CLAIMS).catch_up(
        stage.arriving_texts(FILES_PER_BATCH)
    )


def stream_claim_dedup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate the claims stream by dropping re-sent rows."""
    job = claims.DistinctClaims(
        resolve_output_folder(spark, destination, "distinct-claims")
    )
    return job.catch_up(
        read_table_stream(spark, data_dir, "medical_claims"),
        count_source_rows(spark, data_dir, "medical_claims"),
    )


def stream_monthly_medical_cost(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally aggregate monthly medical cost by service type and status, including late-arriving claims."""
    job = claims.MonthlyMedicalCost(
        resolve_output_folder(spark, destination, "monthly-cost")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "medical_claims"))


def stream_preventive_gaps(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Maintain a rolling list of active members without a preventive visit, closing gaps as claims arrive."""
    members = PlanTables.from_folder(spark, data_dir).members
    job = claims.PreventiveGaps(
        resolve_output_folder(spark, destination, "preventive-gaps"), members, as_of
    )
    return job.catch_up(read_table_stream(spark, data_dir, "medical_claims"))


def stream_therapy_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Emit an alert when a member reaches the therapy authorization threshold or exceeds the annual limit."""
    code_sets = PlanTables.from_folder(spark, data_dir).code_sets
    job = claims.TherapyAlerts(
        resolve_output_folder(spark, destination, "therapy-alerts"), code_sets
    )
    return job.catch_up(read_table_stream(spark, data_dir, "medical_claims"))


def stream_er_admissions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Match emergency visits to hospital admissions as either claim arrives, so the copay can be waived."""
    job = claims.EmergencyAdmissions(
        resolve_output_folder(spark, destination, "er-admissions")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "medical_claims"))


def stream_hba1c_control(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Track each member's latest HbA1c result from the lab stream and flag poor control."""
    job = labs.Hba1cControl(resolve_output_folder(spark, destination, "hba1c-control"))
    return job.catch_up(read_table_stream(spark, data_dir, "lab_results"))


def stream_policy_index(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Keep the search index and its term statistics current as new policy documents arrive."""
    job = files.PolicyIndexing(
        resolve_output_folder(spark, destination, "policy-index")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "policy_docs"))
