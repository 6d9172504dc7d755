"""Predefined queries against the metrics model, and model-wide checks."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import one_year_before, year_end, year_start
from claimloom.metrics import (
    HEALTH_PLAN,
    Between,
    Has,
    HasNo,
    Metrics,
    Model,
    model_file,
    profile,
    verified,
)
from claimloom.metrics.health_plan import APPROVED_PAID_AMOUNT
from claimloom.plans.periods import AS_OF, MEASUREMENT_YEAR
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables


def member_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and active members by plan type, condition, gender and smoking status."""
    return _load_metrics(spark, data_dir).query(
        ["member_count", "active_member_count"],
        by=["plan_type", "chronic_condition", "gender", "smoker_ind"],
    )


def medical_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the billed, allowed and paid amounts and count the claims by service type and diagnosis."""
    amounts = [
        "total_billed_amount",
        "total_allowed_amount",
        "total_paid_amount",
        "approved_paid_amount",
    ]
    return _load_metrics(
        spark, data_dir, HEALTH_PLAN.extended("medical_claims", APPROVED_PAID_AMOUNT)
    ).query(
        [*amounts, "claim_count", "avg_paid_per_claim"],
        by=["service_type", "icd10_code"],
    )


def pharmacy_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, fill count, average days supply and average cost for each drug."""
    return _load_metrics(spark, data_dir).query(
        [
            "total_pharmacy_spend",
            "rx_count",
            "avg_days_supply",
            "avg_pharmacy_cost_per_fill",
        ],
        by=["drug_class", "drug_name"],
    )


def provider_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers and average their benchmark cost by market, specialty and network status."""
    return _load_metrics(spark, data_dir).query(
        ["provider_count", "avg_cost_benchmark"],
        by=["location", "specialty", "network_status"],
    )


def metric_across_relationships(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Aggregate a year's approved in-network claims by member plan type and provider specialty."""
    return _load_metrics(spark, data_dir).query(
        [
            "total_paid_amount",
            "total_allowed_amount",
            "claim_count",
            "avg_paid_per_claim",
        ],
        by=["plan_type", "specialty"],
        where={
            "claim_status": "Approved",
            "service_date": _year_filter(year),
            "network_status": "In-Network",
        },
    )


def metric_multi_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare medical and pharmacy measures by plan type and condition."""
    return _load_metrics(spark, data_dir).query(
        [
            "member_count",
            "total_paid_amount",
            "claim_count",
            "total_pharmacy_spend",
            "rx_count",
        ],
        by=["plan_type", "chronic_condition"],
    )


def metric_parent_by_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member and provider measures by service type and claim status, without fan-out from their claims."""
    return _load_metrics(spark, data_dir).query(
        ["member_count", "active_member_count", "provider_count", "avg_cost_benchmark"],
        by=["service_type", "claim_status"],
    )


def metric_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly member, provider and claim counts and paid amounts for approved claims."""
    return _load_metrics(spark, data_dir).query(
        ["member_count", "provider_count", "claim_count", "total_paid_amount"],
        by=["service_date:quarter"],
        where={"claim_status": "Approved"},
        order_by=["service_date_quarter"],
    )


def metric_cohort_request(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Compute total cost by plan type for active members on diabetes drugs with no recent preventive care."""
    preventive_filter = {
        "service_type": "Preventive",
        "service_date": Between(one_year_before(as_of)),
    }
    return _load_metrics(spark, data_dir).query(
        ["number of members", "paid amount", "billed amount", "drug spend"],
        by=["plan_type"],
        where={"enrollment_end": None},
        having=[
            Has("members", "pharmacy_claims", {"drug_class": "Diabetes"}),
            HasNo("members", "medical_claims", preventive_filter),
        ],
    )


def run_model_file(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    destination: str | None = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Validate a model file against the tables, stage it, and return every result cell of its verified queries.

    A model that fails validation is rejected, and the previously staged model remains active.
    """
    path = Path(model) if model else model_file.HEALTH_PLAN_FILE
    tables = PlanTables.from_folder(spark, data_dir)
    text = path.read_text(encoding="utf-8")
    root = resolve_output_folder(spark, destination, "models")
    Metrics(tables, model_file.parse_model(path.name, text), as_of).validate()
    model_file.stage_model(root, path.name, text)
    return verified.build_report_cells(
        Metrics(tables, model_file.load_staged_model(root), as_of)
    )


def member_claim_view(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Left join members to their medical claims for one year, using business column names."""
    member_cols = [
        "member_id",
        "member_name",
        "date_of_birth",
        "gender",
        "plan_type",
        "chronic_condition",
    ]
    claim_cols = [
        "claim_id",
        "service_date",
        "icd10_code",
        "procedure_code",
        "claim_status",
        "service_type",
    ]
    return _load_metrics(spark, data_dir).rows(
        member_cols + claim_cols, where={"service_date": _year_filter(year)}
    )


def member_fill_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join active members to their pharmacy fills, using business column names."""
    member_cols = ["member_id", "member_name", "plan_name", "pcp"]
    fill_cols = [
        "rx_id",
        "drug_name",
        "ndc_code",
        "drug_class",
        "fill_date",
        "days_supply",
    ]
    return _load_metrics(spark, data_dir).rows(
        member_cols + fill_cols, where={"enrollment_end": None}
    )


def provider_claim_view(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Left join providers to the claims they billed in one year, using business column names."""
    provider_cols = [
        "provider_id",
        "provider_name",
        "npi",
        "specialty",
        "network_status",
        "location",
    ]
    claim_cols = [
        "claim_id",
        "service_date",
        "procedure_code",
        "claim_status",
        "service_type",
    ]
    return _load_metrics(spark, data_dir).rows(
        provider_cols + claim_cols, where={"service_date": _year_filter(year)}
    )


def metric_by_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each business term to a measure and compute it, or report that the term is ambiguous."""
    tables = PlanTables.from_folder(spark, data_dir)
    return profile.compute_metric_by_synonym(Metrics(tables), tables.measure_terms)


def dimension_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Profile every dimension of the model: its most frequent values and its cardinality."""
    return profile.dimension_values(_load_metrics(spark, data_dir), k)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the model's unenforced keys and relationships for nulls, duplicates and orphans."""
    return profile.key_audit(_load_metrics(spark, data_dir))


def _year_filter(year: int) -> Between:
    return Between(year_start(year), year_end(year))


def _load_metrics(
    spark: SparkSession, data_dir: str, model: Model = HEALTH_PLAN
) -> Metrics:
    return Metrics(PlanTables.from_folder(spark, data_dir), model)
