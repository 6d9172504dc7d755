"""Loading, storing and exporting the plan tables.

These jobs write under ``destination``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.analytics import standard_reports
from claimloom.ingest import loading, monthly
from claimloom.ingest.upsert import UpsertTable
from claimloom.operators.frames import union_all
from claimloom.plans.periods import AS_OF
from claimloom.schemas import (
    MEDICAL_CLAIMS,
    MEMBERS,
    PHARMACY_CLAIMS,
    PLAN_TABLES,
    PROVIDERS,
    TableSpec,
)
from claimloom.search.passages import to_document_files
from claimloom.session import run_concurrently
from claimloom.sources.csv_export import CsvExport
from claimloom.sources.stage import Stage, explode_lines
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables
from claimloom.sources.warehouse import Warehouse


def setup_and_load_tables(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom",
) -> DataFrame:
    """Set up the plan database: stage every delivery, load the four typed tables and count their rows.

    Invalid lines are quarantined with a reason. Rerunning replaces the tables, even after an interrupted run.
    """
    staged_files = PlanTables.from_folder(spark, data_dir).staged_files
    warehouse = Warehouse(resolve_output_folder(spark, destination, "setup"), namespace)
    stage = loading.stage_deliveries(
        warehouse, loading.get_deliveries(staged_files, *PLAN_TABLES)
    )
    return loading.count_loaded_rows(
        loading.load_plan_tables(warehouse, lambda spec: (stage / spec.name).lines())
    )


def load_rejects(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_deliveries",
) -> DataFrame:
    """Validate all deliveries without loading them, and quarantine every line that a load would reject."""
    staged_files = PlanTables.from_folder(spark, data_dir).staged_files
    warehouse = Warehouse(
        resolve_output_folder(spark, destination, "rejects"), namespace
    )
    return warehouse.replace_table("quarantine", loading.rejected_lines(staged_files))


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt for each delivery's sender with the accepted line count and the first rejection reason."""
    return loading.build_delivery_receipts(
        PlanTables.from_folder(spark, data_dir).staged_files
    )


def load_members(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_deliveries",
) -> DataFrame:
    """Load the member deliveries into a typed table, recording each row's source file and line."""
    return _load_table(spark, data_dir, MEMBERS, destination, namespace)


def load_medical_claims(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_deliveries",
) -> DataFrame:
    """Load the medical claim deliveries into a typed table, recording each row's source file and line."""
    return _load_table(spark, data_dir, MEDICAL_CLAIMS, destination, namespace)


def load_pharmacy_claims(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_deliveries",
) -> DataFrame:
    """Load the pharmacy deliveries into a typed table, recording each row's source file and line."""
    return _load_table(spark, data_dir, PHARMACY_CLAIMS, destination, namespace)


def load_providers(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_deliveries",
) -> DataFrame:
    """Load the provider deliveries into a typed table, recording each row's source file and line."""
    return _load_table(spark, data_dir, PROVIDERS, destination, namespace)


def upsert_claim_deliveries(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert delivered claims into a stored copy of the claims table, and return that table.

    The copy is created on the first run for a destination. Later runs validate and write only new deliveries.
    """
    tables = PlanTables.from_folder(spark, data_dir)
    target = UpsertTable(
        resolve_output_folder(spark, destination, "upsert"), MEDICAL_CLAIMS
    )
    target.start_from(tables.medical_claims)
    target.apply(
        explode_lines(
            target.pending(loading.get_deliveries(tables.staged_files, MEDICAL_CLAIMS))
        )
    )
    return target.rows()


def publish_claims_by_month(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_published",
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Overwrite the claims table partitioned by service month, and return its trailing-year totals."""
    warehouse = Warehouse(
        resolve_output_folder(spark, destination, "publish"), namespace
    )
    published = monthly.publish_by_month(
        warehouse, PlanTables.from_folder(spark, data_dir).medical_claims
    )
    return monthly.compute_trailing_year_totals(published, as_of)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four plan tables, to verify a load or a generation run."""
    return standard_reports.table_row_counts(PlanTables.from_folder(spark, data_dir))


def export_tables_csv(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the four plan tables as CSV, overwriting any earlier export, then read back and summarize the files."""
    root = resolve_output_folder(spark, destination, "export")
    return CsvExport.overwrite(
        root, PlanTables.from_folder(spark, data_dir), single_file=single_file
    ).summary()


def providers_csv_round_trip(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export and reload the provider directory, to show what a CSV round trip preserves."""
    root = resolve_output_folder(spark, destination, "export")
    return CsvExport.overwrite(
        root, PlanTables.from_folder(spark, data_dir), [PROVIDERS]
    ).load(PROVIDERS)


def stage_file_inventory(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Replace the data and document stages, and list their files with size and checksum."""
    tables = PlanTables.from_folder(spark, data_dir)
    root = resolve_output_folder(spark, destination, "stages")
    contents = {
        "data": loading.get_deliveries(tables.staged_files),
        "documents": to_document_files(tables.policy_docs),
    }

    def stage_and_list_files(name: str) -> DataFrame:
        return (
            Stage.replace(root / name, contents[name])
            .inventory()
            .select(lit(name).alias("stage"), "*")
        )

    return union_all(run_concurrently(spark, stage_and_list_files, contents))


def _load_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    destination: str | None,
    namespace: str,
) -> DataFrame:
    warehouse = Warehouse(resolve_output_folder(spark, destination, "load"), namespace)
    deliveries = loading.get_deliveries(
        PlanTables.from_folder(spark, data_dir).staged_files, spec
    )
    stage = loading.stage_deliveries(warehouse, deliveries) / spec.name
    return loading.load_table(warehouse, spec, stage.lines(), with_origin=True).rows
