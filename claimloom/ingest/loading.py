"""Load delivered CSV files into typed tables. Invalid lines are quarantined and never fail the load."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.ingest.validation import (
    ORIGIN_COLUMNS,
    REJECT_COLUMNS,
    validate_lines,
    with_reject_reasons,
)
from claimloom.operators.frames import union_all
from claimloom.schemas import PLAN_TABLES, TableSpec
from claimloom.session import run_concurrently
from claimloom.sources.stage import Stage, parse_file_id, explode_lines
from claimloom.sources.tables import ACCEPTED, REJECTED
from claimloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The tables of accepted rows and rejected lines written by a load."""

    rows: DataFrame
    rejects: DataFrame


def get_deliveries(staged_files: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return deliveries as (target_table, file_name, text), filtered to the given tables if any are specified."""
    selected = (
        staged_files.where(col("target_table").isin([spec.name for spec in specs]))
        if specs
        else staged_files
    )
    file_name = concat(col("file_id").cast("string"), lit(".csv"))
    return selected.select(
        "target_table", file_name.alias("file_name"), col("csv_text").alias("text")
    )


def stage_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> Stage:
    """Overwrite the warehouse's stage with the deliveries, using one folder per target table."""
    with_paths = deliveries.withColumn(
        "file_name", concat_ws("/", "target_table", "file_name")
    )
    return Stage.replace(warehouse.root / "stage", with_paths)


def load_table(
    warehouse: Warehouse, spec: TableSpec, lines: DataFrame, with_origin: bool = False
) -> LoadResult:
    """Overwrite ``<table>`` with the valid ``lines`` and ``<table>_rejects`` with the invalid ones.

    Both are written in a single pass as two partitions of the same version, so they are always consistent.
    ``with_origin`` prepends each row's source file ID and line number to the table's columns.
    """
    with warehouse.versions(spec.name).publish() as folder:
        validate_lines(lines, spec).write.partitionBy("outcome").parquet(folder.path)
        accepted_folder = (folder / f"outcome={ACCEPTED}").create()
    columns = {**ORIGIN_COLUMNS, **spec.columns} if with_origin else spec.columns
    return LoadResult(
        warehouse.declare_table(spec.name, columns, accepted_folder),
        warehouse.declare_table(
            f"{spec.name}_rejects", REJECT_COLUMNS, folder / f"outcome={REJECTED}"
        ),
    )


def load_plan_tables(
    warehouse: Warehouse, get_lines: Callable[[TableSpec], DataFrame]
) -> dict[str, LoadResult]:
    """Create or replace all four plan tables. A table with no input lines is left empty."""
    results = run_concurrently(
        warehouse.spark,
        lambda spec: load_table(warehouse, spec, get_lines(spec)),
        PLAN_TABLES,
    )
    return {spec.name: result for spec, result in zip(PLAN_TABLES, results)}


def count_loaded_rows(results: dict[str, LoadResult]) -> DataFrame:
    """Count the loaded rows and quarantined lines for each table."""
    return union_all(
        result.rows.select(lit(True).alias("loaded"))
        .union(result.rejects.select(lit(False)))
        .agg(
            lit(name.upper()).alias("tbl"),
            count_if("loaded").alias("row_count"),
            count_if(~col("loaded")).alias("rejected_count"),
        )
        for name, result in results.items()
    )


def rejected_lines(staged_files: DataFrame) -> DataFrame:
    """Return all lines that a load would reject, with their target table and reject reason."""
    validated = with_reject_reasons(
        explode_lines(get_deliveries(staged_files, *PLAN_TABLES)), PLAN_TABLES
    )
    rejected = validated.where(all_not_null("reason"))
    return rejected.select(
        parse_file_id().alias("file_id"), "target_table", "line_no", "line", "reason"
    )


def build_delivery_receipts(staged_files: DataFrame) -> DataFrame:
    """Summarize each delivery for its sender: load status, line counts and the first validation error."""
    accepted = col("accepted_lines")
    rejected = col("rejected_lines")
    first_error = F.min(when(all_not_null("reason"), struct("line_no", "reason")))
    file_stats = (
        with_reject_reasons(
            explode_lines(get_deliveries(staged_files, *PLAN_TABLES)), PLAN_TABLES
        )
        .groupBy(parse_file_id().alias("file_id"))
        .agg(
            count_if(~all_not_null("reason")).alias("accepted_lines"),
            count("reason").alias("rejected_lines"),
            first_error["line_no"].alias("first_rejected_line"),
            first_error["reason"].alias("first_reason"),
        )
    )
    status = (
        when(
            ~col("target_table").isin([spec.name for spec in PLAN_TABLES]),
            "unknown_table",
        )
        .when(accepted + rejected == 0, "empty")
        .when(rejected == 0, "loaded")
        .when(accepted == 0, "rejected")
        .otherwise("partly_loaded")
    )
    receipts = staged_files.select("file_id", "target_table").join(
        file_stats, "file_id", "left"
    )
    return receipts.fillna(0, ["accepted_lines", "rejected_lines"]).withColumn(
        "status", status
    )
