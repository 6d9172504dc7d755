"""Upsert new and corrected rows from deliveries into a stored table."""

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.ingest.validation import ORIGIN_COLUMNS, REJECT_COLUMNS, validate_lines
from claimloom.schemas import TableSpec
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.storage import Folder
from claimloom.sources.tables import ACCEPTED, REJECTED

# Marker file written to a run's folder once its merge has completed.
_APPLIED = "_APPLIED"


class UpsertTable:
    """A plan table that is updated by upserting deliveries on its ID column.

    For each ID, the last line of the highest-numbered file takes precedence. Upserts are idempotent and
    independent of arrival order, so files can be applied twice, late or in separate runs.
    """

    def __init__(self, root: Folder, spec: TableSpec):
        self.spec = spec
        self.runs = root / "deliveries"
        storage_spec = TableSpec(spec.name, {**spec.columns, **ORIGIN_COLUMNS})
        self.table = KeyedTable(
            root / spec.name,
            storage_spec.schema,
            [spec.id_column],
            list(ORIGIN_COLUMNS),
        )

    def start_from(self, initial_rows: DataFrame) -> None:
        """Initialize the table with a copy of ``initial_rows`` unless it already exists."""
        if not self.table.exists():
            self.table.create(initial_rows)

    def pending(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries not yet applied by a completed run, matched on ``file_name``."""
        run_paths = [
            f"{self.runs.path}/{posixpath.dirname(marker)}"
            for marker in self.runs.find(f"*/{_APPLIED}")
        ]
        if not run_paths:
            return deliveries
        applied_files = self.runs.spark.read.schema("file_name string").parquet(
            *run_paths, recursiveFileLookup=True
        )
        return deliveries.join(applied_files.distinct(), "file_name", "left_anti")

    def apply(self, lines: DataFrame) -> None:
        """Upsert the valid (file_name, line_no, line) rows of complete deliveries and quarantine the rest."""
        run_folder = self.runs / uuid.uuid4().hex
        validated = validate_lines(lines, self.spec)
        validated.write.partitionBy("outcome").parquet(run_folder.path)
        materialized = run_folder.spark.read.schema(validated.schema).parquet(
            run_folder.path
        )
        self.table.merge(materialized.where(col("outcome") == ACCEPTED))
        run_folder.touch(_APPLIED)

    def rows(self) -> DataFrame:
        """Return the current rows, with ``source_file_id`` set for those written by a delivery."""
        return self.table.read().select(
            *self.spec.columns, col("file_id").alias("source_file_id")
        )

    def compact(self) -> None:
        """Rewrite the table without superseded rows. Run this periodically, since reads still have to scan them."""
        self.table.compact()

    def rejects(self) -> DataFrame:
        """Return the distinct quarantined lines from all runs."""
        paths = [
            f"{self.runs.path}/{name}"
            for name in self.runs.find(f"*/outcome={REJECTED}")
        ]
        return (
            self.runs.spark.read.schema(TableSpec("rejects", REJECT_COLUMNS).schema)
            .parquet(*paths)
            .distinct()
        )
