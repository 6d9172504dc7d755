"""Write CSV exports for downstream consumers and read them back.

Exports are UTF-8 with a header row. Nulls are written as empty fields and dates as yyyy-MM-dd. Strings are
quoted where needed, with embedded quotes doubled and whitespace preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from claimloom.functions.delimited import NULL_TOKENS
from claimloom.functions.lookup import lookup
from claimloom.operators.frames import union_all
from claimloom.schemas import PLAN_TABLES, TableSpec
from claimloom.session import run_concurrently
from claimloom.sources.storage import Folder, VersionedFolder
from claimloom.sources.tables import PlanTables

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the files are not splittable. Cap each at a size that one task can read.
ROWS_PER_FILE = 2_000_000


class CsvExport:
    """A folder with one export per table. Each ``<table>.csv`` is a folder of part files or a single file."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def overwrite(
        cls,
        root: Folder,
        tables: PlanTables,
        specs: Sequence[TableSpec] = PLAN_TABLES,
        single_file: bool = False,
    ) -> "CsvExport":
        """Export tables, atomically replacing the previous export at ``root``.

        All tables are written to a new version that is published only when complete, so consumers never see
        a partial export or stale files. With ``single_file``, each table is written by a single task, so use
        it only when the consumer requires it and the tables are reasonably small.
        """
        with VersionedFolder(root).publish() as folder:
            export = cls(folder)
            run_concurrently(
                root.spark,
                lambda spec: export._write(spec, tables[spec.name], single_file),
                specs,
            )
        return export

    @classmethod
    def current(cls, root: Folder) -> "CsvExport":
        """Return the latest export published to ``root`` by ``overwrite``."""
        return cls(VersionedFolder(root).current())

    def records(self, spec: TableSpec) -> DataFrame:
        """Read an export as string columns, with empty fields as null. Each file's header is validated."""
        return self._read(
            spec, StructType([StructField(name, StringType()) for name in spec.columns])
        )

    def load(self, spec: TableSpec) -> DataFrame:
        """Load an export as typed rows. As with deliveries, null tokens become null and rows with no ID are dropped."""
        string_cols = [
            field.name
            for field in spec.schema
            if isinstance(field.dataType, StringType)
        ]
        df = self._read(spec, spec.schema).replace(list(NULL_TOKENS), None, string_cols)
        return df.dropna(subset=spec.id_column)

    def files(self, specs: Sequence[TableSpec] = PLAN_TABLES) -> DataFrame:
        """List the exported data files as (file_name, path, size_bytes, modified_at) without opening them."""
        return union_all(
            self.spark.read.format("binaryFile")
            .load((self.folder / export_name(spec)).path)
            .select(
                lit(export_name(spec)).alias("file_name"),
                "path",
                col("length").alias("size_bytes"),
                col("modificationTime").alias("modified_at"),
            )
            for spec in specs
        )

    def summary(self, specs: Sequence[TableSpec] = PLAN_TABLES) -> DataFrame:
        """Summarize each export's files in one row: header, row count, empty field count and size."""
        empty_counts = [
            self.records(spec).select(
                lit(export_name(spec)).alias("file_name"),
                expr(
                    " + ".join(
                        f"int(coalesce({name}, '') = '')" for name in spec.columns
                    )
                ).alias("empty"),
            )
            for spec in specs
        ]
        header = lookup(
            "file_name", {export_name(spec): ",".join(spec.columns) for spec in specs}
        )
        return (
            union_all(
                [*empty_counts, self.files(specs).select("file_name", "size_bytes")]
            )
            .groupBy("file_name")
            .agg(
                header.alias("header"),
                count("empty").alias("row_count"),
                coalesce(F.sum("empty"), lit(0)).alias("empty_fields"),
                F.sum("size_bytes").alias("size_bytes"),
            )
        )

    def _write(self, spec: TableSpec, df: DataFrame, single_file: bool) -> None:
        df = df.select(*spec.columns)
        options = {**_CSV_OPTIONS, "emptyValue": ""}
        if single_file:
            df.repartition(1).write.csv((self.folder / f"_{spec.name}").path, **options)
            (part_file,) = self.folder.find(f"_{spec.name}/part-*")
            self.folder.rename(part_file, export_name(spec))
        else:
            df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
                (self.folder / export_name(spec)).path, **options
            )

    def _read(self, spec: TableSpec, schema: StructType) -> DataFrame:
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.schema(schema).csv((self.folder / export_name(spec)).path)


def export_name(spec: TableSpec) -> str:
    """Return the file or folder name of a table's export."""
    return f"{spec.name}.csv"
