"""External Spark catalog tables stored under a common root folder."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from claimloom.functions.literals import sql_literal
from claimloom.sources.storage import Folder, VersionedFolder
from claimloom.sources.tables import PlanTables


class Warehouse:
    """A catalog namespace, created if it does not exist, and the folder that stores its tables.

    All tables are external. Replacing a table writes a new version of its files and then updates the
    catalog, so the old data stays readable until the write completes.
    """

    def __init__(self, root: Folder, namespace: str):
        self.root = root
        self.spark = root.spark
        self.namespace = _validate_identifier(namespace)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {sql_literal(root.path)}"
        )

    @property
    def tables(self) -> PlanTables:
        """The namespace's tables, read by their qualified names."""
        return PlanTables.from_catalog(self.spark, self.namespace)

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned folder that stores a table's data files."""
        return VersionedFolder(self.root / _validate_identifier(name))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table from ``df`` and return the catalog table."""
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        with self.versions(name).publish() as folder:
            output_df.write.partitionBy(*partition_by).parquet(folder.path)
        return self.declare_table(
            name,
            {field.name: field.dataType for field in df.schema},
            folder,
            partition_by,
        )

    def declare_table(
        self,
        name: str,
        columns: Mapping[str, DataType],
        folder: Folder,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace an external Parquet table with the given schema at ``folder``, which may be empty."""
        table = f"{self.namespace}.{_validate_identifier(name)}"
        catalog = self.spark.catalog
        location = sql_literal(folder.create().path)
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table, and replacing it would delete its data"
                )
            existing_schema = [
                (column.name, column.dataType, column.isPartition)
                for column in catalog.listColumns(table)
            ]
            if not partition_by and existing_schema == [
                (column, dtype.simpleString(), False)
                for column, dtype in columns.items()
            ]:
                # Swap the location in a single statement so the table name always resolves.
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        columns_ddl = ", ".join(
            f"`{_validate_identifier(column)}` {dtype.simpleString()}"
            for column, dtype in columns.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_validate_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            catalog.recoverPartitions(table)
        return self.spark.table(table)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
