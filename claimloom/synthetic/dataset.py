"""Generate a synthetic dataset, write it to the warehouse, export it to CSV and validate the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.schemas import MEMBERS, PLAN_TABLES, PROVIDERS, TableSpec
from claimloom.session import run_concurrently
from claimloom.sources.csv_export import CsvExport, export_name
from claimloom.sources.storage import Folder
from claimloom.sources.tables import PlanTables
from claimloom.sources.warehouse import Warehouse
from claimloom.synthetic.generator import Generator, Sizes

_FOREIGN_KEYS = {
    "member_id": MEMBERS,
    "provider_id": PROVIDERS,
    "prescriber_id": PROVIDERS,
}


def build_dataset(
    destination: Folder,
    num_members: int,
    seed: int = 0,
    namespace: str = "claimloom_generated",
    single_file: bool = False,
    mixed: bool = False,
) -> DataFrame:
    """Overwrite the four tables in ``namespace`` and their exports in ``<destination>/export``.

    Returns one row per table with counts of stored rows, distinct ids, exported records and orphan rows.
    In a valid dataset, the first three counts are equal and the last is 0.
    """
    generated = Generator(
        destination.spark, Sizes.for_members(num_members), seed, mixed
    ).tables()
    warehouse = Warehouse(destination / "tables", namespace)
    run_concurrently(
        destination.spark,
        lambda spec: warehouse.replace_table(spec.name, generated[spec.name]),
        PLAN_TABLES,
    )
    stored_tables = warehouse.tables
    export = CsvExport.overwrite(
        destination / "export", stored_tables, single_file=single_file
    )
    return union_all(verify_table(stored_tables, export, spec) for spec in PLAN_TABLES)


def verify_table(tables: PlanTables, export: CsvExport, spec: TableSpec) -> DataFrame:
    """Reconcile a stored table's row count with its export, and count rows with an unmatched foreign key."""
    df = tables[spec.name].withColumn("orphan", lit(False))
    for foreign_key, parent in _FOREIGN_KEYS.items():
        if foreign_key in spec.columns and parent is not spec:
            parent_ids = tables[parent.name].select(
                col(parent.id_column).alias(foreign_key), lit(True).alias("found")
            )
            df = join_parent(
                df,
                parent_ids.distinct(),
                foreign_key,
                "left",
                keys_of=tables[spec.name],
            )
            df = df.withColumn("orphan", col("orphan") | col("found").isNull()).drop(
                "found"
            )
    metric_inputs = [
        df.select(col(spec.id_column).alias("id"), "orphan"),
        export.records(spec).select(lit(True).alias("exported")),
        export.files([spec]).select("file_name"),
    ]
    return union_all(metric_inputs).agg(
        lit(spec.name.upper()).alias("tbl"),
        count("orphan").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        count("exported").alias("exported_rows"),
        count_if("orphan").alias("orphan_rows"),
        when(count("file_name") > 0, export_name(spec)).alias("file_name"),
    )
