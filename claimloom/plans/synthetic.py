"""Synthetic plan tables, with a member count equal to the row count of the real members table.

Only that count is read, so the output is safe to share. Use ``Generator`` for datasets of other sizes.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables
from claimloom.synthetic.dataset import build_dataset
from claimloom.synthetic.generator import Generator, Sizes


def generate_and_export_dataset(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    seed: int = 0,
    single_file: bool = False,
) -> DataFrame:
    """Generate, store and export all four tables, then validate row counts, IDs and referential integrity."""
    member_count = PlanTables.from_folder(spark, data_dir).members.count()
    return build_dataset(
        resolve_output_folder(spark, destination, "dataset"),
        member_count,
        seed,
        single_file=single_file,
    )


def generate_providers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a provider directory with one provider for every five members."""
    return _create_generator(spark, data_dir, seed).providers()


def generate_members(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate members with fixed distributions of plans, conditions, smoking status and terminations."""
    return _create_generator(spark, data_dir, seed).members()


def generate_medical_claims(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate eight medical claims per member, with consistent billed, allowed and paid amounts."""
    return _create_generator(spark, data_dir, seed).medical_claims()


def generate_pharmacy_claims(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate an average of 3.5 fills per member, with consistent drug names, codes, classes and prices."""
    return _create_generator(spark, data_dir, seed).pharmacy_claims()


def _create_generator(spark: SparkSession, data_dir: str, seed: int) -> Generator:
    return Generator(
        spark,
        Sizes.for_members(PlanTables.from_folder(spark, data_dir).members.count()),
        seed,
    )
