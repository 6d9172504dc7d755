"""Partition the claims table by service month so that date-range reports benefit from partition pruning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from claimloom.functions.dates import month_start, one_year_before
from claimloom.functions.money import total
from claimloom.sources.warehouse import Warehouse


def publish_by_month(
    warehouse: Warehouse, claims: DataFrame, name: str = "medical_claims_by_month"
) -> DataFrame:
    """Create or replace the named table with every claim row, partitioned by ``month`` (null if undated)."""
    return warehouse.replace_table(
        name, claims.withColumn("month", month_start("service_date")), ["month"]
    )


def compute_trailing_year_totals(
    claims_by_month: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Total rows, claims and payments by month, starting a year before ``as_of``. Earlier partitions are pruned."""
    start_date = one_year_before(as_of)
    return (
        claims_by_month.where(
            (col("month") >= month_start(start_date))
            & (col("service_date") >= start_date)
        )
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("claim_id").alias("claim_count"),
            total("paid_amt").alias("total_paid_amount"),
        )
    )
