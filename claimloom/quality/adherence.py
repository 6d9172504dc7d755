"""Proportion of days covered (PDC): the fraction of days in a year on which a member had a drug on hand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, least, lit, when

from claimloom.functions.claims import all_not_null
from claimloom.functions.dates import days_in_year, year_end, year_start
from claimloom.operators.skew import merge_and_colocate, join_parent


def aggregate_daily_supply(
    fills: DataFrame, drugs: DataFrame, end_date: date, fanout: int = 1
) -> DataFrame:
    """Deduplicate fills of ``drugs`` with a positive days supply through ``end_date`` and aggregate them by date.

    Returns one row per member, fill date and combination of ``drugs`` columns other than ``drug_name``, with the fill
    count (``fills``), total days supply (``supply``) and maximum days supply (``longest``). The result is partitioned
    by member, with partitions sized for the caller to replicate each row ``fanout`` times.
    """
    valid_fills = fills.where(
        all_not_null("member_id")
        & (col("days_supply") > 0)
        & (col("fill_date") <= end_date)
    )
    valid_fills = valid_fills.select(
        "rx_id", "member_id", "drug_name", "fill_date", "days_supply"
    )
    matched_fills = join_parent(
        valid_fills, drugs.select("drug_name"), "drug_name", "left_semi"
    )
    supply_aggs = F.sum("days_supply").alias("supply"), F.max("days_supply").alias(
        "longest"
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            join_parent(df.distinct(), drugs, "drug_name", keys_of=valid_fills)
            .groupBy("member_id", *drugs.drop("drug_name").columns, "fill_date")
            .agg(count("*").alias("fills"), *supply_aggs)
        )

    return merge_and_colocate(
        matched_fills, aggregate_by_day, "member_id", "fill_date", repeats=fanout
    )


def compute_supply_coverage(
    daily_supply: DataFrame, group_cols: Sequence[str], year: int
) -> DataFrame:
    """Count covered days in ``year`` for each group of ``aggregate_daily_supply`` rows with a fill in that year.

    ``covered_days`` shifts an early refill to start when the previous supply ends, while
    ``covered_days_no_carry`` starts it on its fill date and counts overlapping days once. Both include
    fills from prior years. Fills are pre-aggregated by date and never exploded to one row per covered
    day, so the window size is bounded by the number of dates regardless of a member's fill count.
    """
    day, supply = col("day"), col("supply")
    fill_days = daily_supply.withColumn(
        "day", datediff("fill_date", lit(year_start(year))).cast("long")
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("day")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # The supply end day is the cumulative days supply, offset by the days without coverage so far.
    cumulative_supply = col("supplied")
    spans = fill_days.withColumns(
        {
            "supplied": F.sum(supply).over(cumulative_window),
            "earlier_end": F.max(day + col("longest")).over(preceding_window),
        }
    ).withColumn(
        "runs_out",
        cumulative_supply
        + F.max(day - (cumulative_supply - supply)).over(cumulative_window),
    )

    def sum_days_within_year(start: Column, stop: Column) -> Column:
        length = least(stop, lit(days_in_year(year))) - greatest(start, lit(0))
        return F.sum(greatest(length, lit(0))).cast("int")

    return (
        spans.groupBy(*group_cols)
        .agg(
            F.sum(when(day >= 0, col("fills"))).alias("fill_count"),
            F.min(when(day >= 0, day)).alias("first_fill_day"),
            F.max("fill_date").alias("last_fill_date"),
            sum_days_within_year(col("runs_out") - supply, col("runs_out")).alias(
                "covered_days"
            ),
            sum_days_within_year(
                greatest(day, "earlier_end"), day + col("longest")
            ).alias("covered_days_no_carry"),
        )
        .where(col("fill_count") > 0)
    )


def days_covered(fills: DataFrame, formulary: DataFrame, year: int) -> DataFrame:
    """Compute PDC per member and therapy class with a fill in the year, with and without refill carryover."""
    daily_supply = aggregate_daily_supply(
        fills, formulary.select("drug_name", "therapy_class"), year_end(year)
    )
    return (
        compute_supply_coverage(daily_supply, ["member_id", "therapy_class"], year)
        .drop("first_fill_day", "last_fill_date")
        .withColumn("pdc", col("covered_days") / days_in_year(year))
        .withColumn("pdc_no_carry", col("covered_days_no_carry") / days_in_year(year))
    )
