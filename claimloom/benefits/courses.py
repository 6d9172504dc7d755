"""Treatment courses: consecutive fills grouped into periods of continuous drug supply.

An early refill's supply starts when the previous supply ends. Fills are aggregated by day before any window
function is applied, so window partition size is bounded by the number of days rather than the number of fills.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lag,
    lit,
    min_by,
    unix_date,
    when,
)

from claimloom.benefits.schedule import STANDARD_PHARMACY, PharmacySchedule
from claimloom.quality.adherence import aggregate_daily_supply


def build_treatment_courses(
    daily_supply: DataFrame, group_cols: Sequence[str], grace_days: int = 0
) -> DataFrame:
    """Assign course numbers to ``aggregate_daily_supply`` output (one row per ``group_cols`` and fill date).

    ``runs_out`` is the first day not covered by this or an earlier fill, in days since the Unix epoch.
    ``gap_days`` is the number of uncovered days immediately before the fill. ``course_no`` increments at each
    gap longer than ``grace_days``.
    """
    fill_day = unix_date("fill_date")
    supply = col("supply")
    cumulative_supply = col("supplied")
    window = Window.partitionBy(*group_cols).orderBy("fill_date")
    return (
        daily_supply.select(*group_cols, "fill_date", "fills", "supply")
        .withColumn("supplied", F.sum(supply).over(window))
        # The run-out day is the first fill day plus the cumulative supply and any uncovered days so far.
        .withColumn(
            "runs_out",
            cumulative_supply
            + F.max(fill_day - (cumulative_supply - supply)).over(window),
        )
        .withColumn("gap_days", fill_day - lag("runs_out").over(window))
        .withColumn("course_no", count_if(col("gap_days") > grace_days).over(window))
        .drop("supplied")
    )


def medication_episodes(
    fills: DataFrame,
    formulary: DataFrame,
    as_of: date,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return episodes of continuous supply per member and therapy class, using fills on or before ``as_of``.

    ``end_date`` is null if the supply extends past ``as_of``. ``gap_days`` is null for a member's first episode in
    the class. An opioid course is flagged as long if its total supply exceeds the per-fill limit, even if no
    single fill does. Duplicate rows count once. Fills without a member, a positive supply or a formulary drug
    are excluded.
    """
    group_cols = ["member_id", "therapy_class"]
    supply_days = col("supply_days")
    daily_supply = aggregate_daily_supply(
        fills, formulary.select("drug_name", "therapy_class"), as_of
    )
    last_day = F.max("runs_out") - 1
    has_ended = last_day <= unix_date(lit(as_of))
    is_opioid = col("therapy_class") == "opioid"
    return (
        build_treatment_courses(daily_supply, group_cols)
        .groupBy(*group_cols, "course_no")
        .agg(
            F.min("fill_date").alias("start_date"),
            when(has_ended, date_from_unix_date(last_day.cast("int"))).alias(
                "end_date"
            ),
            F.sum("fills").alias("fill_count"),
            F.sum("supply").alias("supply_days"),
            min_by("gap_days", "fill_date").cast("int").alias("gap_days"),
        )
        .withColumn(
            "long_opioid_course",
            is_opioid & (supply_days > schedule.opioid_days_allowed),
        )
        .drop("course_no")
    )
