"""Member enrollment and coverage calculations.

A members row covers its start date through its end date, inclusive. A null end is open-ended; a null start, or
an end before the start, means no coverage. A member's rows may be duplicated, overlap, be adjacent or leave gaps.
"""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exists,
    expr,
    lit,
    struct,
    when,
)


def months_enrolled(year: int) -> Column:
    """Build an aggregate that counts the months of ``year`` fully covered by a member's combined rows.

    Each row encodes its covered days as a bitmask per month, and the masks are combined with a bitwise OR.
    This needs no sort and only twelve integers of state per member, regardless of row count.
    """
    full_months = []
    for month in range(1, 13):
        first_day = f"DATE '{date(year, month, 1)}'"
        days_in_month = calendar.monthrange(year, month)[1]
        start = f"greatest(datediff(enrollment_start, {first_day}), 0)"
        stop = f"least(datediff(enrollment_end, {first_day}) + 1, {days_in_month})"
        full_months.append(
            f"int({_coverage_bitmask_sql(start, stop)} = {2**days_in_month - 1})"
        )
    return expr(" + ".join(full_months))


def covered_months_bitmask(year_col: str) -> Column:
    """Aggregate members rows into a bitmask of the months in ``year_col`` whose first day is covered."""

    def month_index_sql(date_expr: str) -> str:
        return f"(year({date_expr}) - {year_col}) * 12 + month({date_expr})"

    start = f"greatest({month_index_sql('date_sub(enrollment_start, 1)')}, 0)"
    return expr(
        _coverage_bitmask_sql(start, f"least({month_index_sql('enrollment_end')}, 12)")
    )


def build_coverage_spans(members: DataFrame) -> DataFrame:
    """Return one row per member, with coverage merged into disjoint (first_day, last_day) ``spans``.

    Rows are first reduced to one per start date, so the number of dates bounds the window and array sizes.
    """
    last_day = coalesce("enrollment_end", lit(date.max))
    is_valid = col("enrollment_start") <= last_day
    intervals = members.groupBy(
        "member_id", when(is_valid, col("enrollment_start")).alias("first_day")
    ).agg(F.max(when(is_valid, last_day)).alias("last_day"))
    window = Window.partitionBy("member_id").orderBy("first_day")
    covered_until = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn("after_gap", datediff("first_day", covered_until) > 1)
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy("member_id", "span_no")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    span = when(col("first_day").isNotNull(), struct("first_day", "last_day"))
    return merged.groupBy("member_id").agg(collect_list(span).alias("spans"))


def spans_cover(day: Column) -> Column:
    """Return whether the ``spans`` from ``build_coverage_spans`` include ``day``."""
    return exists("spans", lambda span: day.between(span.first_day, span.last_day))


def row_covers(day: date) -> Column:
    """Return whether the enrollment period of a single members row includes ``day``."""
    end = col("enrollment_end")
    return (col("enrollment_start") <= day) & (end.isNull() | (end >= day))


def _coverage_bitmask_sql(start: str, stop: str) -> str:
    """Build a SQL aggregate that sets bits from ``start`` (inclusive) to ``stop`` (exclusive) for every row."""
    has_coverage = f"enrollment_start IS NOT NULL AND {start} < {stop}"
    return f"bit_or(if({has_coverage}, shiftleft(1L, {stop}) - shiftleft(1L, {start}), 0L))"
