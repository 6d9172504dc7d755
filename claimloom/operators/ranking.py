"""Row numbers, ranks and running sums that avoid sorting a whole table or a skewed group in one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id

from claimloom.operators.skew import HotKeys, join_parent
from claimloom.sources.storage import checkpoint


@dataclass(frozen=True)
class TotalOrder:
    """Rows with a 1-based ``position`` and a ``running_sum``, plus the row count and grand total."""

    rows: DataFrame
    row_count: int
    grand_total: Decimal | int


def assign_total_order(
    df: DataFrame, order_by: Sequence[Column | str], sum_col: Column | None = None
) -> TotalOrder:
    """Assign global row numbers and a running sum of ``sum_col``. ``order_by`` must have no ties.

    Rows are range-partitioned evenly. Each partition is numbered independently, then offset by the
    subtotals of the preceding partitions. Only one subtotal is collected per shuffle partition.
    """
    sum_col = lit(0) if sum_col is None else sum_col
    # Range bounds are sampled, so checkpoint to keep them stable when the rows are read a second time.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        count("*").alias("_rows"), F.sum(sum_col).alias("_sum")
    )
    stats_by_id = {stats["_range"]: stats for stats in subtotals.collect()}
    partition_stats = [
        stats_by_id.get(i, {"_rows": 0, "_sum": 0})
        for i in range(max(stats_by_id, default=0) + 1)
    ]
    row_offsets = list(
        accumulate((stats["_rows"] for stats in partition_stats), initial=0)
    )
    sum_offsets = list(
        accumulate((stats["_sum"] for stats in partition_stats), initial=0)
    )

    def get_offset(offsets: list) -> Column:
        return lit(offsets)[col("_range")]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = partitioned.withColumns(
        {
            "position": F.row_number().over(window).cast("long")
            + get_offset(row_offsets),
            "running_sum": F.sum(sum_col).over(window) + get_offset(sum_offsets),
        }
    )
    return TotalOrder(numbered.drop("_range"), row_offsets[-1], sum_offsets[-1])


def number_distinct_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Deduplicate rows and number them from 1 within each group. ``group_cols`` must not contain nulls.

    Unskewed groups take one shuffle and a window. Groups with a hot key in the first column are numbered
    globally instead, then offset by each group's starting position.
    """
    hot_keys = HotKeys.find(df, group_cols[0])
    skewed_df, unskewed_df = hot_keys.split(df) if hot_keys else (None, df)
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    numbered = (
        unskewed_df.repartition(*group_cols)
        .distinct()
        .withColumn(output_col, F.row_number().over(window))
    )
    if not hot_keys:
        return numbered
    ordered = assign_total_order(skewed_df.distinct(), [*group_cols, *order_by]).rows
    starts = ordered.groupBy(*group_cols).agg(F.min("position").alias("_start"))
    row_number = (col("position") - col("_start") + 1).cast("int")
    return numbered.unionByName(
        join_parent(ordered, starts, group_cols).select(
            *df.columns, row_number.alias(output_col)
        )
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every map task before the shuffle, so large groups are not a bottleneck.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def rank_values(
    df: DataFrame,
    group_col: str,
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Rank each distinct non-null value within its group as 1 plus the number of rows that sort before it.

    The window runs over a histogram of the values, so its size is bounded by their cardinality
    (amounts in cents, counts) rather than by the number of rows in the group.
    """
    histogram = (
        df.where(col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    window = Window.partitionBy(group_col).orderBy(
        desc(value_col) if descending else asc(value_col)
    )
    return histogram.select(
        group_col,
        value_col,
        (F.sum("count").over(window) - col("count") + 1).alias(output_col),
    )
