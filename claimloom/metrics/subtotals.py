"""Aggregate a table by its parent's dimensions, pre-aggregating to one subtotal per join key.

When the parent is too large to broadcast, full rows would be shuffled twice: once for the join and again
for the distinct ID count. Subtotals replace them in both steps. Row counts are additive but distinct counts
are not, so distinct counts are computed by counting rows and subtracting those with duplicate IDs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    last,
    lit,
    row_number,
    when,
    xxhash64,
)

from claimloom.functions.claims import all_not_null
from claimloom.metrics.model import Measure
from claimloom.operators.frames import union_all
from claimloom.operators.skew import HotKeys, join_parent
from claimloom.sources.storage import materialize

# Rows whose ID spans multiple parents are shuffled four times, so pre-aggregation only helps when they are rare.
_MAX_KEYS_PER_ID = 1.1
_IDS_PER_SAMPLED_ID = 1_000


def supports_subtotals(measures: Sequence[Measure], id_column: str) -> bool:
    """Return whether the measures include a distinct count of ``id_column`` and are otherwise additive."""
    non_additive = [measure for measure in measures if not measure.is_additive]
    return {measure.expr.lower() for measure in non_additive} == {
        f"count(distinct {id_column.lower()})"
    }


def has_few_shared_ids(df: DataFrame, id_column: str) -> bool:
    """Estimate from a sample whether nearly all IDs map to a single ``_key``. This only affects performance."""
    sample = df.where(xxhash64(id_column) % _IDS_PER_SAMPLED_ID == 0)
    id_count, pair_count = sample.agg(
        count_distinct(id_column), count_distinct(id_column, "_key")
    ).first()
    return pair_count <= id_count * _MAX_KEYS_PER_ID


def measure_by_subtotals(
    df: DataFrame,
    id_column: str,
    parent_df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute measures that satisfy ``supports_subtotals``, grouped by columns of a deduplicated ``parent_df``.

    Both DataFrames must have the join key column ``_key``.
    """
    additive_aggs = [
        expr(measure.expr).alias(measure.name)
        for measure in measures
        if measure.is_additive
    ]
    subtotals = df.groupBy("_key").agg(count(id_column).alias("_rows"), *additive_aggs)
    # Only the corrections can skew the join. Materialize them so hot key detection does not recompute them.
    corrections = materialize(
        _compute_duplicate_corrections(df.select("_key", col(id_column).alias("_id")))
    )

    def roll_up(measure: Measure) -> Column:
        if measure.is_additive:
            return F.sum(measure.name).cast(subtotals.schema[measure.name].dataType)
        return coalesce(F.sum("_rows"), lit(0)) + count_distinct("_shared_id")

    joined = join_parent(
        union_all([subtotals, corrections]), parent_df, "_key", keys_of=corrections
    )
    return joined.groupBy(*group_cols).agg(
        *(roll_up(measure).alias(measure.name) for measure in measures)
    )


def _compute_duplicate_corrections(ids: DataFrame) -> DataFrame:
    """Return negative ``_rows`` adjustments that remove duplicate IDs from each ``_key``'s count.

    An ID with one key keeps its first row. An ID with multiple keys is subtracted entirely and emitted as
    ``_shared_id``, since only the join determines whether those keys belong to the same group. Hot IDs are
    also emitted as ``_shared_id``, bypassing the window to avoid skew.
    """
    hot_ids, other_ids = (
        part.where(all_not_null("_key", "_id"))
        for part in HotKeys.find(ids, "_id").split(ids)
    )
    id_window = Window.partitionBy("_id").orderBy("_key")
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates = other_ids.select(
        "_key",
        when(
            first("_key").over(full_window) != last("_key").over(full_window),
            col("_id"),
        ).alias("_shared_id"),
        row_number().over(id_window).alias("_place"),
    ).where(all_not_null("_shared_id") | (col("_place") > 1))
    return (
        union_all([duplicates, hot_ids.withColumnRenamed("_id", "_shared_id")])
        .groupBy("_key", "_shared_id")
        .agg((-count("*")).alias("_rows"))
    )
