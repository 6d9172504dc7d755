"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

One hospital group can bill a third of all claims. Jobs that cannot aggregate before joining use
these joins, which broadcast one side if it is within the size threshold and otherwise salt the hot keys.
Adaptive query execution (AQE) alone is not enough, as it splits neither the inner side of an outer join
nor a join whose other side was just aggregated on the same key. The join strategy never changes the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimloom.sources.storage import materialize

ROWS_PER_TASK_SETTING = "spark.claimloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

ROWS_PER_PARTITION_SETTING = "spark.claimloom.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 250_000

# A row buffered for a shuffle write uses a fraction of the memory it needs in aggregations and windows.
_PARTITIONS_PER_SPLIT = 4

# The hottest keys are inlined in the query as literals. The rest are broadcast as a table of 64-bit hashes,
# whose size is bounded by requiring each key to hold at least 1 / MAX_HOT_KEYS of the hot-key load.
MAX_LISTED_KEYS = 1_000
MAX_HOT_KEYS = 2_000_000

# Expected number of sampled rows for a key that is exactly at the rows-per-task limit.
_SAMPLE_HITS_AT_LIMIT = 50

SALT, _WAYS = "_salt", "_ways"

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys"]] = (
    WeakKeyDictionary()
)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Estimate the partitions needed to keep each task's hash tables and sorts small for ``row_count`` rows."""
    return math.ceil(
        row_count
        / int(
            spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def estimate_num_splits(table: DataFrame) -> int:
    """Estimate the input splits needed so that each read task buffers few rows before its shuffle write."""
    return (
        1
        if is_broadcastable(table)
        else estimate_num_partitions(
            table.sparkSession, table.count() / _PARTITIONS_PER_SPLIT
        )
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of column ``key`` that have too many rows for one task. May include null.

    The hottest keys are listed in ``values`` and get ``salts`` salt buckets each. Any remaining hot keys are
    stored in ``others``, each with a salt count based on its number of rows.
    """

    key: str
    values: tuple
    salts: int
    others: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by sampling the key column, cached per DataFrame. Small or streaming input has none."""
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if df.isStreaming or is_broadcastable(df):
            return cls(key, (), num_salts)
        cache = _hot_keys_cache.setdefault(df, {})
        cache_key = (key, num_salts, rows_per_task(df.sparkSession))
        if cache_key not in cache:
            oversized = _find_oversized_groups(df, col(key))
            values = tuple(
                row["key"]
                for row in oversized.orderBy(desc("tasks")).take(MAX_LISTED_KEYS + 1)
            )
            salt_counts = (
                _compute_salt_counts_by_hash(oversized, num_salts)
                if len(values) > MAX_LISTED_KEYS
                else None
            )
            cache[cache_key] = cls(
                key, values[:MAX_LISTED_KEYS], num_salts, salt_counts
            )
        return cache[cache_key]

    def __bool__(self) -> bool:
        return bool(self.values)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with hot keys and the remaining rows."""
        annotated = self._with_ways(df)
        return annotated.where(col(_WAYS) > 0).drop(_WAYS), annotated.where(
            col(_WAYS) == 0
        ).drop(_WAYS)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes hot-key rows across tasks.

        The salt is derived from the input partition ID. Unlike a row hash it also separates exact
        duplicates, and unlike a random number it is deterministic across task retries.
        """
        return (
            self._with_ways(df)
            .withColumn(SALT, spark_partition_id() % greatest(_WAYS, lit(1)))
            .drop(_WAYS)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate the hot-key rows on the other side of the join, once per salt value."""
        salt_values = sequence(lit(0), greatest(_WAYS, lit(1)) - 1)
        return self._with_ways(df).withColumn(SALT, explode(salt_values)).drop(_WAYS)

    def _with_ways(self, df: DataFrame) -> DataFrame:
        """Add a column with the salt count for each row's key, or 0 if the key is not hot."""
        key = col(self.key)
        is_listed = when(key.isNull(), None in self.values).otherwise(
            key.isin(list(set(self.values) - {None}))
        )
        if self.others is None:
            return df.withColumn(_WAYS, when(is_listed, self.salts).otherwise(0))
        annotated = df.join(
            broadcast(self.others), _hash(key) == col("_hash"), "left"
        ).drop("_hash")
        return annotated.withColumn(
            _WAYS, when(is_listed, self.salts).otherwise(coalesce(_WAYS, lit(0)))
        )


def join_parent(
    facts: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_of: DataFrame | None = None,
    by_rows: bool = False,
) -> DataFrame:
    """Join a large ``facts`` table to a ``parent`` that has few rows per join key.

    ``how`` is inner, left, left_semi or left_anti. Only the first column of ``on`` is checked for skew.
    If ``facts`` is the result of an earlier join, pass its source as ``keys_of`` to detect hot keys there
    and avoid running that join twice. With ``by_rows``, a shuffle join first counts the facts and derives
    its partition count from the result, as ``repartition_for_size`` does.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(parent):
        return facts.join(broadcast(parent), join_keys, how)
    hot_keys = HotKeys.find(facts if keys_of is None else keys_of, join_keys[0])
    row_count = (
        facts.count()
        if by_rows and not (facts.isStreaming or is_broadcastable(facts))
        else 0
    )

    def shuffle_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        if row_count:
            # Repartition both sides, or a parent just grouped by the key would impose its partitioning on the facts.
            left = repartition_for_size(left, row_count, *columns)
            right = repartition_for_size(right, row_count, *columns)
        return left.join(right, columns, how)

    if not hot_keys:
        return shuffle_join(facts, parent, join_keys)
    return shuffle_join(
        hot_keys.scatter(facts), hot_keys.replicate(parent), [*join_keys, SALT]
    ).drop(SALT)


def join_children(parent: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join ``parent`` to its ``facts``, handling skew in the join key."""
    facts = facts.where(col(key).isNotNull())
    if is_broadcastable(facts) or not (
        is_broadcastable(parent) or HotKeys.find(facts, key)
    ):
        return parent.join(facts, key, "left")
    # An outer join's preserved side cannot be broadcast or replicated, so handle unmatched parents separately.
    unmatched_parents = parent.join(facts.select(key).distinct(), key, "left_anti")
    return unmatched_parents.unionByName(
        join_parent(facts, parent, key), allowMissingColumns=True
    )


def repartition_for_size(df: DataFrame, row_count: float, *keys: str) -> DataFrame:
    """Repartition by non-skewed ``keys``, sized for downstream steps that hold about ``row_count`` rows in total.

    AQE only coalesces such partitions, based on their compressed size, while aggregations and windows need
    dozens of times as much memory. The partition count is therefore left to AQE only if all rows fit in one task.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, row_count)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def colocate(
    df: DataFrame, *keys: str, keys_of: DataFrame | None = None, repeats: int = 1
) -> DataFrame:
    """Repartition once so that downstream aggregations and windows that include the partition key avoid a shuffle.

    The partition key is the shortest prefix of ``keys`` with no skewed group. If there is no such prefix,
    ``df`` is returned unchanged: each later step then aggregates on the map side before it shuffles,
    so the skewed group never lands in a single task. See ``join_parent`` for ``keys_of``.

    The partition count scales with the row count times ``repeats``, the fan-out factor of a later step.
    """
    source_df = df if keys_of is None else keys_of
    if is_broadcastable(source_df):
        return df.repartition(keys[0])
    skewed_prefix_len, row_count = _estimate_skew(source_df, keys)
    if skewed_prefix_len == len(keys):
        return df
    return repartition_for_size(df, row_count * repeats, *keys[: skewed_prefix_len + 1])


def merge_and_colocate(
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    *keys: str,
    keys_of: DataFrame | None = None,
    repeats: int = 1,
) -> DataFrame:
    """Apply ``merge`` and return the result partitioned by the first key for downstream windows.

    ``merge`` must reduce rows that match on all ``keys`` to a few rows, and never combine any others. Without skew
    this takes one shuffle, like ``colocate``, which has the same options. With skew, the partition count still
    scales with the row count. Hot-key rows are merged separately, without repartitioning, only if the full key
    is still skewed. A second shuffle then colocates the merged rows by the first key.
    """
    source_df = df if keys_of is None else keys_of
    if is_broadcastable(source_df):
        return merge(df.repartition(keys[0]))
    skewed_prefix_len, row_count = _estimate_skew(source_df, keys)
    if not skewed_prefix_len:
        return merge(repartition_for_size(df, row_count * repeats, keys[0]))
    if skewed_prefix_len < len(keys):
        merged = merge(
            repartition_for_size(df, row_count, *keys[: skewed_prefix_len + 1])
        )
    else:
        hot_df, remaining_df = HotKeys.find(source_df, keys[0]).split(df)
        merged = merge(
            repartition_for_size(remaining_df, row_count, keys[0])
        ).unionByName(merge(hot_df))
    return repartition_for_size(merged, row_count * repeats, keys[0])


def _estimate_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, float]:
    """Estimate the length of the longest skewed prefix of ``keys`` and the total row count from a sample."""
    key_prefixes = [
        struct(lit(length).alias("columns"), xxhash64(*keys[:length]).alias("values"))
        for length in range(1, len(keys) + 1)
    ]
    prefix_len = col("key.columns")
    tasks = col("tasks")
    group_loads = _estimate_group_loads(df, explode(array(*key_prefixes)))
    agg_exprs = F.max(when(tasks > 1, prefix_len)).alias("hot_columns"), (
        F.sum(tasks) / len(keys)
    ).alias("load")
    skewed_prefix_len, total_load = group_loads.agg(*agg_exprs).fillna(0).first()
    return skewed_prefix_len, total_load * rows_per_task(df.sparkSession)


def _find_oversized_groups(df: DataFrame, key: Column) -> DataFrame:
    """Return each ``key`` estimated to exceed the rows-per-task limit, with the number of ``tasks`` it needs."""
    return (
        _estimate_group_loads(df, key)
        .where(col("tasks") > 1)
        .withColumn("tasks", ceil("tasks"))
    )


def _estimate_group_loads(df: DataFrame, key: Column) -> DataFrame:
    """Estimate the load of each sampled ``key`` as a fractional number of ``tasks``."""
    limit = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / limit)
    sample_counts = (
        df.sample(fraction, seed=0).select(key.alias("key")).groupBy("key").count()
    )
    return sample_counts.select(
        "key", (col("count") / (limit * fraction)).alias("tasks")
    )


def _compute_salt_counts_by_hash(oversized: DataFrame, max_salts: int) -> DataFrame:
    materialized = materialize(oversized)
    hot_groups = materialized.where(
        col("tasks") * MAX_HOT_KEYS >= materialized.agg(F.sum("tasks")).first()[0]
    )
    salt_count = least(F.max("tasks"), lit(max_salts)).cast("int").alias(_WAYS)
    return materialize(
        hot_groups.groupBy(_hash(col("key")).alias("_hash")).agg(salt_count)
    )


def _hash(key: Column) -> Column:
    """Hash the key as a string so both sides of a join match, even with integer keys of different widths."""
    return xxhash64(key.cast("string"))
