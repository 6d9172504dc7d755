"""Tests that skew-aware joins and rankings match the standard ones and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from claimloom.functions.literals import sql_list
from claimloom.operators.code_sets import CodeSets
from claimloom.operators.ranking import (
    number_distinct_rows,
    assign_total_order,
    rank_values,
)
from claimloom.operators.skew import SALT, HotKeys, colocate, join_children, join_parent
from tests.odd_data import CODES
from tests.support import assert_rows, make_df, settings, collect_tuples


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third of the rows are duplicates with the key 'hot', and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 97).cast("string")
    )
    return spark.range(0, 900, numPartitions=8).select(
        key.alias("key"), (row_id % 3).alias("amount")
    )


@pytest.fixture
def parent(spark):
    rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("hot", "b"),
        ("5", "c"),
        ("unused", "d"),
        (None, "e"),
    ]
    return spark.createDataFrame(rows, "key string, label string")


def test_hot_keys_are_detected_and_duplicate_rows_are_salted_evenly(large_scale, facts):
    hot_keys = HotKeys.find(facts, "key")
    assert set(hot_keys.values) == {"hot", None}
    salt_counts_df = hot_keys.scatter(facts).where("key = 'hot'").groupBy(SALT).count()
    assert max(count for _, count in collect_tuples(salt_counts_df)) <= 300 / 8 + 1


def test_many_hot_keys_are_salted_and_detection_is_cached_per_dataframe(
    spark, large_scale
):
    facts_df = spark.range(0, 1200 * 30, numPartitions=6).selectExpr(
        "int(id % 1200) AS key", "id"
    )
    hot_keys = HotKeys.find(facts_df, "key")
    assert HotKeys.find(facts_df, "key") is hot_keys
    assert (
        hot_keys.scatter(facts_df)
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 20
    )
    parent_df = spark.range(1, 1300).selectExpr("id AS key", "-id AS label")
    assert_rows(
        join_parent(facts_df, parent_df, "key", "left"),
        collect_tuples(facts_df.join(parent_df, "key", "left")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_parent_matches_standard_join(any_scale, facts, parent, how):
    assert_rows(
        join_parent(facts, parent, "key", how),
        collect_tuples(facts.join(parent, "key", how)),
    )


def test_join_children_matches_standard_left_join(any_scale, facts, parent):
    # With two partitions, six of the eight salted replicas of a hot parent row match no fact row.
    assert_rows(
        join_children(parent, facts.coalesce(2), "key"),
        collect_tuples(parent.join(facts, "key", "left")),
    )


def test_join_children_broadcasts_small_parent_when_facts_are_large(
    spark, facts, parent, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = join_children(spark.createDataFrame(parent.toArrow()), facts, "key")
        joined_df.explain()
        assert_rows(joined_df, collect_tuples(parent.join(facts, "key", "left")))
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_colocate_keeps_hot_key_distributed_across_partitions(large_scale, facts):
    hot_df = (
        colocate(facts, "key")
        .withColumn("partition", spark_partition_id())
        .where("key = 'hot'")
    )
    assert hot_df.select("partition").distinct().count() == 8


def test_colocate_extends_partition_key_until_no_group_is_skewed(spark, large_scale):
    df = spark.range(0, 600, numPartitions=8).selectExpr(
        "'hot' AS key", "id % 100 AS day", "id AS item"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        day_partitions = collect_tuples(
            colocate(df, "key", "day", "item").select("day", spark_partition_id())
        )
    assert (
        len(set(day_partitions)) == 100
        and len({partition for _, partition in day_partitions}) == 8
    )


def test_total_order_computes_row_numbers_and_running_totals_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, rng.randrange(-50, 50)]), f"id{n}") for n in range(500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        unsorted_df = spark.createDataFrame(rows, "amount long, id string")
        ranking = assign_total_order(unsorted_df, [desc("amount"), "id"], col("amount"))
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    running_totals = list(accumulate(amount for amount, _ in expected))
    assert_rows(
        ranking.rows,
        [(*row, n + 1, running_totals[n]) for n, row in enumerate(expected)],
    )
    assert (ranking.row_count, ranking.grand_total) == (500, running_totals[-1])


def test_number_distinct_rows_restarts_in_every_group(spark, any_scale):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", str(rng.randrange(40))]),
            rng.choice("ab"),
            rng.randrange(80),
        )
        for _ in range(600)
    ]
    group_counts, expected = Counter(), []
    for row in sorted(set(rows)):
        group_counts[row[:2]] += 1
        expected.append((*row, group_counts[row[:2]]))
    source_df = spark.createDataFrame(rows, "key string, kind string, day int")
    assert_rows(
        number_distinct_rows(source_df, ["key", "kind"], ["day"], "number"), expected
    )


def test_rank_values_gives_ties_the_same_rank_and_leaves_gaps(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 7), ("a", None), ("b", 9)], "kind string, value int"
    )
    assert_rows(
        rank_values(df, "kind", "value", "rank"),
        [("a", 5, 1), ("a", 7, 3), ("b", 9, 1)],
    )


def test_joined_code_sets_match_inlined_code_sets(spark, odd_rows):
    claims_df = make_df(spark, "medical_claims", odd_rows["medical_claims"])
    code_sets_df = make_df(spark, "code_sets", odd_rows["code_sets"])
    inline = CodeSets(code_sets_df)
    joined = CodeSets(code_sets_df, max_inline_codes=3)
    names = [*CODES, "unlisted"]
    assert_rows(
        joined.matching(claims_df, names, or_where=True),
        collect_tuples(inline.matching(claims_df, names, or_where=True)),
    )
    assert_rows(
        joined.per_lookback(claims_df).distinct(),
        collect_tuples(inline.per_lookback(claims_df).distinct()),
    )
    assert_rows(
        joined.per_set(claims_df, names),
        collect_tuples(inline.per_set(claims_df, names)),
    )


def test_sql_literals_round_trip(spark):
    fragments = [
        "",
        "a",
        "'",
        "\\",
        '"',
        "\n",
        "%",
        "_",
        "${spark.app.name}",
        "--",
        "u0041",
        "é𝔘",
        ":x",
        "?",
    ]
    strings = sorted({first + second for first in fragments for second in fragments})
    numbers = [1e-07, -0.25, 3e22]
    row = (
        spark.range(1)
        .selectExpr(f"array{sql_list(strings)}", f"array{sql_list(numbers)}")
        .first()
    )
    assert tuple(row) == (strings, numbers)
