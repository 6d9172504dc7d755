"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def constant_array(rows: Iterable[Sequence], schema_ddl: str) -> Column:
    """Build a constant array of structs from a small number of rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(constant_array(rows, schema_ddl))
    )
