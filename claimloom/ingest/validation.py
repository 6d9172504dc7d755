"""Validate the lines of CSV deliveries against a table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import IntegerType, LongType, StringType, VarcharType

from claimloom.functions.delimited import field_text_sql, split_fields, typed_value_sql
from claimloom.functions.lookup import lookup
from claimloom.schemas import TableSpec
from claimloom.sources.stage import parse_file_id
from claimloom.sources.tables import ACCEPTED, REJECTED

# Lineage columns for a loaded row. file_id is the number parsed from the delivery's file name.
ORIGIN_COLUMNS = {"file_id": LongType(), "line_no": IntegerType()}
REJECT_COLUMNS = {
    "file_name": StringType(),
    **ORIGIN_COLUMNS,
    "line": StringType(),
    "reason": StringType(),
}


def validate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate each non-header (file_name, line_no, line) row and add its ``outcome``. Requires no shuffle.

    Accepted lines get typed values. Rejected lines keep their raw text and get the first matching
    ``reason``: ``field_count`` (also used for malformed quoting), ``null_id``, ``too_long`` or ``bad_value``.
    """
    casts = {
        name: typed_value_sql(field, spec.columns[name])
        for name, field in _field_column_names(spec).items()
    }
    return (
        _with_fields(lines, len(spec.columns))
        .selectExpr("*", *(f"{cast_sql} AS {name}" for name, cast_sql in casts.items()))
        .withColumns(
            {
                "file_id": parse_file_id(),
                "reason": _reject_reason(spec, has_values=True),
            }
        )
        .selectExpr(
            "file_name",
            *ORIGIN_COLUMNS,
            *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in spec.columns),
            "if(reason IS NULL, NULL, line) AS line",
            "reason",
            f"if(reason IS NULL, '{ACCEPTED}', '{REJECTED}') AS outcome",
        )
    )


def with_reject_reasons(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Validate each line against its ``target_table`` schema in a single pass and add the reject ``reason``."""
    reason = lookup("target_table", {spec.name: _reject_reason(spec) for spec in specs})
    parsed = _with_fields(lines, max(len(spec.columns) for spec in specs))
    # The generator blocks predicate pushdown on the reason, which would otherwise split each line many times.
    return parsed.select(*lines.columns, explode(array(reason)).alias("reason"))


def _with_fields(lines: DataFrame, count: int) -> DataFrame:
    """Drop header lines, then add the ``fields`` array and a text column for each of the first ``count`` fields."""
    return (
        lines.where(col("line_no") > 1)
        .withColumn("fields", split_fields(col("line")))
        .selectExpr(
            "*",
            *(
                f"{field_text_sql(f'get(fields, {index})')} AS field_{index}"
                for index in range(count)
            ),
        )
    )


def _field_column_names(spec: TableSpec) -> dict[str, str]:
    return {name: f"field_{index}" for index, name in enumerate(spec.columns)}


def _reject_reason(spec: TableSpec, has_values: bool = False) -> Column:
    """Return a line's reject reason, or null if valid. ``has_values`` reuses typed columns instead of reparsing."""
    field_columns = _field_column_names(spec)
    length_checks = []
    cast_checks = []
    for name, data_type in spec.columns.items():
        if isinstance(data_type, VarcharType):
            length_checks.append(f"length({field_columns[name]}) > {data_type.length}")
        else:
            value_sql = (
                name if has_values else typed_value_sql(field_columns[name], data_type)
            )
            cast_checks.append(
                f"{field_columns[name]} IS NOT NULL AND {value_sql} IS NULL"
            )
    return expr(f"""
        CASE WHEN size(fields) != {len(field_columns)} THEN 'field_count'
             WHEN {field_columns[spec.id_column]} IS NULL THEN 'null_id'
             WHEN {" OR ".join(length_checks) or "false"} THEN 'too_long'
             WHEN {" OR ".join(cast_checks) or "false"} THEN 'bad_value'
        END
    """)
