"""Run a model's verified queries and combine their results into a common schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from claimloom.functions.money import MONEY_TOTAL_TYPE
from claimloom.metrics.query import Metrics
from claimloom.operators.frames import union_all
from claimloom.operators.ranking import number_distinct_rows
from claimloom.sources.storage import materialize


def build_report_rows(
    metrics: Metrics, names: Sequence[str], encode_row: Callable[[DataFrame], Column]
) -> DataFrame:
    """Return (report, row, row_no) for each row of the named queries, numbered from 1 in each query's order.

    ``encode_row`` builds the ``row`` column from a query result and must produce the same type for every query.
    """
    # An empty placeholder provides the output schema when no queries are given.
    reports = {name: metrics.verified(name) for name in names} or {
        "": metrics.spark.range(0)
    }
    row_order = monotonically_increasing_id().alias("at")
    combined_df = union_all(
        report.select(
            lit(name).alias("report"), encode_row(report).alias("row"), row_order
        )
        for name, report in reports.items()
    )
    return number_distinct_rows(
        materialize(combined_df), ["report"], ["at"], "row_no"
    ).drop("at")


def build_report_cells(metrics: Metrics) -> DataFrame:
    """Unpivot the results of all verified queries into one row per cell, including null cells."""
    report_rows = build_report_rows(
        metrics, [query.name for query in metrics.model.verified_queries], cells
    )
    return report_rows.select("report", "row_no", inline("row"))


def cells(report: DataFrame) -> Column:
    """Encode a row as an array of (column_name, text_value, date_value, number_value) structs.

    Only the value field matching the column's data type is populated.
    """

    def build_cell(field: StructField) -> Column:
        is_date = isinstance(
            field.dataType, (DateType, TimestampType, TimestampNTZType)
        )
        field_kind = (
            "number"
            if isinstance(field.dataType, NumericType)
            else "date" if is_date else "text"
        )
        values = (
            (col(f"`{field.name}`") if kind == field_kind else lit(None))
            .cast(sql_type)
            .alias(f"{kind}_value")
            for kind, sql_type in {
                "text": "string",
                "date": "date",
                "number": MONEY_TOTAL_TYPE,
            }.items()
        )
        return struct(lit(field.name.lower()).alias("column_name"), *values)

    return array(*map(build_cell, report.schema))
