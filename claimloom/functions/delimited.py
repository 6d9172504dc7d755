"""Column expressions for parsing and validating the fields of CSV deliveries.

Spark's CSV reader repairs malformed quoting, supports only one null token and parses dates and numbers leniently.
Deliveries must be rejected for exactly these errors, so lines are validated with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegerType

from claimloom.functions.literals import sql_list, sql_literal

NULL_TOKENS = ("NULL", "null", "")

# A field is either fully quoted, with embedded quotes doubled, or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'

# Accepted string format for each data type. Integers have at most five significant digits.
_VALUE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: r"(?i:true|false)",
    IntegerType: r"[+-]?0*[0-9]{1,5}",
    DecimalType: r"[+-]?[0-9]+(?:\.[0-9]+)?",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving whitespace. Malformed quoting yields an empty array."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
        unquote,
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(is_well_formed, fields)
        .otherwise(array())
    )


def field_text_sql(field: str) -> str:
    """Build a SQL expression that returns a field's text, or null if it is a null token."""
    return f"if({field} IN {sql_list(NULL_TOKENS)}, NULL, {field})"


def typed_value_sql(text_expr: str, data_type: DataType) -> str:
    """Build a SQL expression that casts ``text_expr`` to ``data_type``, returning null for invalid values.

    Amounts are rounded to the type's scale (half away from zero) and must then fit its precision.
    """
    if type(data_type) not in _VALUE_PATTERNS:
        return text_expr
    pattern = rf"\A{_VALUE_PATTERNS[type(data_type)]}\z"
    return f"if({text_expr} RLIKE {sql_literal(pattern)}, try_cast({text_expr} AS {data_type.simpleString()}), NULL)"
