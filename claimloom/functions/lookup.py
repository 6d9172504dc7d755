"""Map column values using a small static lookup table."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when


def lookup(column: str, mapping: Mapping) -> Column:
    """Return the constant or expression mapped to the column's value, or null if there is no match."""
    key_col = col(column)
    return coalesce(*(when(key_col == key, value) for key, value in mapping.items()))
