"""Format Python values as Spark SQL literals.

Every Column operation makes several JVM calls. Expressions with one term for each of many codes,
fields or weights are therefore built as SQL strings and passed to the JVM in a single call.
"""

import re
from collections.abc import Iterable


def sql_literal(value: str | int | float) -> str:
    """Format a value as a SQL literal, escaping special characters so it is preserved exactly."""
    if isinstance(value, str):
        # Also escape opening braces to prevent Spark's ${...} variable substitution.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def sql_list(values: Iterable[str | int | float]) -> str:
    """Format values as a parenthesized list of SQL literals."""
    return f"({', '.join(map(sql_literal, values))})"
