"""Column expressions for lab results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from claimloom.functions.claims import all_not_null


def is_complete_result() -> Column:
    """Check whether a result has a non-null member ID, test name, date and value."""
    return all_not_null("member_id", "test_name", "result_date", "result_value")


def is_hba1c() -> Column:
    """Check whether a row is a complete HbA1c result."""
    return (col("test_name") == "HbA1c") & is_complete_result()


def latest_result(condition: Column | None = None) -> Column:
    """Aggregate to the latest result as a struct, optionally filtered by ``condition``.

    Ties on date are broken by the highest ``result_id``.
    """
    result = struct("result_date", "result_id", "result_value")
    return F.max(result if condition is None else when(condition, result))
