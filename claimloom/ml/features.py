"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, lit, log1p

from claimloom.functions.dates import age_at_year_end


def member_feature_aggs() -> list[Column]:
    """Return aggregates that reduce a member's rows to one birth date, smoking status, condition and plan type."""
    return [
        F.min("dob").alias("dob"),
        bool_or("smoker_ind").alias("smoker"),
        F.min("chronic_condition").alias("condition"),
        F.min("plan_type").alias("plan_type"),
    ]


def decades_past_fifty(year: Column) -> Column:
    """Return year-end age in decades, centered at 50 so that imputing 0 for a missing age means middle age."""
    return (age_at_year_end(year) - 50) / 10


def log_amount(amount: Column | str) -> Column:
    """Apply log1p to an amount or count, treating null and negative values as 0."""
    return log1p(greatest(amount, lit(0)))
