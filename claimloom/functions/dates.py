"""Date expressions. Periods are expressed as date ranges to enable data skipping in Parquet scans."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, current_date, lit, trunc


def year_start(year: int) -> date:
    """Return the first day of the year."""
    return date(year, 1, 1)


def year_end(year: int) -> date:
    """Return the last day of the year."""
    return date(year, 12, 31)


def days_in_year(year: int) -> int:
    """Return the number of days in the year, accounting for leap years."""
    return (year_start(year + 1) - year_start(year)).days


def in_year(date_col: str, year: int) -> Column:
    """Check whether the date column falls in the calendar year."""
    return col(date_col).between(year_start(year), year_end(year))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def one_year_before(as_of: date | None) -> Column:
    """Return the start of the trailing twelve months ending at ``as_of``, or today if it is None."""
    return add_months(lit(as_of) if as_of else current_date(), -12)


def age_at_year_end(year: Column | int, birth_date: Column | str = "dob") -> Column:
    """Compute age on the last day of the year."""
    return year - F.year(birth_date)
