"""Default reporting dates for jobs."""

from datetime import date

# Reference date for the trailing twelve months. Pass ``as_of=None`` to a job to use today.
AS_OF = date(2026, 4, 15)

# The year of the quality measures and yearly cost reports, and the first year with a full claim history.
MEASUREMENT_YEAR = 2025
FIRST_YEAR = 2023

# Models train on data before this date and score data from this date onward.
SCORING_START = date(2025, 7, 1)
