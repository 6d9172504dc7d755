"""Common predicates for claim, member and provider rows. All string comparisons are exact matches."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

CLAIM_STATUSES = ("Approved", "Denied", "Pending")
SERVICE_TYPES = ("Office Visit", "Outpatient", "Inpatient", "ER", "Preventive")


def is_approved() -> Column:
    """Check whether a medical claim was approved."""
    return col("claim_status") == "Approved"


def is_denied() -> Column:
    """Check whether a medical claim was denied."""
    return col("claim_status") == "Denied"


def is_service(service_type: str) -> Column:
    """Check whether a medical claim has the given service type, one of ``SERVICE_TYPES``."""
    return col("service_type") == service_type


def is_active() -> Column:
    """Check whether a member's enrollment end date is null. A future end date does not count as active."""
    return col("enrollment_end").isNull()


def is_in_network() -> Column:
    """Check whether a provider is in the plan's network."""
    return col("network_status") == "In-Network"


def all_not_null(*columns: str) -> Column:
    """Check whether all given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, (col(column).isNotNull() for column in columns))
