"""Data-quality and payment-integrity checks for source tables that enforce no key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
)

from claimloom.functions.claims import (
    CLAIM_STATUSES,
    SERVICE_TYPES,
    is_approved,
    is_denied,
    all_not_null,
)
from claimloom.functions.money import cents, cents_to_dollars, total
from claimloom.operators.enrollment import build_coverage_spans, spans_cover
from claimloom.operators.skew import merge_and_colocate, join_parent


def get_value_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that flags invalid medical claim rows. Null amounts are not violations."""
    billed = col("billed_amt")
    allowed = col("allowed_amt")
    paid = col("paid_amt")

    def is_null_or_not_in(column: str, values: tuple[str, ...]) -> Column:
        return col(column).isNull() | ~col(column).isin(*values)

    return {
        "allowed_above_billed": allowed > billed,
        "paid_above_allowed": paid > allowed,
        "negative_amount": least(billed, allowed, paid) < 0,
        "denied_but_paid": is_denied() & (paid != 0),
        "unknown_status": is_null_or_not_in("claim_status", CLAIM_STATUSES),
        "unknown_service_type": is_null_or_not_in("service_type", SERVICE_TYPES),
    }


def audit_claim_values(claims: DataFrame) -> DataFrame:
    """Validate claims against ``get_value_rules`` and count the violating rows per claim and rule."""
    violations = [
        when(condition, rule) for rule, condition in get_value_rules().items()
    ]
    return (
        claims.where(coalesce(*violations).isNotNull())
        .select("claim_id", explode(array_compact(array(*violations))).alias("rule"))
        .groupBy("claim_id", "rule")
        .agg(count("*").alias("row_count"))
    )


def claims_outside_enrollment(
    members: DataFrame, claims: DataFrame, fills: DataFrame
) -> DataFrame:
    """Find claims and fills of known members that are dated outside the member's coverage spans."""
    key_columns = ("source", "record_id", "member_id", "event_date")
    events = (
        claims.select(
            lit("medical"), "claim_id", "member_id", "service_date", "paid_amt"
        )
        .union(
            fills.select(lit("pharmacy"), "rx_id", "member_id", "fill_date", "paid_amt")
        )
        .toDF(*key_columns, "paid_amt")
        .where(all_not_null("member_id", "event_date"))
    )
    return (
        join_parent(events, build_coverage_spans(members), "member_id")
        .where(~spans_cover(col("event_date")))
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"), total("paid_amt").alias("paid_amt"))
    )


def duplicate_billing(claims: DataFrame) -> DataFrame:
    """Find services approved under multiple claim IDs, with the excess paid on all but the smallest ID.

    A service is keyed by member, provider, service date and procedure. A claim resubmitted under
    the same ID is not flagged; its rows are deduplicated to the highest paid amount.
    """
    service_key = ("member_id", "provider_id", "service_date", "procedure_code")
    approved = claims.where(is_approved() & all_not_null(*service_key)).select(
        *service_key, "claim_id", "paid_amt"
    )

    def find_duplicate_services(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*service_key, "claim_id")
            .agg(coalesce(cents(F.max("paid_amt")), lit(0)).alias("cents"))
            .groupBy(*service_key)
            .agg(
                count("*").alias("claim_count"),
                F.min("claim_id").alias("first_claim_id"),
                cents_to_dollars(F.sum("cents") - min_by("cents", "claim_id")).alias(
                    "excess_paid"
                ),
            )
            .where(col("claim_count") > 1)
        )

    return merge_and_colocate(
        approved, find_duplicate_services, "member_id", "service_date"
    )
