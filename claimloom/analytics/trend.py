"""Decomposition of the year-over-year trend in cost per member into utilization, price and service mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, lit, try_divide, when

from claimloom.functions.claims import is_approved
from claimloom.functions.dates import year_end, year_start
from claimloom.functions.money import cents, cents_to_dollars
from claimloom.operators.enrollment import covered_months_bitmask


def cost_trend_drivers(
    members: DataFrame, claims: DataFrame, fills: DataFrame, year: int
) -> DataFrame:
    """Compare ``year`` with the prior year for each care setting and drug class that has rows in both.

    ``cost_factor`` is the year-over-year ratio of paid per member month, and the product of the other three factors.
    ``use_factor`` is the ratio of rows per member month. ``price_factor`` is the cost of this year's procedures or
    drugs divided by their cost at prior-year mean prices, excluding new items. ``mix_factor`` is the residual.

    Fills and approved claims count if the paid amount is positive, including duplicates. Null is its own category.
    """
    prior_months, current_months = _count_member_months(members, year - 1, year)
    exposure_factor = lit(
        current_months / prior_months if prior_months and current_months else None
    ).cast("double")
    approved = claims.where(is_approved())
    medical = approved.select(
        lit("medical"), "service_type", "procedure_code", "service_date", "paid_amt"
    )
    pharmacy = fills.select(
        lit("pharmacy"), "drug_class", "drug_name", "fill_date", "paid_amt"
    )
    is_current = col("day") >= year_start(year)
    item_totals = (
        medical.union(pharmacy)
        .toDF("source", "category", "item", "day", "paid_amt")
        .where(
            (col("paid_amt") > 0)
            & col("day").between(year_start(year - 1), year_end(year))
        )
        .groupBy("source", "category", "item")
        .agg(
            count_if(~is_current).alias("prior_rows"),
            count_if(is_current).alias("current_rows"),
            F.sum(when(~is_current, cents("paid_amt"))).alias("prior_cents"),
            F.sum(when(is_current, cents("paid_amt"))).alias("current_cents"),
        )
    )

    def compute_pmpm_ratio(metric: str) -> Column:
        return (
            try_divide(F.sum(f"current_{metric}"), F.sum(f"prior_{metric}"))
            / exposure_factor
        )

    cost_at_prior_prices = col("current_rows") * try_divide("prior_cents", "prior_rows")
    cost_at_current_prices = when(col("prior_rows") > 0, col("current_cents"))
    return (
        item_totals.groupBy("source", "category")
        .agg(
            cents_to_dollars(F.sum("prior_cents")).alias("prior_paid"),
            cents_to_dollars(F.sum("current_cents")).alias("current_paid"),
            compute_pmpm_ratio("cents").alias("cost_factor"),
            compute_pmpm_ratio("rows").alias("use_factor"),
            try_divide(
                F.sum(cost_at_current_prices), F.sum(cost_at_prior_prices)
            ).alias("price_factor"),
        )
        .dropna(subset=["prior_paid", "current_paid"])
        .withColumn(
            "mix_factor", col("cost_factor") / (col("use_factor") * col("price_factor"))
        )
    )


def _count_member_months(members: DataFrame, *years: int) -> tuple[int | None, ...]:
    """Count member months for each year. A month counts once per plan that covers the member on its first day."""
    coverage_masks = members.groupBy("member_id", "plan_id").agg(
        *(covered_months_bitmask(str(year)).alias(str(year)) for year in years)
    )
    return tuple(
        coverage_masks.agg(*(F.sum(bit_count(str(year))) for year in years)).first()
    )
