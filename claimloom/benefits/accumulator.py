"""Yearly out-of-pocket maximum accumulators over a member's combined medical and pharmacy cost shares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    year,
)

from claimloom.benefits.medical import compute_claim_copays, get_emergency_events
from claimloom.benefits.pharmacy import rx_cost_share
from claimloom.benefits.schedule import (
    STANDARD_MEDICAL,
    STANDARD_PHARMACY,
    MedicalSchedule,
    PharmacySchedule,
)
from claimloom.functions.claims import all_not_null
from claimloom.functions.money import cents, cents_to_dollars, total
from claimloom.operators.skew import colocate, merge_and_colocate
from claimloom.sources.storage import materialize
from claimloom.sources.tables import PlanTables


def compute_daily_cost_shares(
    tables: PlanTables,
    medical: MedicalSchedule = STANDARD_MEDICAL,
    pharmacy: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Compute each member's daily in-network cost share as ``day_share``, after emergency copay waivers.

    All fills are treated as in network. A fill submitted at several prices is deduplicated to the highest.
    """
    daily_shares = _compute_daily_cost_share_cents(
        tables, medical, pharmacy, col("in_network")
    ).where(col("inside") > 0)
    return daily_shares.select(
        "member_id", "share_date", cents_to_dollars("inside").alias("day_share")
    )


def benefit_year_statement(
    tables: PlanTables,
    medical: MedicalSchedule = STANDARD_MEDICAL,
    pharmacy: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Summarize each member's yearly in-network and out-of-network cost shares against their respective maximums.

    ``reached_date`` is the date the maximum was reached, or null if it was not. Providers not known to be in
    network are treated as out of network. Members do not need to exist in the members table.
    """
    year_window = Window.partitionBy("member_id", "benefit_year").orderBy("share_date")

    def build_accumulator(column: str, maximum: int) -> Column:
        fields = (
            lit(column == "inside"),
            lit(maximum * 100),
            col(column),
            col(f"{column}_so_far"),
        )
        return struct(*fields).cast(
            "struct<in_network: boolean, maximum: long, cents: long, so_far: long>"
        )

    total_share = F.sum("cents")
    maximum = col("maximum")
    member_pays = least(total_share, maximum)
    accumulators = build_accumulator(
        "inside", medical.out_of_pocket_maximum
    ), build_accumulator("outside", medical.out_of_network_maximum)
    return (
        _compute_daily_cost_share_cents(tables, medical, pharmacy, lit(True))
        .withColumn("benefit_year", year("share_date"))
        .withColumns(
            {
                f"{column}_so_far": F.sum(column).over(year_window)
                for column in ("inside", "outside")
            }
        )
        .select("member_id", "benefit_year", "share_date", inline(array(*accumulators)))
        .where(col("cents") > 0)
        .groupBy("member_id", "benefit_year", "in_network", "maximum")
        .agg(
            cents_to_dollars(total_share).alias("cost_share"),
            cents_to_dollars(member_pays).alias("member_pays"),
            cents_to_dollars(total_share - member_pays).alias("plan_absorbs"),
            cents_to_dollars(maximum - member_pays).alias("remaining"),
            F.min(when(col("so_far") >= maximum, col("share_date"))).alias(
                "reached_date"
            ),
        )
        .drop("maximum")
    )


def apply_yearly_maximum(
    shares: DataFrame, maximum: int, payer: str = "member_id"
) -> DataFrame:
    """Split each daily cost share into the payer's portion and the plan's portion above the yearly maximum.

    ``shares`` has one row per payer and ``share_date``, so each window partition has at most 366 rows.
    """
    share = col("cents")
    running_total = col("running")
    cap = lit(maximum * 100)
    year_window = Window.partitionBy(payer, year("share_date")).orderBy("share_date")
    accumulated = least(running_total, cap)
    member_pays = accumulated - least(running_total - share, cap)
    return (
        shares.withColumn("cents", cents("day_share"))
        .withColumn(
            "running",
            F.sum(share).over(year_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(
            payer,
            "share_date",
            "day_share",
            cents_to_dollars(accumulated).alias("accumulated"),
            cents_to_dollars(member_pays).alias("member_pays"),
            cents_to_dollars(share - member_pays).alias("plan_absorbs"),
        )
    )


def apply_family_maximum(
    shares: DataFrame, families: DataFrame, schedule: MedicalSchedule = STANDARD_MEDICAL
) -> DataFrame:
    """Compute each family's daily payment after applying the individual and family maximums.

    ``families`` has one (member_id, family_id) row per family member. Unmatched members form single-member families
    keyed by member ID. A family's ``day_share`` is the sum of its members' daily shares after individual maximums.
    """
    member_shares = apply_yearly_maximum(shares, schedule.out_of_pocket_maximum).join(
        families, "member_id", "left"
    )
    family_id = coalesce("family_id", "member_id").alias("family_id")
    # Materialize so that sizing the shuffle by family does not recompute the member accumulators.
    member_shares = materialize(
        member_shares.select(family_id, "share_date", "member_pays")
    )
    by_family = colocate(member_shares, "family_id", "share_date").groupBy(
        "family_id", "share_date"
    )
    family_shares = by_family.agg(total("member_pays").alias("day_share"))
    return apply_yearly_maximum(
        family_shares, schedule.family_out_of_pocket_maximum, payer="family_id"
    )


def _compute_daily_cost_share_cents(
    tables: PlanTables,
    medical: MedicalSchedule,
    pharmacy: PharmacySchedule,
    visit_filter: Column,
) -> DataFrame:
    """Compute each member's daily cost share in cents for fills and for visits matching ``visit_filter``.

    ``inside`` is the in-network amount and ``outside`` is the out-of-network amount.
    """
    claims = tables.in_small_splits("medical_claims")
    fills = tables.in_small_splits("pharmacy_claims").where(
        all_not_null("rx_id", "member_id", "fill_date")
    )
    visits = compute_claim_copays(
        claims, tables.providers, tables.code_sets, medical
    ).where(visit_filter & (col("copay") > 0))
    admissions = get_emergency_events(claims, medical).where(
        all_not_null("admission_date")
    )
    priced_fills = rx_cost_share(fills, tables.formulary, pharmacy)
    member_day_key = ("member_id", "share_date")
    always_in_network = lit(True)
    charges = (
        visits.select(
            "member_id",
            "service_date",
            "benefit",
            "provider_id",
            "in_network",
            cents("copay"),
        )
        .union(
            admissions.select(
                "member_id",
                "day",
                lit("admission"),
                lit(None),
                always_in_network,
                lit(0),
            )
        )
        .union(
            priced_fills.select(
                "member_id",
                "fill_date",
                lit("pharmacy"),
                "rx_id",
                always_in_network,
                cents("member_share"),
            )
        )
        .toDF(*member_day_key, "benefit", "item", "in_network", "cents")
    )
    member_days = (
        claims.select("member_id", "service_date")
        .union(fills.select("member_id", "fill_date"))
        .toDF(*member_day_key)
    )
    benefit = col("benefit")

    def sum_cost_shares(network_filter: Column) -> Column:
        total_charges = F.sum(when(network_filter, col("cents")).otherwise(0))
        emergency_copays = F.sum(
            when(network_filter & (benefit == "emergency"), col("cents")).otherwise(0)
        )
        return total_charges - when(
            bool_or(benefit == "admission"), emergency_copays
        ).otherwise(0)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*member_day_key, "benefit", "item", "in_network")
            .agg(F.max("cents").alias("cents"))
            .groupBy(*member_day_key)
            .agg(
                sum_cost_shares(col("in_network")).alias("inside"),
                sum_cost_shares(~col("in_network")).alias("outside"),
            )
        )

    return merge_and_colocate(
        charges,
        aggregate_by_day,
        *member_day_key,
        keys_of=member_days.where(all_not_null(*member_day_key)),
    )
