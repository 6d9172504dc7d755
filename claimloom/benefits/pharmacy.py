"""Formulary rules for prescription fills: cost share, prior authorization, step therapy and mail order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, greatest, least, lit, when

from claimloom.benefits.schedule import STANDARD_PHARMACY, PharmacySchedule
from claimloom.functions.claims import all_not_null
from claimloom.functions.labs import is_hba1c, latest_result
from claimloom.functions.lookup import lookup
from claimloom.operators.frames import union_all
from claimloom.operators.ranking import number_distinct_rows
from claimloom.operators.skew import join_parent

# Composite key identifying a fill. The same rx_id can be resubmitted at a different price.
FILL_KEY_COLUMNS = ("rx_id", "member_id", "drug_name", "fill_date")


def filter_fills_by_formulary(
    fills: DataFrame, formulary: DataFrame, condition: Column
) -> DataFrame:
    """Return the fills whose formulary entry satisfies ``condition``."""
    return join_parent(
        fills, formulary.where(condition).select("drug_name"), "drug_name", "left_semi"
    )


def in_therapy_class(*therapy_classes: str) -> Column:
    """Check whether a formulary drug belongs to one of the given therapy classes."""
    return col("therapy_class").isin(*therapy_classes)


def member_share(schedule: PharmacySchedule = STANDARD_PHARMACY) -> Column:
    """Compute the member's cost share for a fill joined to the formulary, or null if it cannot be priced.

    Each full or partial supply period costs the tier's copay, with a discount for mail-order maintenance
    drugs. Specialty drugs are charged coinsurance on the paid amount, capped per period.
    """
    days_supply = col("days_supply")
    tier = col("tier")
    paid_amt = col("paid_amt")
    is_mail_order = col("maintenance") & (days_supply == schedule.mail_order_days)
    periods = when(is_mail_order, schedule.mail_order_periods).otherwise(
        ceil(days_supply / schedule.period_days)
    )
    copay = lookup("tier", schedule.tier_copays)
    coinsurance = greatest(
        F.round(paid_amt * lit(schedule.specialty_coinsurance), 2), lit(0)
    )
    capped_coinsurance = when(
        paid_amt.isNotNull(), least(coinsurance, periods * schedule.specialty_cap)
    )
    cost_share = when(tier == schedule.specialty_tier, capped_coinsurance).otherwise(
        periods * copay
    )
    return when(days_supply > 0, cost_share).cast("decimal(14,2)")


def rx_cost_share(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return every pharmacy row with its formulary tier and ``member_share``."""
    enriched = join_parent(fills, formulary, "drug_name", "left", by_rows=True)
    return enriched.select(
        *FILL_KEY_COLUMNS,
        "days_supply",
        "tier",
        member_share(schedule).alias("member_share")
    )


def prior_auth_flags(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return the fills that require prior authorization, each with the first matching reason."""
    tier = col("tier")
    has_generic = bool_or(tier.isin(*schedule.generic_tiers)).over(
        Window.partitionBy("therapy_class")
    )
    reason = (
        when(in_therapy_class(*schedule.authorized_classes), "listed_class")
        .when(tier.isin(*schedule.brand_tiers) & has_generic, "brand_with_generic")
        .when(in_therapy_class("opioid"), "opioid_supply")
    )
    restricted_drugs = formulary.select(
        "drug_name", "therapy_class", reason.alias("reason")
    ).where(all_not_null("reason"))
    return (
        join_parent(fills, restricted_drugs, "drug_name")
        .where(
            (col("reason") != "opioid_supply")
            | (col("days_supply") > schedule.opioid_days_allowed)
        )
        .select(*FILL_KEY_COLUMNS, "therapy_class", "reason")
        .distinct()
    )


def glp1_claims_criteria(
    fills: DataFrame,
    claims: DataFrame,
    lab_results: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Check each member's first GLP-1 fill for diabetes against the coverage criteria verifiable from the data.

    The criteria are a prior type 2 diagnosis, a prior metformin trial and an HbA1c at or above the threshold.
    """
    valid_fills = fills.where(all_not_null("member_id", "fill_date")).select(
        *FILL_KEY_COLUMNS, "days_supply"
    )
    first_fill_date = col("first_fill_date")
    first_glp1_fills = filter_fills_by_formulary(
        valid_fills, formulary, in_therapy_class("glp1")
    ).groupBy("member_id")
    first_glp1_fills = first_glp1_fills.agg(F.min("fill_date").alias("first_fill_date"))
    diagnoses = (
        claims.where(col("icd10_code").startswith("E11"))
        .groupBy("member_id")
        .agg(F.min("service_date").alias("diagnosed_on"))
    )
    metformin_fills = filter_fills_by_formulary(
        valid_fills.where(col("days_supply") > 0),
        formulary,
        in_therapy_class("metformin"),
    )
    metformin_trials = (
        join_parent(metformin_fills, first_glp1_fills, "member_id")
        .where(col("fill_date") < first_fill_date)
        .distinct()
        .groupBy("member_id")
        .agg(F.sum("days_supply").alias("metformin_days"))
    )
    latest_hba1c = (
        join_parent(lab_results.where(is_hba1c()), first_glp1_fills, "member_id")
        .where(col("result_date") <= first_fill_date)
        .groupBy("member_id")
        .agg(latest_result()["result_value"].alias("last_hba1c"))
    )
    has_diagnosis = (col("diagnosed_on") < first_fill_date).eqNullSafe(True)
    return (
        first_glp1_fills.join(diagnoses, "member_id", "left")
        .join(metformin_trials, "member_id", "left")
        .join(latest_hba1c, "member_id", "left")
        .fillna(0, "metformin_days")
        .select(
            "member_id",
            first_fill_date,
            has_diagnosis.alias("has_diagnosis"),
            "metformin_days",
            (
                has_diagnosis & (col("metformin_days") >= schedule.glp1_metformin_days)
            ).alias("meets_claims_criteria"),
            "last_hba1c",
            (col("last_hba1c") >= schedule.glp1_min_hba1c)
            .eqNullSafe(True)
            .alias("meets_lab_criterion"),
        )
    )


def step_therapy_audit(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return every fill of a restricted drug, flagged unless the pathway's first step was filled on an earlier day."""

    def get_pathway_drugs(pathway: str, *therapy_classes: str) -> DataFrame:
        return formulary.where(in_therapy_class(*therapy_classes)).select(
            "drug_name", lit(pathway).alias("pathway")
        )

    valid_fills = fills.where(all_not_null(*FILL_KEY_COLUMNS)).select(*FILL_KEY_COLUMNS)
    first_step_drugs = union_all(
        get_pathway_drugs(step.pathway, step.first_step)
        for step in schedule.step_therapies
    )
    restricted_drugs = union_all(
        get_pathway_drugs(step.pathway, *step.restricted)
        for step in schedule.step_therapies
    )
    first_trials = join_parent(valid_fills, first_step_drugs, "drug_name").groupBy(
        "member_id", "pathway"
    )
    first_trials = first_trials.agg(F.min("fill_date").alias("first_tried"))
    prerequisite = when(col("first_tried") < col("fill_date"), col("first_tried"))
    return (
        join_parent(
            join_parent(valid_fills, restricted_drugs, "drug_name"),
            first_trials,
            ["member_id", "pathway"],
            "left",
        )
        .select(
            *FILL_KEY_COLUMNS,
            "pathway",
            prerequisite.alias("prerequisite_date"),
            prerequisite.isNull().alias("violation")
        )
        .distinct()
    )


def mail_order_audit(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Number each member's retail fills of a maintenance drug, and flag those that required mail order.

    Fills have no pharmacy identifier, so a supply of at most one period is used as a proxy for retail.
    """
    retail_fills = fills.where(
        all_not_null("member_id", "fill_date")
        & col("days_supply").between(1, schedule.period_days)
    )
    maintenance_fills = filter_fills_by_formulary(
        retail_fills.select(*FILL_KEY_COLUMNS), formulary, col("maintenance")
    )
    numbered = number_distinct_rows(
        maintenance_fills,
        ["member_id", "drug_name"],
        ["fill_date", "rx_id"],
        "retail_fill_no",
    )
    is_violation = col("retail_fill_no") > schedule.retail_fills_allowed
    return numbered.select(
        *FILL_KEY_COLUMNS, "retail_fill_no", is_violation.alias("violation")
    )
