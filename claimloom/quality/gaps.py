"""Plan scorecards, open care gaps and outreach lists derived from quality measure outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    map_from_arrays,
    percent_rank,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.functions.dates import age_at_year_end, year_end
from claimloom.functions.lookup import lookup
from claimloom.operators.code_sets import CodeSets
from claimloom.operators.ranking import top_k_per_group
from claimloom.operators.skew import join_parent
from claimloom.quality.measures import (
    MEASURES,
    STATIN_USE,
    AdherenceRule,
    QualityMeasure,
    min_days_for_percent,
    evaluate_measure,
    build_member_facts,
    member_outcomes,
)
from claimloom.sources.tables import PlanTables

# Minimum percentile rank among plans for each star rating. No cut points are defined below four stars.
STAR_CUT_POINTS = {5: 0.90, 4: 0.75}


def measure_scorecard(
    outcomes: DataFrame, measures: Sequence[QualityMeasure] = MEASURES
) -> DataFrame:
    """Compare each measure's rate with its target, per plan or other grouping column in ``outcomes``.

    ``outcomes`` is a single snapshot of ``member_outcomes``. A member counts once in each group they belong to.
    """
    numerator = col("numerator")
    denominator = col("denominator")
    at_or_above_target = numerator >= col("target") * denominator
    (group_col,) = outcomes.schema["groups"].dataType.elementType.names
    return (
        outcomes.select(inline("groups"), "outcomes")
        .select(group_col, inline("outcomes"))
        .groupBy("measure", group_col)
        .agg(
            count("*").alias("denominator"), count_if("in_numerator").alias("numerator")
        )
        .withColumn("rate", numerator / denominator)
        .withColumn(
            "target",
            lookup("measure", {m.name: m.target for m in measures}).cast(
                "decimal(4,3)"
            ),
        )
        .withColumn("meets_target", at_or_above_target != _lower_is_better(measures))
    )


def star_percentiles(
    scorecard: DataFrame,
    group_col: str = "plan_id",
    measures: Sequence[QualityMeasure] = MEASURES,
) -> DataFrame:
    """Compute each plan's percentile rank (share of peers performing worse) and star rating per measure."""
    # Twenty-five decimal places distinguish any two fractions with 12-digit denominators.
    rate = col("numerator").cast("decimal(24,12)") / col("denominator").cast(
        "decimal(12,0)"
    )
    sort_key = when(_lower_is_better(measures), -rate).otherwise(rate)
    stars = coalesce(
        *(
            when(col("percentile") >= cutoff, rating)
            for rating, cutoff in STAR_CUT_POINTS.items()
        )
    )
    return (
        scorecard.where(all_not_null(group_col))
        .withColumn(
            "percentile",
            percent_rank().over(Window.partitionBy("measure").orderBy(sort_key)),
        )
        .select("measure", group_col, "rate", "percentile", stars.alias("stars"))
    )


def open_gaps(outcomes: DataFrame) -> DataFrame:
    """Return one row per member with open gaps, with the gap count and sorted measure names."""
    measures = sort_array(
        F.filter("outcomes", lambda outcome: outcome["has_gap"])["measure"]
    )
    gaps = outcomes.select(
        "member_id", size(measures).alias("open_gaps"), measures.alias("measures")
    )
    return gaps.where(col("open_gaps") > 0)


def care_gaps(outcomes: DataFrame) -> DataFrame:
    """Return one row per open gap, with the member's total open gap count."""
    return open_gaps(outcomes).select(
        "member_id", explode("measures").alias("measure"), "open_gaps"
    )


def compute_gap_trend(outcomes: DataFrame) -> DataFrame:
    """Count eligible members and open gaps per measure for each snapshot of ``member_outcomes``."""
    return (
        outcomes.select("as_of", inline("outcomes"))
        .groupBy("measure", "as_of")
        .agg(
            count("*").alias("eligible_members"), count_if("has_gap").alias("open_gaps")
        )
        .withColumn("gap_rate", col("open_gaps") / col("eligible_members"))
    )


def compute_statin_prescribing_gaps(tables: PlanTables, year: int) -> DataFrame:
    """Count each provider's statin-eligible cardiovascular patients and those without a statin fill.

    The prescriber is responsible for closing this gap. Each patient is attributed to the provider on
    their latest cardiovascular claim through year end, with ties broken by the lowest provider ID.
    """
    claims = tables.medical_claims.where(
        all_not_null("provider_id") & (col("service_date") <= year_end(year))
    )
    treating_providers = (
        CodeSets(tables.code_sets)
        .matching(claims, [STATIN_USE.requires])
        .groupBy("member_id")
        .agg(_min_on_latest_service_date("provider_id"))
    )
    return (
        evaluate_measure(tables, STATIN_USE, year)
        .join(treating_providers, "member_id")
        .groupBy("provider_id")
        .agg(
            count("*").alias("eligible_members"),
            count_if(~col("in_numerator")).alias("open_gaps"),
        )
        .withColumn("gap_rate", col("open_gaps") / col("eligible_members"))
    )


def outreach_priority(
    outcomes: DataFrame, members: DataFrame, k: int = 25
) -> DataFrame:
    """Return the top ``k`` members by open gap count for each primary care physician."""
    panels = (
        members.select("member_id", "pcp")
        .distinct()
        .join(open_gaps(outcomes), "member_id")
    )
    call_lists = top_k_per_group(panels, ["pcp"], [desc("open_gaps"), "member_id"], k)
    measures = array_join("measures", ",").alias("measures")
    return call_lists.select(
        "pcp", col("rank").alias("priority"), "member_id", "open_gaps", measures
    )


def find_adherence_outreach_members(
    tables: PlanTables, year: int, min_percent: int = 60
) -> DataFrame:
    """Find members who fail an adherence measure but have a PDC of at least ``min_percent`` percent."""
    measures = [
        measure for measure in MEASURES if isinstance(measure.rule, AdherenceRule)
    ]

    def build_near_miss_struct(measure: QualityMeasure) -> Column:
        result = measure.assess(year)
        covered_days = result.details["covered_days"]
        fields = struct(
            lit(measure.name).alias("measure"),
            covered_days.alias("covered_days"),
            result.details["pdc"].alias("pdc"),
            (min_days_for_percent(measure.rule.percent, year) - covered_days).alias(
                "days_short"
            ),
        )
        return when(
            result.applies
            & ~result.in_numerator
            & (covered_days >= min_days_for_percent(min_percent, year)),
            fields,
        )

    near_misses = array_compact(array(*map(build_near_miss_struct, measures)))
    return build_member_facts(tables, measures, year).select(
        "member_id", inline(near_misses)
    )


def gap_closure_by_cohort(tables: PlanTables, year: int, since: date) -> DataFrame:
    """Compute each cohort's year-end closure rate for gaps that were open on ``since``."""

    def get_measures_as_of(as_of: date, has_gap: bool) -> Column:
        outcomes = first(when(col("as_of") == as_of, col("outcomes")), ignorenulls=True)
        return F.filter(outcomes, lambda outcome: outcome["has_gap"] == has_gap)[
            "measure"
        ]

    gap_status = (
        member_outcomes(tables, year, [since, year_end(year)])
        .groupBy("member_id")
        .agg(
            get_measures_as_of(since, True).alias("were_open"),
            get_measures_as_of(year_end(year), False).alias("are_met"),
        )
    )
    return (
        gap_status.join(assign_member_cohorts(tables, year), "member_id")
        .select(explode("were_open").alias("measure"), "are_met", "cohorts")
        .select("measure", "are_met", explode("cohorts").alias("cohort_type", "cohort"))
        .groupBy("measure", "cohort_type", "cohort")
        .agg(
            count("*").alias("earlier_gaps"),
            count_if(array_contains("are_met", col("measure"))).alias("closed_gaps"),
        )
        .withColumn("closure_rate", col("closed_gaps") / col("earlier_gaps"))
    )


def assign_member_cohorts(tables: PlanTables, year: int) -> DataFrame:
    """Build each member's ``cohorts`` map from cohort type to cohort value, which may be null.

    Members have no address, so their location comes from their most recent provider as of year end.
    """
    provider_locations = (
        tables.providers.where(all_not_null("location"))
        .groupBy("provider_id")
        .agg(F.min("location").alias("location"))
    )
    visits = tables.medical_claims.where(
        all_not_null("member_id") & (col("service_date") <= year_end(year))
    )
    member_locations = (
        join_parent(
            visits.select("member_id", "provider_id", "service_date"),
            provider_locations,
            "provider_id",
        )
        .groupBy("member_id")
        .agg(_min_on_latest_service_date("location"))
    )
    members = tables.members.groupBy("member_id").agg(
        age_at_year_end(year, F.min("dob")).alias("age"),
        F.min("chronic_condition").alias("condition"),
    )
    age = col("age")
    cohorts = {
        "all": lit("all"),
        "age_band": when(age < 45, "under 45")
        .when(age < 65, "45-64")
        .when(age >= 65, "65+"),
        "condition": col("condition"),
        "location": col("location"),
    }
    cohort_map = map_from_arrays(lit(list(cohorts)), array(*cohorts.values()))
    return members.join(member_locations, "member_id", "left").select(
        "member_id", cohort_map.alias("cohorts")
    )


def _min_on_latest_service_date(column: str) -> Column:
    """Return an aggregate expression for the minimum of ``column`` among claims on the latest service date."""
    return F.min(struct(-unix_date("service_date"), column))[column].alias(column)


def _lower_is_better(measures: Sequence[QualityMeasure]) -> Column:
    return col("measure").isin(
        [measure.name for measure in measures if measure.lower_is_better]
    )
