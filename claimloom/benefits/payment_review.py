"""Audit fills against the formulary's payment rules and report the plan-paid amount at risk."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, greatest, lit, when

from claimloom.benefits.pharmacy import FILL_KEY_COLUMNS, in_therapy_class
from claimloom.benefits.schedule import STANDARD_PHARMACY, PharmacySchedule
from claimloom.functions.claims import all_not_null
from claimloom.operators.ranking import number_distinct_rows
from claimloom.operators.skew import join_parent
from claimloom.schemas import MONEY
from claimloom.sources.storage import materialize

RULES = ("mail_order", "step_one", "step_two", "initial_supply")


def flag_fills_for_review(
    fills: DataFrame,
    formulary: DataFrame,
    schedule: PharmacySchedule = STANDARD_PHARMACY,
) -> DataFrame:
    """Return one row per fill that violates a rule, with a flag per rule and the full paid amount in ``at_stake``.

    ``mail_order``: a maintenance drug exceeded the allowed number of retail fills.
    ``step_one``, ``step_two``: a drug was filled with no fill of that prerequisite step on an earlier day.
    ``initial_supply``: the cumulative GLP-1 days supply within the initial period exceeded the period's length.

    Duplicate fills are merged, keeping the maximum supply and amount; null and negative values are treated
    as 0. Fills without a member, a date or a formulary drug are excluded.
    """
    is_retail = col("days_supply").between(1, schedule.period_days).eqNullSafe(True)
    deduplicated = fills.where(all_not_null(*FILL_KEY_COLUMNS)).groupBy(
        *FILL_KEY_COLUMNS
    )
    deduplicated = deduplicated.agg(
        greatest(F.max("days_supply"), lit(0)).alias("supply"),
        greatest(F.max("paid_amt"), lit(0)).cast(MONEY).alias("at_stake"),
        bool_or(is_retail).alias("retail"),
    )
    enriched = materialize(
        join_parent(deduplicated, formulary, "drug_name", keys_of=fills)
    )

    is_retail_maintenance = col("maintenance") & col("retail")
    numbered = number_distinct_rows(
        enriched.where(is_retail_maintenance),
        ["member_id", "drug_name"],
        ["fill_date", "rx_id"],
        "no",
    )
    all_fills = numbered.unionByName(
        enriched.where(~is_retail_maintenance), allowMissingColumns=True
    )
    join_keys = ["member_id", "therapy_class", "fill_date"]
    return (
        join_parent(
            all_fills,
            materialize(_find_history_violations(enriched, schedule)),
            join_keys,
            "left",
            keys_of=enriched,
        )
        .withColumn("mail_order", col("no") > schedule.retail_fills_allowed)
        .fillna(False, list(RULES))
        .where(reduce(or_, map(col, RULES)))
        .select(*FILL_KEY_COLUMNS, "therapy_class", *RULES, "at_stake")
    )


def _find_history_violations(fills: DataFrame, schedule: PharmacySchedule) -> DataFrame:
    """Return each member, therapy class and fill date that violates a rule based on fill history.

    Each window partition has at most one row per class and day, regardless of the member's fill count.
    """
    fill_date = col("fill_date")
    window = Window.partitionBy("member_id").orderBy("fill_date")
    is_glp1 = in_therapy_class(*schedule.glp1_classes)
    initial_days = schedule.glp1_initial_days

    def first_fill_date(*therapy_classes: str) -> Column:
        return F.min(when(in_therapy_class(*therapy_classes), fill_date)).over(window)

    def skips_step(restricted: tuple[str, ...], *prerequisites: str) -> Column:
        return in_therapy_class(*restricted) & ~(
            first_fill_date(*prerequisites) < fill_date
        ).eqNullSafe(True)

    in_initial_period = (
        datediff(fill_date, first_fill_date(*schedule.glp1_classes)) < initial_days
    )
    flags = {
        "step_one": reduce(
            or_,
            (
                skips_step(step.restricted, step.first_step)
                for step in schedule.step_therapies
            ),
        ),
        "step_two": skips_step(schedule.after_second_step, *schedule.second_step),
        "initial_supply": is_glp1
        & in_initial_period
        & (F.sum(when(is_glp1, col("supply"))).over(window) > initial_days),
    }
    step_classes = (
        name
        for step in schedule.step_therapies
        for name in (step.first_step, *step.restricted)
    )
    return (
        fills.where(
            in_therapy_class(
                *step_classes, *schedule.second_step, *schedule.after_second_step
            )
            | is_glp1
        )
        .groupBy("member_id", "therapy_class", "fill_date")
        .agg(F.sum("supply").alias("supply"))
        .withColumns(flags)
        .where(reduce(or_, map(col, flags)))
        .drop("supply")
    )
