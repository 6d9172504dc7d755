"""Eligibility and numerator definitions for the seven quality measures.

The rules are simplified from common industry measures. They are meant for internal tracking and
outreach and are not certified for regulatory reporting. Claims of any status count as evidence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bool_or,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.functions.dates import (
    age_at_year_end,
    days_in_year,
    year_end,
    year_start,
)
from claimloom.operators.enrollment import months_enrolled
from claimloom.quality import history
from claimloom.sources.tables import PlanTables

HBA1C_POOR_CONTROL_THRESHOLD = Decimal("9.0")


@dataclass(frozen=True)
class RuleResult:
    """Column expressions that evaluate a rule for a member. The member is eligible only if ``applies`` is true."""

    applies: Column
    in_numerator: Column
    details: dict[str, Column]


@dataclass(frozen=True)
class RecentServiceRule:
    """Met by any listed service within its lookback period, in calendar years including the measurement year."""

    years: Mapping[str, int]

    @property
    def facts(self) -> set[str]:
        return set(self.years)

    def assess(self, year: int) -> RuleResult:
        recent_dates = [
            when(col(fact) >= year_start(year - n + 1), col(fact))
            for fact, n in self.years.items()
        ]
        evidence_date = array_max(array(*recent_dates))
        return RuleResult(
            lit(True), evidence_date.isNotNull(), {"evidence_date": evidence_date}
        )


@dataclass(frozen=True)
class AdherenceRule:
    """Requires ``min_fills`` fills in the year. Met if the proportion of days covered (PDC) is at least ``percent``."""

    fact: str
    shows_index_class: bool = False
    min_fills: int = 2
    percent: int = 80

    @property
    def facts(self) -> set[str]:
        return {self.fact}

    def assess(self, year: int) -> RuleResult:
        supply = col(self.fact)
        covered_days = supply["covered_days"]
        details = (
            {"index_class": supply["index_class"]} if self.shows_index_class else {}
        )
        details |= {
            "covered_days": covered_days,
            "pdc": covered_days / days_in_year(year),
        }
        return RuleResult(
            supply["fill_count"] >= self.min_fills,
            covered_days >= min_days_for_percent(self.percent, year),
            details,
        )


@dataclass(frozen=True)
class LabThresholdRule:
    """Requires a lab result in the year. A member is in the numerator if the latest result exceeds ``limit``."""

    fact: str
    limit: Decimal

    @property
    def facts(self) -> set[str]:
        return {self.fact}

    def assess(self, year: int) -> RuleResult:
        result = col(self.fact)
        details = {name: result[name] for name in ("result_date", "result_value")}
        return RuleResult(
            result.isNotNull(), result["result_value"] > self.limit, details
        )


@dataclass(frozen=True)
class QualityMeasure:
    """A measure's eligible population, rule and four-star ``target`` rate.

    ``ages`` is an inclusive range on the last day of the year. ``requires`` and ``excludes`` name
    ``history`` facts from any year that serve as inclusion and exclusion criteria.
    """

    name: str
    target: Decimal
    rule: RecentServiceRule | AdherenceRule | LabThresholdRule
    ages: tuple[int, int]
    gender: str | None = None
    min_months_enrolled: int = 0
    requires: str | None = None
    excludes: str | None = None
    lower_is_better: bool = False

    @property
    def facts(self) -> set[str]:
        return self.rule.facts | {
            fact for fact in (self.requires, self.excludes) if fact
        }

    def fits(self, year: int) -> Column:
        """Return whether a members row meets the measure's age and gender criteria."""
        in_age_range = age_at_year_end(year).between(*self.ages)
        return (
            in_age_range & (col("gender") == self.gender)
            if self.gender
            else in_age_range
        )

    def assess(self, year: int) -> RuleResult:
        """Evaluate the rule and the measure's eligibility criteria on a ``build_member_facts`` row."""
        result = self.rule.assess(year)
        is_eligible = col(f"fits_{self.name}") & result.applies
        if self.min_months_enrolled:
            is_eligible &= col("months_enrolled") >= self.min_months_enrolled
        if self.requires:
            is_eligible &= all_not_null(self.requires)
        if self.excludes:
            is_eligible &= ~all_not_null(self.excludes)
        return RuleResult(is_eligible, result.in_numerator, result.details)


COLORECTAL_SCREENING = QualityMeasure(
    "colorectal_screening",
    target=Decimal("0.72"),
    rule=RecentServiceRule(
        {
            "colonoscopy": 10,
            "sigmoidoscopy": 5,
            "ct_colonography": 5,
            "stool_dna": 3,
            "fecal_test": 1,
        }
    ),
    ages=(45, 75),
    min_months_enrolled=12,
    excludes="colorectal_exclusion",
)

DIABETES_EYE_EXAM = QualityMeasure(
    "diabetes_eye_exam",
    target=Decimal("0.79"),
    rule=RecentServiceRule({history.SPECIALIST_EYE_EXAM: 1, "retinal_photo": 1}),
    ages=(18, 75),
    min_months_enrolled=11,
    requires="diabetes",
)

HBA1C_POOR_CONTROL = QualityMeasure(
    "hba1c_poor_control",
    target=Decimal("0.21"),
    rule=LabThresholdRule(history.LATEST_HBA1C, HBA1C_POOR_CONTROL_THRESHOLD),
    ages=(18, 75),
    requires="diabetes",
    lower_is_better=True,
)

ADHERENCE_DIABETES = QualityMeasure(
    "adherence_diabetes",
    target=Decimal("0.87"),
    rule=AdherenceRule(history.ORAL_DIABETES_SUPPLY, shows_index_class=True),
    ages=(18, 75),
)

ADHERENCE_HYPERTENSION = QualityMeasure(
    "adherence_hypertension",
    target=Decimal("0.87"),
    rule=AdherenceRule(history.RAS_ANTAGONIST_SUPPLY),
    ages=(18, 85),
    requires=history.ESSENTIAL_HYPERTENSION,
)

BREAST_SCREENING = QualityMeasure(
    "breast_screening",
    target=Decimal("0.78"),
    rule=RecentServiceRule({"mammogram": 2}),
    ages=(50, 74),
    gender="F",
    min_months_enrolled=12,
    excludes="mastectomy",
)

STATIN_USE = QualityMeasure(
    "statin_use",
    target=Decimal("0.88"),
    rule=RecentServiceRule({history.STATIN_FILL: 1}),
    ages=(21, 75),
    min_months_enrolled=12,
    requires="cardiovascular_disease",
)

MEASURES = (
    COLORECTAL_SCREENING,
    DIABETES_EYE_EXAM,
    HBA1C_POOR_CONTROL,
    ADHERENCE_DIABETES,
    ADHERENCE_HYPERTENSION,
    BREAST_SCREENING,
    STATIN_USE,
)


def min_days_for_percent(percent: int, year: int) -> int:
    """Return the minimum number of days that cover at least ``percent`` of the year."""
    return -(-percent * days_in_year(year) // 100)


def build_member_facts(
    tables: PlanTables,
    measures: Sequence[QualityMeasure],
    year: int,
    as_of: Sequence[date] = (),
    by: str = "plan_id",
) -> DataFrame:
    """Build one row per member and ``as_of`` date (year end by default) with the facts the measures need.

    ``groups`` holds the member's distinct values of the ``by`` column, wrapped in structs to preserve nulls.
    """
    member_history = history.MemberHistory(tables, year, as_of or [year_end(year)])
    population = tables.members.groupBy("member_id").agg(
        months_enrolled(year).alias("months_enrolled"),
        collect_set(struct(by)).alias("groups"),
        *(
            bool_or(measure.fits(year)).alias(f"fits_{measure.name}")
            for measure in measures
        ),
    )
    member_facts = member_history.snapshots(population)
    for fact_df in member_history.frames(
        set().union(*(measure.facts for measure in measures))
    ):
        member_facts = member_facts.join(fact_df, history.KEY_COLUMNS, "left")
    return member_facts


def evaluate_measure(
    tables: PlanTables, measure: QualityMeasure, year: int, as_of: date | None = None
) -> DataFrame:
    """Return the members eligible for a measure, with ``in_numerator`` and the supporting evidence."""
    result = measure.assess(year)
    return (
        build_member_facts(tables, [measure], year, [as_of] if as_of else ())
        .where(result.applies)
        .select(
            "member_id",
            lit(measure.name).alias("measure"),
            result.in_numerator.alias("in_numerator"),
            *(value.alias(name) for name, value in result.details.items()),
        )
    )


def member_outcomes(
    tables: PlanTables,
    year: int,
    as_of: Sequence[date] = (),
    measures: Sequence[QualityMeasure] = MEASURES,
    by: str = "plan_id",
) -> DataFrame:
    """Return one row per member and ``as_of`` date, with ``outcomes`` for the measures they are eligible for.

    Each outcome is a struct of (measure, in_numerator, has_gap). A care gap is open if the member is not in
    the numerator; this is inverted for lower-is-better measures. See ``build_member_facts`` for ``groups``.
    """

    def build_outcome(measure: QualityMeasure) -> Column:
        result = measure.assess(year)
        outcome = struct(
            lit(measure.name).alias("measure"),
            result.in_numerator.alias("in_numerator"),
            (result.in_numerator == measure.lower_is_better).alias("has_gap"),
        )
        return when(result.applies, outcome)

    outcomes = array_compact(array(*map(build_outcome, measures)))
    return build_member_facts(tables, measures, year, as_of, by).select(
        *history.KEY_COLUMNS, "groups", outcomes.alias("outcomes")
    )
