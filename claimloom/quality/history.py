"""Member-level facts, computed once for all quality measures.

Each measure declares the facts it depends on. A fact is either one of the constants below or a code
set name, which resolves to the date of the member's latest claim in that set. Facts are aggregated
per member and ``as_of`` date, so multiple measures and snapshots share the same scans, and the
inputs to downstream joins have one row per join key.
"""

from collections.abc import Iterator, Sequence, Set
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from claimloom.functions.claims import all_not_null
from claimloom.functions.dates import in_year, year_end
from claimloom.functions.labs import is_hba1c, latest_result
from claimloom.operators.code_sets import CodeSets
from claimloom.operators.skew import colocate, join_parent
from claimloom.quality.adherence import aggregate_daily_supply, compute_supply_coverage
from claimloom.sources.tables import PlanTables

KEY_COLUMNS = ["member_id", "as_of"]

# Date facts: the latest I10 claim, and the year's latest specialist eye exam and latest statin fill.
ESSENTIAL_HYPERTENSION = "essential_hypertension"
SPECIALIST_EYE_EXAM = "specialist_eye_exam"
STATIN_FILL = "statin_fill"

# Structs of (fill_count, index_class, covered_days) for the year.
ORAL_DIABETES_SUPPLY = "oral_diabetes_supply"
RAS_ANTAGONIST_SUPPLY = "ras_antagonist_supply"

# A struct of (result_date, result_id, result_value) for the year's latest result.
LATEST_HBA1C = "latest_hba1c"

EYE_SPECIALTIES = ("Ophthalmology", "Optometry")
FILL_CLASSES = {
    STATIN_FILL: ("statin_generic", "statin_potent", "statin_brand"),
    ORAL_DIABETES_SUPPLY: (
        "metformin",
        "sulfonylurea",
        "dpp4",
        "sglt2",
        "thiazolidinedione",
    ),
    RAS_ANTAGONIST_SUPPLY: ("ace_inhibitor", "arb"),
}

# ACE inhibitors and ARBs are interchangeable, so their supply is pooled. Diabetes classes are taken concurrently.
POOLED_SUPPLY = (RAS_ANTAGONIST_SUPPLY,)


class MemberHistory:
    """Point-in-time member facts for one measurement year, computed for each ``as_of`` date."""

    def __init__(self, tables: PlanTables, year: int, as_of: Sequence[date]):
        self.tables = tables
        self.year = year
        self.as_of = sorted(set(as_of))

    def frames(self, facts: Set[str]) -> Iterator[DataFrame]:
        """Yield DataFrames, each unique on ``KEY_COLUMNS``, that together provide a column for each fact."""
        fill_facts = sorted(facts & FILL_CLASSES.keys())
        if claim_facts := sorted(facts - {*fill_facts, LATEST_HBA1C}):
            yield self._latest_claims(claim_facts)
        if fill_facts:
            yield self._fills(fill_facts)
        if LATEST_HBA1C in facts:
            yield self._latest_hba1c()

    def snapshots(self, df: DataFrame, date_col: str | None = None) -> DataFrame:
        """Replicate each row per ``as_of`` date, keeping only dates on or after ``date_col`` if it is given."""
        exploded = df.withColumn("as_of", explode(lit(self.as_of)))
        if date_col is None:
            return exploded
        return exploded.where(
            (col(date_col) <= self.as_of[-1]) & (col(date_col) <= col("as_of"))
        )

    @cached_property
    def _code_sets(self) -> CodeSets:
        return CodeSets(self.tables.code_sets)

    def _latest_claims(self, facts: Sequence[str]) -> DataFrame:
        set_names = [
            "eye_exam" if fact == SPECIALIST_EYE_EXAM else fact
            for fact in facts
            if fact != ESSENTIAL_HYPERTENSION
        ]
        is_hypertension = (col("icd10_code") == "I10") & (
            ESSENTIAL_HYPERTENSION in facts
        )
        matched_claims = self._code_sets.matching(
            self.tables.medical_claims, set_names, or_where=is_hypertension
        )
        flagged = matched_claims.withColumn(ESSENTIAL_HYPERTENSION, is_hypertension)
        if SPECIALIST_EYE_EXAM in facts:
            eye_doctors = self.tables.providers.where(
                col("specialty").isin(*EYE_SPECIALTIES)
            )
            eye_doctors = eye_doctors.select(
                "provider_id", lit(True).alias("by_eye_doctor")
            ).distinct()
            is_exam = (
                col("eye_exam")
                & col("by_eye_doctor")
                & in_year("service_date", self.year)
            )
            flagged = join_parent(
                flagged, eye_doctors, "provider_id", "left"
            ).withColumn(SPECIALIST_EYE_EXAM, is_exam)
        if len(self.as_of) > 1:
            # Partition by member first; otherwise every map task would hold nearly all members, once per snapshot.
            flagged = colocate(flagged, "member_id", keys_of=self.tables.medical_claims)
        latest_date_aggs = (
            F.max(when(col(fact), col("service_date"))).alias(fact) for fact in facts
        )
        return (
            self.snapshots(flagged, "service_date")
            .groupBy(KEY_COLUMNS)
            .agg(*latest_date_aggs)
        )

    def _latest_hba1c(self) -> DataFrame:
        is_hba1c_in_year = is_hba1c() & in_year("result_date", self.year)
        results = self.snapshots(
            self.tables.lab_results.where(is_hba1c_in_year), "result_date"
        )
        return results.groupBy(KEY_COLUMNS).agg(latest_result().alias(LATEST_HBA1C))

    def _fills(self, facts: Sequence[str]) -> DataFrame:
        fact = col("fact")
        therapy_class = col("therapy_class")
        fact_for_class = coalesce(
            *(when(therapy_class.isin(*FILL_CLASSES[name]), name) for name in facts)
        )
        drugs = (
            self.tables.formulary.withColumn("fact", fact_for_class)
            .where(all_not_null("fact"))
            .select(
                "drug_name",
                "fact",
                when(fact.isin(*POOLED_SUPPLY), fact)
                .otherwise(therapy_class)
                .alias("pool"),
            )
        )
        # Statin fills count regardless of days supply, but only within the measurement year.
        is_statin = fact == STATIN_FILL
        relevant_fills = (
            join_parent(
                self.tables.pharmacy_claims,
                drugs.select("drug_name", "fact"),
                "drug_name",
            )
            .where(~is_statin | in_year("fill_date", self.year))
            .withColumn("days_supply", when(is_statin, 1).otherwise(col("days_supply")))
        )
        if facts == [STATIN_FILL]:
            fills = self.snapshots(
                relevant_fills.where(in_year("fill_date", self.year)), "fill_date"
            )
            return fills.groupBy(KEY_COLUMNS).agg(F.max("fill_date").alias(STATIN_FILL))
        fills = self.snapshots(
            aggregate_daily_supply(
                relevant_fills, drugs, year_end(self.year), len(self.as_of)
            ),
            "fill_date",
        )

        def aggregate_fact(name: str) -> Column:
            if name == STATIN_FILL:
                return F.max(when(is_statin, col("last_fill_date")))
            index_therapy = F.min(
                when(fact == name, struct("first_fill_day", "pool", "covered_days"))
            )
            fill_count = F.sum(when(fact == name, col("fill_count"))).alias(
                "fill_count"
            )
            return struct(
                fill_count,
                index_therapy["pool"].alias("index_class"),
                index_therapy["covered_days"].alias("covered_days"),
            )

        coverage = compute_supply_coverage(
            fills, [*KEY_COLUMNS, "fact", "pool"], self.year
        )
        return coverage.groupBy(KEY_COLUMNS).agg(
            *(aggregate_fact(name).alias(name) for name in facts)
        )
