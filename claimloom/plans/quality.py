"""Quality measures, care gaps and outreach for one measurement year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import year_end
from claimloom.plans.periods import FIRST_YEAR, MEASUREMENT_YEAR
from claimloom.quality import adherence, cohorts, gaps, measures, publishing
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables
from claimloom.sources.warehouse import Warehouse


def measure_eligibility(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = MEASUREMENT_YEAR,
) -> DataFrame:
    """Return each member's age and continuous enrollment per year, the basis of every measure denominator."""
    members = PlanTables.from_folder(spark, data_dir).members
    return cohorts.measure_eligibility(members, range(first_year, last_year + 1))


def code_set_cohort(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Build the disease and exclusion cohorts from claims through year end."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cohorts.code_set_cohort(
        tables.members, tables.medical_claims, tables.code_sets, year_end(year)
    )


def lookback_evidence(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Find the latest screening per member and screening type within that type's lookback period."""
    tables = PlanTables.from_folder(spark, data_dir)
    return cohorts.lookback_evidence(
        tables.medical_claims, tables.code_sets, year_end(year)
    )


def latest_lab_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lab result per member, test and year."""
    return cohorts.get_latest_lab_results(
        PlanTables.from_folder(spark, data_dir).lab_results
    )


def days_covered(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per member and therapy class."""
    tables = PlanTables.from_folder(spark, data_dir)
    return adherence.days_covered(tables.pharmacy_claims, tables.formulary, year)


def colorectal_screening(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Flag members aged 45 to 75 who are up to date on colorectal cancer screening."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.COLORECTAL_SCREENING, year
    )


def diabetes_eye_exam(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Show which members with diabetes had a retinal exam in the year."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.DIABETES_EYE_EXAM, year
    )


def hba1c_poor_control(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Show which members with diabetes have a latest HbA1c result above 9.0; here lower is better."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.HBA1C_POOR_CONTROL, year
    )


def adherence_diabetes(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Flag members on oral diabetes drugs with a PDC of at least 80% for the first class filled in the year."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.ADHERENCE_DIABETES, year
    )


def adherence_hypertension(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Flag members with hypertension whose PDC for ACE inhibitors or ARBs is at least 80% for the year."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.ADHERENCE_HYPERTENSION, year
    )


def breast_screening(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Flag women aged 50 to 74 who had a mammogram in the last two years."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.BREAST_SCREENING, year
    )


def statin_use(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Flag members with cardiovascular disease who filled a statin in the year."""
    return measures.evaluate_measure(
        PlanTables.from_folder(spark, data_dir), measures.STATIN_USE, year
    )


def measure_scorecard(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Run all seven measures and report each plan's rates against the four-star targets."""
    tables = PlanTables.from_folder(spark, data_dir)
    return gaps.measure_scorecard(measures.member_outcomes(tables, year))


def star_percentiles(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Rank plans on each measure, assigning five stars from the 90th percentile and four from the 75th."""
    return gaps.star_percentiles(measure_scorecard(spark, data_dir, year))


def care_gaps(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """List open care gaps, where an eligible member lacks the service or result that a measure requires."""
    return gaps.care_gaps(
        measures.member_outcomes(PlanTables.from_folder(spark, data_dir), year)
    )


def outreach_priority(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR, k: int = 25
) -> DataFrame:
    """Build a call list of the members with the most open gaps for each primary care physician."""
    tables = PlanTables.from_folder(spark, data_dir)
    return gaps.outreach_priority(
        measures.member_outcomes(tables, year), tables.members, k
    )


def adherence_outreach(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """List members just below the adherence threshold, who are the best candidates for outreach."""
    return gaps.find_adherence_outreach_members(
        PlanTables.from_folder(spark, data_dir), year
    )


def gap_closure_by_cohort(
    spark: SparkSession,
    data_dir: str,
    year: int = MEASUREMENT_YEAR,
    since: date | None = None,
) -> DataFrame:
    """Compute each cohort's year-end closure rate for gaps open on ``since`` (September 30 by default)."""
    return gaps.gap_closure_by_cohort(
        PlanTables.from_folder(spark, data_dir), year, since or date(year, 9, 30)
    )


def rolling_care_gaps(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Count each measure's open gaps at every quarter end, using claims dated on or before that date."""
    quarter_ends = [
        date(year, 3, 31),
        date(year, 6, 30),
        date(year, 9, 30),
        year_end(year),
    ]
    return gaps.compute_gap_trend(
        measures.member_outcomes(
            PlanTables.from_folder(spark, data_dir), year, quarter_ends
        )
    )


def statin_prescribing_gaps(
    spark: SparkSession, data_dir: str, year: int = MEASUREMENT_YEAR
) -> DataFrame:
    """Count each provider's cardiovascular patients without a statin, for outreach to prescribers."""
    return gaps.compute_statin_prescribing_gaps(
        PlanTables.from_folder(spark, data_dir), year
    )


def publish_quality_tables(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    namespace: str = "claimloom_quality",
    year: int = MEASUREMENT_YEAR,
) -> DataFrame:
    """Run the measures once, write the scorecard, ratings, gaps and call lists as tables, and return row counts."""
    warehouse = Warehouse(
        resolve_output_folder(spark, destination, "quality"), namespace
    )
    return publishing.publish_quality_tables(
        warehouse, PlanTables.from_folder(spark, data_dir), year
    )
