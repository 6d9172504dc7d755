"""Audits of all claims against the formulary and the medical benefit schedule."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.benefits import (
    accumulator,
    authorizations,
    courses,
    medical,
    payment_review,
    pharmacy,
)
from claimloom.benefits.schedule import STANDARD_MEDICAL
from claimloom.plans.periods import AS_OF
from claimloom.sources.tables import PlanTables


def rx_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member cost share for each fill from its formulary tier."""
    tables = PlanTables.from_folder(spark, data_dir)
    return pharmacy.rx_cost_share(tables.pharmacy_claims, tables.formulary)


def prior_auth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the fills that need prior authorization, with the reason."""
    tables = PlanTables.from_folder(spark, data_dir)
    return pharmacy.prior_auth_flags(tables.pharmacy_claims, tables.formulary)


def glp1_claims_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each member's first GLP-1 fill for diabetes against the coverage criteria."""
    tables = PlanTables.from_folder(spark, data_dir)
    return pharmacy.glp1_claims_criteria(
        tables.pharmacy_claims,
        tables.medical_claims,
        tables.lab_results,
        tables.formulary,
    )


def step_therapy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-cost diabetes and lipid drugs that were filled before the first-line drug was tried."""
    tables = PlanTables.from_folder(spark, data_dir)
    return pharmacy.step_therapy_audit(tables.pharmacy_claims, tables.formulary)


def mail_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the third and later retail fills of a maintenance drug, which should have used mail order."""
    tables = PlanTables.from_folder(spark, data_dir)
    return pharmacy.mail_order_audit(tables.pharmacy_claims, tables.formulary)


def preventive_frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check preventive services against the age, gender, network and frequency rules for no-cost coverage."""
    tables = PlanTables.from_folder(spark, data_dir)
    return medical.preventive_frequency_audit(
        tables.members, tables.medical_claims, tables.providers, tables.code_sets
    )


def visit_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each medical visit its copay from the benefit schedule."""
    tables = PlanTables.from_folder(spark, data_dir)
    return medical.visit_cost_share(
        tables.medical_claims, tables.providers, tables.code_sets
    )


def therapy_visit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count therapy visits per year, and flag those that need authorization or exceed the limit."""
    tables = PlanTables.from_folder(spark, data_dir)
    return medical.flag_therapy_visit_limits(tables.medical_claims, tables.code_sets)


def er_admission_waiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waive the emergency copay where the visit led directly to a hospital admission."""
    return medical.er_admission_waiver(
        PlanTables.from_folder(spark, data_dir).medical_claims
    )


def equipment_cost_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag medical equipment whose price or cumulative rental cost requires authorization."""
    tables = PlanTables.from_folder(spark, data_dir)
    return medical.flag_equipment_cost_auth(tables.medical_claims, tables.code_sets)


def out_of_pocket_accumulator(
    spark: SparkSession,
    data_dir: str,
    maximum: int = STANDARD_MEDICAL.out_of_pocket_maximum,
) -> DataFrame:
    """Accumulate each member's in-network cost shares, capped at the annual out-of-pocket maximum."""
    cost_shares = accumulator.compute_daily_cost_shares(
        PlanTables.from_folder(spark, data_dir)
    )
    return accumulator.apply_yearly_maximum(cost_shares, maximum)


def prior_auth_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the annual authorization periods with fills of restricted drugs, to show which renewals were due."""
    tables = PlanTables.from_folder(spark, data_dir)
    return authorizations.find_prior_auth_renewals(
        tables.pharmacy_claims, tables.formulary
    )


def glp1_continuation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether HbA1c was tested and had improved when GLP-1 therapy continued beyond three months."""
    tables = PlanTables.from_folder(spark, data_dir)
    return authorizations.glp1_continuation_check(
        tables.pharmacy_claims, tables.lab_results, tables.formulary
    )


def formulary_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members who fill non-formulary drugs, with the paid amounts."""
    tables = PlanTables.from_folder(spark, data_dir)
    return authorizations.formulary_exceptions(tables.pharmacy_claims, tables.formulary)


def hmo_referral_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag HMO members' specialist visits that have no recent primary care visit to support a referral."""
    tables = PlanTables.from_folder(spark, data_dir)
    return authorizations.audit_referrals(
        tables.members, tables.medical_claims, tables.providers
    )


def benefit_year_statement(
    spark: SparkSession,
    data_dir: str,
    maximum: int = STANDARD_MEDICAL.out_of_pocket_maximum,
    out_of_network_maximum: int = STANDARD_MEDICAL.out_of_network_maximum,
) -> DataFrame:
    """Report each member's annual payments toward the in-network and out-of-network maximums."""
    schedule = replace(
        STANDARD_MEDICAL,
        out_of_pocket_maximum=maximum,
        out_of_network_maximum=out_of_network_maximum,
    )
    return accumulator.benefit_year_statement(
        PlanTables.from_folder(spark, data_dir), schedule
    )


def pharmacy_payment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review every fill against the mail-order, step therapy and initial supply rules, with the amount at risk."""
    tables = PlanTables.from_folder(spark, data_dir)
    return payment_review.flag_fills_for_review(
        tables.pharmacy_claims, tables.formulary
    )


def medication_episodes(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Group fills into continuous treatment episodes, to show therapy gaps and long-term opioid use."""
    tables = PlanTables.from_folder(spark, data_dir)
    return courses.medication_episodes(
        tables.pharmacy_claims, tables.formulary, as_of or date.today()
    )
