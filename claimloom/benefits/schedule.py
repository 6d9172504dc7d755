"""Benefit rule configuration: amounts, limits and drug classes. Pass a custom schedule to audit another plan."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class StepTherapy:
    """Step therapy rule: the ``restricted`` classes are covered only after a fill of the ``first_step`` class."""

    pathway: str
    first_step: str
    restricted: tuple[str, ...]


@dataclass(frozen=True)
class PharmacySchedule:
    """Cost-sharing and prior authorization settings for the pharmacy benefit."""

    period_days: int = 30
    tier_copays: Mapping[int, int] = field(
        default_factory=lambda: {1: 10, 2: 25, 3: 50, 4: 90}
    )
    generic_tiers: tuple[int, ...] = (1, 2)
    brand_tiers: tuple[int, ...] = (3, 4)
    specialty_tier: int = 5
    specialty_coinsurance: Decimal = Decimal("0.25")
    specialty_cap: int = 250
    mail_order_days: int = 90
    mail_order_periods: int = 2
    retail_fills_allowed: int = 2
    authorized_classes: tuple[str, ...] = (
        "glp1",
        "glp1_weight",
        "biologic",
        "pcsk9",
        "oral_oncology",
        "growth_hormone",
    )
    opioid_days_allowed: int = 7
    authorization_months: int = 12
    glp1_classes: tuple[str, ...] = ("glp1", "glp1_weight")
    glp1_initial_months: int = 3
    glp1_initial_days: int = 90
    glp1_max_gap_days: int = 60
    glp1_min_hba1c_drop: Decimal = Decimal("0.5")
    glp1_metformin_days: int = 90
    glp1_min_hba1c: Decimal = Decimal("7.5")
    step_therapies: tuple[StepTherapy, ...] = (
        StepTherapy("diabetes", first_step="metformin", restricted=("insulin", "glp1")),
        StepTherapy(
            "lipid", first_step="statin_generic", restricted=("statin_brand", "pcsk9")
        ),
    )
    second_step: tuple[str, ...] = ("sulfonylurea", "dpp4")
    after_second_step: tuple[str, ...] = ("insulin", "glp1")


@dataclass(frozen=True)
class PreventiveService:
    """Eligibility rules for free coverage of a code set's service. ``every_years=1`` means once per calendar year."""

    set_name: str
    every_years: int = 1
    min_age: int | None = None
    max_age: int | None = None
    gender: str | None = None


@dataclass(frozen=True)
class MedicalSchedule:
    """Visit cost-sharing settings and limits on therapy, equipment and preventive care."""

    copays: Mapping[str, int] = field(
        default_factory=lambda: {
            "emergency": 250,
            "preventive": 0,
            "mental_health": 30,
            "physical_therapy": 40,
            "specialist": 40,
        }
    )
    primary_care_specialties: tuple[str, ...] = ("Family Medicine", "Internal Medicine")
    referral_plan_types: tuple[str, ...] = ("HMO",)
    referral_free_specialties: tuple[str, ...] = ("Gynecology", "Obstetrics/Gynecology")
    first_visit_free_specialties: tuple[str, ...] = ("Psychiatry",)
    referral_valid_days: int = 90
    admission_within_days: int = 1
    therapy_types: tuple[str, ...] = (
        "physical_therapy",
        "occupational_therapy",
        "speech_therapy",
    )
    therapy_visits_without_authorization: int = 12
    therapy_visit_limit: int = 30
    equipment_authorization_above: int = 500
    out_of_pocket_maximum: int = 4_000
    out_of_network_maximum: int = 5_000
    family_out_of_pocket_maximum: int = 8_000
    preventive_services: tuple[PreventiveService, ...] = (
        PreventiveService("wellness_visit"),
        PreventiveService("colonoscopy", every_years=10, min_age=45, max_age=75),
        PreventiveService("fecal_test", min_age=45, max_age=75),
        PreventiveService("stool_dna", min_age=45, max_age=75),
        PreventiveService("mammogram", min_age=40, gender="F"),
        PreventiveService(
            "cervical_cytology", every_years=3, min_age=21, max_age=65, gender="F"
        ),
        PreventiveService(
            "cervical_cotest", every_years=5, min_age=30, max_age=65, gender="F"
        ),
    )


STANDARD_PHARMACY = PharmacySchedule()
STANDARD_MEDICAL = MedicalSchedule()
