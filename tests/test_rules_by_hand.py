"""Business rule tests that run jobs on small inputs against hand-computed results, including boundary cases."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.plans import JOBS
from tests.support import assert_rows, make_rows, write_folder

# Drug names match their therapy class, except where several drugs share a class.
FORMULARY = make_rows(
    "drug_name therapy_class tier maintenance",
    *((name, name, 3, False) for name in "glp1 glp1_weight insulin dpp4 pcsk9".split()),
    *((name, name, 1, False) for name in "metformin opioid statin_generic".split()),
    ("Daily", "arb", 2, True),
    ("Branded", "arb", 3, False),
    ("Brand opioid", "opioid", 4, False),
)
CODE_SETS = make_rows(
    "set_name code is_prefix",
    *(
        (name, name[:4], False)
        for name in "mental_health_visit physical_therapy mammogram colonoscopy".split()
    ),
    ("eye_exam", "exam", False),
    ("retinal_photo", "photo", False),
    ("diabetes", "E11", True),
)
PROVIDERS = make_rows(
    "provider_id specialty network_status location",
    ("family", "Family Medicine", "In-Network", "Avon"),
    ("internist", "Internal Medicine", "Out-of-Network", None),
    ("heart", "Cardiology", "Out-of-Network", "Bath"),
    ("eye", "Family Medicine", "Out-of-Network", "Cork"),
    ("eye", "Optometry", "In-Network", "Derby"),
    ("mind", "Psychiatry", "In-Network", None),
    ("women", "Gynecology", "In-Network", None),
)
FILL_COLUMNS = "rx_id member_id drug_name fill_date days_supply"
LAB_COLUMNS = "result_id member_id test_name result_date result_value"

day = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, options: dict | None = None, **rows: list[dict]):
        tables = {
            "formulary": FORMULARY,
            "code_sets": CODE_SETS,
            "providers": PROVIDERS,
            **rows,
        }
        return JOBS[name](spark, write_folder(tmp_path, **tables), **(options or {}))

    return run_job


def claims(columns: str, *values: tuple) -> list[dict]:
    defaults = {
        "member_id": "M",
        "claim_status": "Approved",
        "service_type": "Office Visit",
        "service_date": "2025-01-01",
    }
    return [
        {"claim_id": str(i), **defaults, **row}
        for i, row in enumerate(make_rows(columns, *values))
    ]


def members(columns: str, *values: tuple) -> list[dict]:
    return [
        {"enrollment_start": "2000-01-01", "dob": "1970-06-01", **row}
        for row in make_rows(columns, *values)
    ]


def test_visit_cost_share_uses_first_matching_benefit(run):
    visits = claims(
        "provider_id service_type procedure_code",
        *[(None, "ER", "ment")] * 2,
        ("mind", "Preventive", "ment"),
        ("heart", "Preventive", "ment"),
        ("internist", "Preventive", None),
        ("heart", "Office Visit", "phys"),
        ("eye", "Office Visit", None),
        ("family", "Office Visit", None),
    )
    expected = [
        (None, "emergency", False, 250),
        ("mind", "preventive", True, 0),
        ("heart", "mental_health", False, 30),
    ]
    expected += [
        ("heart", "physical_therapy", False, 40),
        ("eye", "specialist", True, 40),
    ]
    assert_rows(
        run("visit_cost_share", medical_claims=visits).drop(
            "member_id", "service_date"
        ),
        expected,
    )


def test_preventive_frequency_limits_use_calendar_year_or_exact_interval(run):
    services = claims(
        "procedure_code service_date provider_id",
        ("mamm", "2009-12-31", "eye"),
        ("mamm", "2010-01-01", "heart"),
        ("mamm", "2010-12-31", None),
        ("colo", "2004-02-29", None),
        ("colo", "2014-02-28", None),
        ("colo", "2024-02-27", None),
    )
    audit_df = run(
        "preventive_frequency_audit",
        members=members("member_id gender", ("M", "F")),
        medical_claims=services,
    )
    expected = [
        (day("2009-12-31"), False, True, None, False),
        (day("2010-01-01"), True, False, day("2009-12-31"), False),
        (day("2010-12-31"), True, False, day("2010-01-01"), True),
        (day("2004-02-29"), False, False, None, False),
        (day("2014-02-28"), False, False, day("2004-02-29"), False),
        (day("2024-02-27"), True, False, day("2014-02-28"), True),
    ]
    assert_rows(audit_df.drop("member_id", "set_name"), expected)


def test_prior_auth_flags_use_first_matching_reason(run):
    supplies = [
        ("glp1", 1),
        ("Branded", 30),
        ("dpp4", 30),
        ("opioid", 7),
        ("opioid", 8),
        ("Brand opioid", 8),
        ("x", 9),
    ]
    fills = make_rows(
        FILL_COLUMNS,
        *((str(i), None, drug, None, days) for i, (drug, days) in enumerate(supplies)),
    )
    expected = [
        ("0", "listed_class"),
        ("1", "brand_with_generic"),
        ("4", "opioid_supply"),
        ("5", "brand_with_generic"),
    ]
    assert_rows(
        run("prior_auth_flags", pharmacy_claims=fills * 2).select("rx_id", "reason"),
        expected,
    )


def test_glp1_criteria_use_only_history_up_to_first_fill(run):
    fills = make_rows(
        FILL_COLUMNS,
        *[(name, name, "glp1", "2025-06-01", 30) for name in ("met", "short")],
        ("a", "met", "metformin", "2025-05-31", 90),
        *[("b", "short", "metformin", "2025-01-01", 89)] * 2,
        ("c", "short", "metformin", "2025-06-01", 30),
    )
    diagnosis_rows = [("met", "E11.9", "2025-05-31"), ("short", "E11", "2025-06-01")]
    diagnoses = claims("member_id icd10_code service_date", *diagnosis_rows)
    results = [
        ("met", "06-01", "6"),
        ("met", "06-01", "7.5"),
        ("short", "01-01", "7.4"),
        ("short", "06-02", "9"),
    ]
    labs = make_rows(
        LAB_COLUMNS,
        *(
            (i, name, "HbA1c", f"2025-{dt}", value)
            for i, (name, dt, value) in enumerate(results)
        ),
    )
    criteria_df = run(
        "glp1_claims_criteria",
        pharmacy_claims=fills,
        medical_claims=diagnoses,
        lab_results=labs,
    )
    expected = [
        ("met", True, 90, True, Decimal("7.5"), True),
        ("short", False, 89, False, Decimal("7.4"), False),
    ]
    assert_rows(criteria_df.drop("first_fill_date"), expected)


def test_glp1_continuation_allows_60_day_gap_and_marks_missing_labs_not_tested(run):
    refill_dates = {
        "better": "04-01",
        "same": "04-01",
        "untested": "04-01",
        "restarts": "04-02",
        "early": "03-31",
    }
    first_fills = [(name, name, "glp1", "2025-01-01", 30) for name in refill_dates]
    refills = [
        (name, name, "glp1", f"2025-{dt}", 90)
        for name, dt in [*refill_dates.items(), ("restarts", "07-02")]
    ]
    results = [(name, "2025-01-01", "9") for name in refill_dates]
    results += [("better", "2025-04-01", "8.5"), ("same", "2025-03-01", "8.6")]
    labs = make_rows(
        LAB_COLUMNS,
        *((i, name, "HbA1c", *rest) for i, (name, *rest) in enumerate(results)),
    )
    df = run(
        "glp1_continuation_check",
        pharmacy_claims=make_rows(FILL_COLUMNS, *first_fills, *refills),
        lab_results=labs,
    )
    outcomes = {"better": "improved", "same": "not_improved", "untested": "not_tested"}
    expected = [
        (name, day("2025-01-01"), day("2025-04-01"), outcome)
        for name, outcome in outcomes.items()
    ]
    expected.append(("restarts", day("2025-04-02"), day("2025-07-02"), "not_tested"))
    assert_rows(
        df.select("member_id", "first_fill_date", "continued_on", "outcome"), expected
    )


def test_only_first_psychiatry_visit_is_exempt_from_referral(run):
    visit_rows = [
        ("mind", "01-01"),
        ("mind", "01-01"),
        ("mind", "01-02"),
        ("women", "01-03"),
        ("family", "02-01"),
    ]
    visit_rows += [("mind", "05-02"), ("heart", "05-03")]
    visits = claims(
        "provider_id service_date",
        *((provider, f"2025-{dt}") for provider, dt in visit_rows),
    )
    audit_df = run(
        "hmo_referral_audit",
        members=members("member_id plan_type", ("M", "HMO")),
        medical_claims=visits,
    )
    expected = [
        (day("2025-01-02"), True),
        (day("2025-05-02"), False),
        (day("2025-05-03"), True),
    ]
    assert_rows(audit_df.select("service_date", "likely_unreferred"), expected)


def test_same_day_prerequisite_does_not_satisfy_step_therapy(run):
    history = [
        ("metformin", "01"),
        ("insulin", "01"),
        ("glp1", "02"),
        ("pcsk9", "02"),
        ("statin_generic", "03"),
    ]
    fills = make_rows(
        FILL_COLUMNS,
        *((drug, "M", drug, f"2025-01-{dt}", None) for drug, dt in history),
    )
    expected = [
        ("insulin", None, True),
        ("glp1", day("2025-01-01"), False),
        ("pcsk9", None, True),
    ]
    audit_df = run("step_therapy_audit", pharmacy_claims=fills * 2)
    assert_rows(audit_df.select("rx_id", "prerequisite_date", "violation"), expected)


def test_mail_order_fill_does_not_increment_or_reset_retail_fill_count(run):
    history = [
        ("a", "2024-12-01", 30),
        ("b", "2025-01-01", 31),
        ("d", "2025-02-01", 1),
        ("c", "2025-02-01", 30),
    ]
    fills = make_rows(
        FILL_COLUMNS,
        *(
            (rx_id, "M", "Daily", *rest)
            for rx_id, *rest in [*history, ("e", "2025-03-01", 0)]
        ),
    )
    audit_df = run("mail_order_audit", pharmacy_claims=fills * 2).select(
        "rx_id", "retail_fill_no", "violation"
    )
    assert_rows(audit_df, [("a", 1, False), ("c", 2, False), ("d", 3, True)])


def test_payment_review_counts_fill_with_multiple_violations_once(run):
    fills = make_rows(
        f"{FILL_COLUMNS} paid_amt",
        *[(rx_id, "M", "Daily", "2025-01-01", 30, "-1") for rx_id in "abc"],
        ("c", "M", "Daily", "2025-01-01", 90, None),
        ("d", "M", "glp1_weight", "2025-01-01", 90, "5"),
        *[("e", "M", "glp1", "2025-03-31", 1, amount) for amount in ("7", "9")],
        *[(drug, "M", drug, "2025-03-31", 30, "1") for drug in ("metformin", "dpp4")],
        ("f", "M", "glp1", "2025-04-01", 30, "11"),
    )
    review_df = run("pharmacy_payment_review", pharmacy_claims=fills).drop(
        "member_id", "drug_name", "fill_date"
    )
    assert_rows(
        review_df,
        [
            ("c", "arb", True, False, False, False, 0),
            ("e", "glp1", False, True, True, True, 9),
        ],
    )


def test_medication_episodes_merge_short_fills_until_supply_gap(run):
    history = [
        ("2026-01-01", 4),
        ("2026-01-02", 3),
        ("2026-01-08", 1),
        ("2026-01-10", 7),
        ("2026-04-11", 5),
    ]
    fills = [
        (dt, "M", "opioid", dt, days) for dt, days in [*history, ("2026-04-16", 9)]
    ]
    fills.append(("x", "M", "Daily", "2026-04-15", 2))
    episodes_df = run(
        "medication_episodes", pharmacy_claims=make_rows(FILL_COLUMNS, *fills * 2)
    )
    expected = [
        ("opioid", day("2026-01-01"), day("2026-01-08"), 3, 8, None, True),
        ("opioid", day("2026-01-10"), day("2026-01-16"), 1, 7, 1, False),
        ("opioid", day("2026-04-11"), day("2026-04-15"), 1, 5, 84, False),
        ("arb", day("2026-04-15"), None, 1, 2, None, False),
    ]
    assert_rows(episodes_df.drop("member_id"), expected)


def test_in_and_out_of_network_cost_shares_have_separate_maximums(run):
    visit_rows = [
        ("family", "ER", "2025-01-01"),
        ("heart", "ER", "2025-02-01"),
        (None, "ER", "2025-03-01"),
    ]
    visit_rows += [("heart", "ER", "2025-04-01"), ("family", "Inpatient", "2025-04-02")]
    visit_rows += [("heart", "Office Visit", "2026-01-01")]
    visits = claims("provider_id service_type service_date", *visit_rows)
    maximums = {"maximum": 250, "out_of_network_maximum": 300}
    expected = [
        (2025, True, 250, 250, 0, 0, day("2025-01-01")),
        (2025, False, 500, 300, 200, 0, day("2025-03-01")),
        (2026, False, 40, 40, 0, 260, None),
    ]
    assert_rows(
        run("benefit_year_statement", maximums, medical_claims=visits).drop(
            "member_id"
        ),
        expected,
    )


def test_eye_exam_requires_eye_specialist_but_retinal_photo_does_not(run):
    services = {
        "examined": ("exam", "eye", "2025-12-31"),
        "wrong doctor": ("exam", "heart", "2025-06-01"),
        "photographed": ("photo", None, "2025-01-01"),
        "last year": ("exam", "eye", "2024-12-31"),
    }
    member_rows = members(
        "member_id dob",
        *((name, "1950-01-01") for name in services),
        ("aged 76", "1949-12-31"),
    )
    member_rows += members(
        "member_id enrollment_start",
        ("11 months", "2025-02-01"),
        ("10 months", "2025-02-02"),
    )
    diagnoses = claims(
        "member_id icd10_code",
        *((member["member_id"], "E11.9") for member in member_rows),
    )
    exams = claims(
        "member_id procedure_code provider_id service_date",
        *((name, *rest) for name, rest in services.items()),
    )
    expected = [
        ("examined", True, day("2025-12-31")),
        ("photographed", True, day("2025-01-01")),
    ]
    expected += [
        (name, False, None) for name in ("wrong doctor", "last year", "11 months")
    ]
    assert_rows(
        run(
            "diabetes_eye_exam", members=member_rows, medical_claims=diagnoses + exams
        ).drop("measure"),
        expected,
    )


def test_care_gap_closure_counts_only_gaps_open_at_end_of_september(run):
    member_rows = [
        ("closes", "1961-01-01", "COPD"),
        ("stays open", "1960-12-31", None),
        ("never open", "1961-01-01", None),
    ]
    female_members = members(
        "member_id dob chronic_condition gender",
        *((*member, "F") for member in member_rows),
    )
    screenings = [
        ("closes", "2025-10-01"),
        ("never open", "2025-09-30"),
        ("stays open", "2026-01-01"),
    ]
    exams = claims(
        "member_id service_date procedure_code provider_id",
        *((*row, "mamm", "eye") for row in screenings),
    )
    closed, still_open = (1, 1, 1.0), (1, 0, 0.0)
    expected = [
        ("all", "all", 2, 1, 0.5),
        ("age_band", "45-64", *closed),
        ("age_band", "65+", *still_open),
    ]
    expected += [("condition", "COPD", *closed), ("condition", None, *still_open)]
    expected += [("location", "Cork", *closed), ("location", None, *still_open)]
    closure_df = run(
        "gap_closure_by_cohort", members=female_members, medical_claims=exams
    )
    assert_rows(
        closure_df.where("measure = 'breast_screening'").drop("measure"), expected
    )


def test_provider_efficiency_ranks_ties_equally_and_counts_each_peer_once(run):
    provider_rows = [("A", "1.00"), ("A", "1.01"), ("B", "2.99"), ("C", None)]
    providers = make_rows(
        "provider_id avg_cost_per_visit specialty",
        *((*row, "Allergy") for row in provider_rows),
    )
    payments = [("1", "A", "10"), ("1", "A", "30"), ("2", "B", "20"), ("3", "B", None)]
    claim_rows = claims("claim_id provider_id paid_amt", *payments)
    peer_stats = (2.0, 20.0, 1.0)
    expected = [
        ("A", Decimal("1.01"), 1, 20, *peer_stats, 1, 2),
        ("B", Decimal("2.99"), 2, 20, *peer_stats, 1, 1),
    ]
    expected.append(("C", None, 0, None, *peer_stats, None, 3))
    assert_rows(
        run("provider_efficiency", providers=providers, medical_claims=claim_rows).drop(
            "specialty"
        ),
        expected,
    )


def test_duplicate_provider_is_weighted_twice_in_specialty_mean(run):
    provider_rows = [
        *[("A", "In-Network")] * 2,
        ("A", "Out-of-Network"),
        ("B", "In-Network"),
        ("C", "in-network"),
    ]
    claim_rows = claims(
        "provider_id paid_amt", ("A", "10"), ("B", "20"), ("B", None), ("C", "99")
    )
    providers = make_rows("provider_id network_status", *provider_rows)
    df = run(
        "provider_avg_cost_by_specialty_in_network",
        providers=providers,
        medical_claims=claim_rows,
    )
    assert_rows(df, [(None, Decimal("13.33"), 3, 2)])


def test_duplicate_member_doubles_spend_but_not_fill_count(run):
    rows = [
        ("A", "Ann", "Diabetes"),
        ("A", "Ann", "Diabetes"),
        ("A", None, "Diabetes"),
        ("B", "Bo", "Diabetes"),
    ]
    member_rows = members(
        "member_id name chronic_condition",
        *rows,
        ("B", "Bo", "COPD"),
        ("C", "Cy", "Diabetes"),
    )
    fills = make_rows(
        "rx_id member_id paid_amt", ("1", "A", "4"), ("2", "A", "2"), ("3", "B", "6")
    )
    df = run(
        "diabetes_members_top_pharmacy_spend",
        members=member_rows,
        pharmacy_claims=fills,
    ).drop("chronic_condition")
    assert_rows(
        df, [("A", "Ann", 12, 2), ("A", None, 6, 2), ("B", "Bo", 6, 1)], ordered=True
    )


def test_pcp_attribution_ranks_by_visit_count_then_recency_then_id(run):
    visit_rows = [
        ("most", "internist", "2024-01-01"),
        ("most", "internist", "2024-02-01"),
    ]
    visit_rows += [("most", "eye", "2025-12-31")] * 3
    visit_rows += [
        ("latest", "family", "2025-01-02"),
        ("latest", "eye", "2025-01-01"),
        ("none", "heart", "2025-01-01"),
    ]
    visit_rows += [
        ("tied", "family", "2025-01-01"),
        ("tied", "eye", "2025-01-01"),
        ("none", "family", "2023-12-31"),
    ]
    member_rows = members(
        "member_id", *((name,) for name in ("most", "most", "latest", "tied", "none"))
    )
    expected = [
        ("most", "internist", 2, day("2024-02-01"), 3),
        ("latest", "family", 1, day("2025-01-02"), 2),
    ]
    expected += [("tied", "eye", 1, day("2025-01-01"), 2), ("none", None, 0, None, 0)]
    visits = claims("member_id provider_id service_date", *visit_rows)
    assert_rows(
        run("pcp_attribution", members=member_rows, medical_claims=visits), expected
    )


def test_cost_trend_is_product_of_utilization_price_and_mix(run):
    # Member months rise from 12 to 18, claim rows from 2 to 3, and the only procedure in both years doubles in price.
    member_rows = members(
        "member_id enrollment_start", ("A", "2020-01-01"), ("B", "2025-06-02")
    )
    payments = [
        ("2024", "x", "10"),
        ("2024", "old", "30"),
        ("2025", "x", "15"),
        ("2025", "x", "25"),
        ("2025", None, "140"),
    ]
    claim_rows = claims(
        "service_date procedure_code paid_amt",
        *((f"{year}-12-31", *rest) for year, *rest in payments),
    )
    df = run(
        "cost_trend_drivers",
        members=member_rows,
        medical_claims=claim_rows + claims("paid_amt", ("0",), ("-5",)),
    )
    assert_rows(df, [("medical", "Office Visit", 40, 180, 3.0, 1.0, 2.0, 1.5)])
