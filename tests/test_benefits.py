"""Boundary tests for the benefit rules, with manually calculated expected values."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

from claimloom.benefits import accumulator, authorizations, medical, pharmacy
from claimloom.benefits.schedule import STANDARD_MEDICAL
from tests.support import assert_rows, make_df, make_plan_tables, make_rows

FORMULARY = make_rows(
    "drug_name therapy_class tier maintenance",
    ("Daily", "arb", 2, True),
    ("Short", "antibiotic", 2, False),
    ("Rare", "biologic", 5, False),
)
CODE_SETS = make_rows(
    "set_name code is_prefix",
    ("physical_therapy", "PT", False),
    ("speech_therapy", "ST", False),
    ("equipment", "D", True),
)


def approved(columns: str, *values) -> list[dict]:
    return [
        {"member_id": "M", "claim_status": "Approved", **row}
        for row in make_rows(columns, *values)
    ]


def test_rx_cost_share_computes_member_share(spark):
    expected_shares = {
        ("Daily", 30, "3"): "25",
        ("Daily", 31, "3"): "50",
        ("Daily", 90, "3"): "50",
        ("Daily", 89, "3"): "75",
        ("Short", 90, None): "75",
        ("Short", 0, "3"): None,
        ("Rare", 30, "100.02"): "25.01",
        ("Rare", 60, "9000"): "500",
        ("Rare", 30, "-5"): "0",
        ("Rare", 30, None): None,
        ("Unlisted", 30, "3"): None,
    }
    fills = make_rows(
        "rx_id drug_name days_supply paid_amt",
        *((str(fill), *fill) for fill in expected_shares),
    )
    tables = make_plan_tables(spark, pharmacy_claims=fills, formulary=FORMULARY)
    priced_df = pharmacy.rx_cost_share(tables.pharmacy_claims, tables.formulary).select(
        "rx_id", "member_share"
    )
    assert_rows(
        priced_df,
        [
            (str(fill), share and Decimal(share))
            for fill, share in expected_shares.items()
        ],
    )


def test_therapy_requires_authorization_from_visit_13_and_exceeds_limit_at_31(spark):
    days = [date(2025, 12, 1) + timedelta(offset) for offset in range(32)]
    claims = approved(
        "service_date procedure_code",
        *((day, "PT") for day in days * 2),
        (days[20], "ST"),
    )
    tables = make_plan_tables(spark, medical_claims=claims, code_sets=CODE_SETS)
    visits_df = medical.flag_therapy_visit_limits(
        tables.medical_claims, tables.code_sets
    ).drop("member_id")
    expected = [
        ("physical_therapy", day, n, n >= 13, n == 31)
        for n, day in enumerate(days[:31], start=1)
    ]
    expected_resets = [
        ("physical_therapy", date(2026, 1, 1), 1, False, False),
        ("speech_therapy", days[20], 1, False, False),
    ]
    assert_rows(visits_df, expected + expected_resets)


def test_er_waiver_uses_admission_window_from_schedule(spark):
    visits = [(f"2025-01-0{day}", "ER") for day in (1, 2, 3, 4)]
    df = make_df(
        spark,
        "medical_claims",
        approved("service_date service_type", *visits, ("2025-01-03", "Inpatient")),
    )
    for window_days, expected_copays in ((1, [250, 0, 0, 250]), (2, [0, 0, 0, 250])):
        waivers_df = medical.er_admission_waiver(
            df, replace(STANDARD_MEDICAL, admission_within_days=window_days)
        )
        assert [
            row.copay for row in waivers_df.orderBy("service_date").collect()
        ] == expected_copays


def test_equipment_requires_authorization_only_above_500(spark):
    costs = [("2025-01-01", "500"), ("2025-01-01", "500"), ("2025-02-01", "0.01")]
    costs += [("2025-03-01", "-900"), ("2025-04-01", "501")]
    claims = approved(
        "procedure_code service_date allowed_amt", *(("D1", *cost) for cost in costs)
    )
    tables = make_plan_tables(spark, medical_claims=claims, code_sets=CODE_SETS)
    flagged_df = medical.flag_equipment_cost_auth(
        tables.medical_claims, tables.code_sets
    ).orderBy("service_date")
    assert [row.needs_authorization for row in flagged_df.collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_yearly_maximum_caps_charges_and_resets_next_year(spark):
    shares = [
        (date(2025, 1, 1), 3900),
        (date(2025, 2, 1), 250),
        (date(2025, 12, 31), 40),
        (date(2026, 1, 1), 40),
    ]
    rows = [("F1", day, Decimal(share)) for day, share in shares]
    shares_df = spark.createDataFrame(
        rows, "family_id string, share_date date, day_share decimal(20,2)"
    )
    result = accumulator.apply_yearly_maximum(
        shares_df, 4000, payer="family_id"
    ).orderBy("share_date")
    expected = [(3900, 3900, 0), (4000, 100, 150), (4000, 0, 40), (40, 40, 0)]
    assert_rows(
        result.select("accumulated", "member_pays", "plan_absorbs"),
        expected,
        ordered=True,
    )


def test_prior_auth_starting_on_leap_day_expires_on_february_27(spark):
    days = ["2024-02-29", "2025-02-27", "2025-02-28", "2027-03-01"]
    fills = make_rows(
        "rx_id member_id drug_name fill_date",
        *((day, "M", "Rare", day) for day in days),
    )
    tables = make_plan_tables(spark, pharmacy_claims=fills, formulary=FORMULARY)
    periods_df = authorizations.find_prior_auth_renewals(
        tables.pharmacy_claims, tables.formulary
    )
    expected = [
        (0, date(2025, 2, 27), 2),
        (1, date(2026, 2, 27), 1),
        (3, date(2028, 2, 28), 1),
    ]
    assert_rows(periods_df.select("renewal_no", "valid_until", "fill_count"), expected)


def test_applies_both_individual_and_family_maximums(spark):
    charges = [
        ("A", 1, 5000),
        ("B", 1, 3900),
        ("A", 2, 10),
        ("C", 3, 250),
        ("B", 4, 40),
    ]
    charges += [("other", 3, 7), ("stranger", 3, 9000)]
    rows = [
        (member, date(2025, 1, day), Decimal(amount)) for member, day, amount in charges
    ]
    shares_df = spark.createDataFrame(
        rows, "member_id string, share_date date, day_share decimal(20,2)"
    )
    families_df = spark.createDataFrame(
        [(member, "F") for member in "ABC"], "member_id string, family_id string"
    )
    result = accumulator.apply_family_maximum(shares_df, families_df).orderBy(
        "family_id", "share_date"
    )
    expected = [("F", 7900, 7900), ("F", 0, 0), ("F", 250, 100), ("F", 40, 0)]
    expected_no_family = [("other", 7, 7), ("stranger", 4000, 4000)]
    assert_rows(
        result.select("family_id", "day_share", "member_pays"),
        expected + expected_no_family,
        ordered=True,
    )
