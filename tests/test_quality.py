"""Tests for quality measure boundary cases, and for days covered against a day-by-day reference count."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from claimloom.quality import cohorts, gaps, measures
from claimloom.quality.adherence import days_covered
from tests.support import assert_rows, make_df, make_plan_tables, make_rows

FORMULARY = make_rows("drug_name therapy_class", ("Met", "metformin"), ("Dpp", "dpp4"))
FILL_COLUMNS = "rx_id member_id drug_name fill_date days_supply"


def member(member_id: str, dob: str = "1970-01-01") -> dict:
    return {"member_id": member_id, "dob": dob, "enrollment_start": "2010-01-01"}


def reference_covered_days(fills: list[tuple[date, int]], year: int) -> tuple[int, int]:
    """Count covered days in ``year`` with supply carryover (one dose per day) and without it (days any fill spans)."""
    supply_by_day = Counter()
    remaining_supply = 0
    with_carryover = 0
    for day, supply in fills:
        supply_by_day[day.toordinal()] += supply
    for day in range(min(supply_by_day), date(year, 12, 31).toordinal() + 1):
        remaining_supply += supply_by_day[day]
        with_carryover += remaining_supply > 0 and date.fromordinal(day).year == year
        remaining_supply = max(remaining_supply - 1, 0)
    covered_dates = {
        day + timedelta(offset) for day, supply in fills for offset in range(supply)
    }
    return with_carryover, sum(day.year == year for day in covered_dates)


@pytest.mark.parametrize(("year", "length"), [(2024, 366), (2025, 365)])
def test_days_covered_matches_day_by_day_reference(spark, year, length):
    rng = random.Random(year)
    rows, expected = [], []
    for i in range(300):
        fill_dates = [
            date(year, 12, 31) - timedelta(rng.randrange(600))
            for _ in range(rng.randrange(1, 9))
        ]
        fills = [
            (day, rng.choice([1, 30, 30, 90, 400]))
            for day in fill_dates + fill_dates[:1]
        ]
        rows += [(f"R{n}", f"M{i}", "Met", *fill) for n, fill in enumerate(fills)]
        with_carryover, no_carryover = reference_covered_days(fills, year)
        if fills_in_year := sum(day.year == year for day, _ in fills):
            expected.append(
                (
                    f"M{i}",
                    "metformin",
                    fills_in_year,
                    with_carryover,
                    no_carryover,
                    with_carryover / length,
                    no_carryover / length,
                )
            )
    tables = make_plan_tables(
        spark,
        pharmacy_claims=make_rows(FILL_COLUMNS, *rows, *rows[:50]),
        formulary=FORMULARY,
    )
    assert_rows(days_covered(tables.pharmacy_claims, tables.formulary, year), expected)


def test_adherence_requires_292_covered_days_in_first_therapy_class(spark):
    fills = [
        ("R1", "met", "Met", "2025-01-01", 200),
        ("R2", "met", "Met", "2025-01-02", 92),
    ]
    fills += [
        ("R3", "missed", "Dpp", "2025-01-01", 291),
        ("R4", "missed", "Met", "2025-01-01", 365),
    ]
    fills += [
        ("R5", "one fill", "Met", "2025-01-01", 365),
        ("R6", "one fill", "Met", "2024-12-31", 30),
    ]
    members = [member("met"), member("missed"), member("one fill")]
    tables = make_plan_tables(
        spark,
        members=members,
        pharmacy_claims=make_rows(FILL_COLUMNS, *fills),
        formulary=FORMULARY,
    )
    result_df = measures.evaluate_measure(
        tables, measures.ADHERENCE_DIABETES, 2025
    ).drop("measure", "pdc")
    assert_rows(
        result_df, [("met", True, "metformin", 292), ("missed", False, "dpp4", 291)]
    )
    assert_rows(
        gaps.find_adherence_outreach_members(tables, 2025),
        [("missed", "adherence_diabetes", 291, 291 / 365, 1)],
    )


def test_adjacent_enrollment_spans_combine_to_cover_a_month(spark):
    spans = [("joined", "2024-01-01", "2024-02-14"), ("joined", "2024-02-15", None)]
    spans += [
        ("leap gap", "2024-01-01", "2024-02-28"),
        ("leap gap", "2024-03-01", "2024-12-31"),
    ]
    spans += [("never", None, None), ("never", "2024-12-31", "2024-01-01")]
    members_df = make_df(
        spark, "members", make_rows("member_id enrollment_start enrollment_end", *spans)
    )
    result_df = cohorts.measure_eligibility(members_df, [2024]).drop(
        "measurement_year", "age"
    )
    assert_rows(
        result_df,
        [
            ("joined", 12, True, True),
            ("leap gap", 11, False, True),
            ("never", 0, False, False),
        ],
    )


def test_colorectal_screening_age_lookback_exclusion_and_snapshot(spark):
    services = [
        ("in time", "2016-01-01", "COL"),
        ("too long ago", "2015-12-31", "COL"),
        ("45", "2025-10-01", "COL"),
    ]
    services += [
        ("excluded", "2001-01-01", "C18.2"),
        ("in time", "2026-01-01", "C18.2"),
    ]
    tables = make_plan_tables(
        spark,
        members=[
            *map(member, ["in time", "too long ago", "excluded"]),
            member("45", "1980-12-31"),
            member("44", "1981-01-01"),
        ],
        medical_claims=make_rows("member_id service_date procedure_code", *services),
        code_sets=make_rows(
            "set_name code is_prefix",
            ("colonoscopy", "COL", False),
            ("colorectal_exclusion", "C18", True),
        ),
    )
    for as_of, screened in ((None, True), (date(2025, 9, 30), False)):
        result_df = measures.evaluate_measure(
            tables, measures.COLORECTAL_SCREENING, 2025, as_of
        )
        expected = [("in time", True), ("too long ago", False), ("45", screened)]
        assert_rows(result_df.select("member_id", "in_numerator"), expected)


def test_hba1c_poor_control_requires_latest_result_above_nine(spark):
    lab_rows = [(1, "better", "2025-03-01", "9.5"), (2, "better", "2025-03-01", "9.0")]
    lab_rows += [(4, "worse", "2025-01-01", "6.0"), (3, "worse", "2025-12-31", "9.1")]
    lab_rows += [(5, "untested", "2024-12-31", "12")]
    member_ids = ["better", "worse", "untested"]
    tables = make_plan_tables(
        spark,
        members=list(map(member, member_ids)),
        medical_claims=make_rows(
            "member_id service_date icd10_code",
            *((member_id, "2020-01-01", "E11") for member_id in member_ids),
        ),
        lab_results=make_rows(
            "result_id member_id result_date result_value test_name",
            *((*row, "HbA1c") for row in lab_rows),
        ),
        code_sets=make_rows("set_name code is_prefix", ("diabetes", "E11", True)),
    )
    result_df = measures.evaluate_measure(tables, measures.HBA1C_POOR_CONTROL, 2025)
    assert_rows(
        result_df.select("member_id", "result_value"),
        [("better", 9), ("worse", Decimal("9.1"))],
    )
    open_gaps_df = gaps.care_gaps(
        measures.member_outcomes(tables, 2025, measures=[measures.HBA1C_POOR_CONTROL])
    )
    assert_rows(open_gaps_df, [("worse", "hba1c_poor_control", 1)])


def test_star_percentiles_use_exact_fractions_and_respect_measure_direction(spark):
    large_count = 10**11
    plans = [
        ("a", 1, 3),
        ("b", 2, 6),
        ("c", large_count - 2, large_count - 1),
        ("d", large_count - 1, large_count),
        ("e", 0, 1),
        (None, 1, 1),
    ]
    rows = [
        (measure, *plan, 0.0)
        for measure in ("statin_use", "hba1c_poor_control")
        for plan in plans
    ]
    schema = (
        "measure string, plan_id string, numerator long, denominator long, rate double"
    )
    ratings_df = (
        gaps.star_percentiles(spark.createDataFrame(rows, schema))
        .where("stars IS NOT NULL")
        .drop("rate")
    )
    assert_rows(
        ratings_df,
        [
            ("statin_use", "d", 1.0, 5),
            ("statin_use", "c", 0.75, 4),
            ("hba1c_poor_control", "e", 1.0, 5),
        ],
    )
