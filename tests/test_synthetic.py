"""Test synthetic tables for exact distributions in cyclic columns and valid ranges in randomly sampled columns."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from claimloom import PlanTables
from claimloom.plans import synthetic
from claimloom.schemas import MEDICAL_CLAIMS, PLAN_TABLES
from claimloom.sources.csv_export import CsvExport
from claimloom.synthetic.dataset import build_dataset, verify_table
from claimloom.synthetic.generator import Generator, Sizes
from claimloom.synthetic.vocabulary import DRUGS
from tests.support import assert_rows, make_plan_tables, collect_tuples


@pytest.fixture(scope="module")
def generated(spark) -> dict[str, dict[str, list]]:
    """Generate a 10,000-member dataset and return its values keyed by table and column name."""
    tables = Generator(spark, Sizes.for_members(10_000)).tables()
    return {
        spec.name: tables[spec.name].toArrow().sort_by(spec.id_column).to_pydict()
        for spec in PLAN_TABLES
    }


def cycle_length(values: list) -> int:
    return next(
        length for length in range(1, 101) if values[length:] == values[:-length]
    )


def days_between(start_dates: list[date], end_date: date) -> list[int]:
    return [(end_date - start_date).days for start_date in start_dates if start_date]


def test_table_sizes_scale_with_member_count():
    assert Sizes.for_members(11) == Sizes(
        members=11, providers=3, medical_claims=88, pharmacy_claims=38
    )


def test_providers(generated):
    providers = generated["providers"]
    assert providers["provider_id"] == [f"PRV{n:06d}" for n in range(1, 2001)]
    assert (
        providers["network_status"] == (["Out-of-Network"] + ["In-Network"] * 4) * 400
    )
    for column, length in {"name": 25, "specialty": 15, "location": 16}.items():
        assert cycle_length(providers[column]) == len(set(providers[column])) == length
    assert all(
        re.fullmatch(r"[\w ]+, [A-Z]{2}", location)
        for location in providers["location"]
    )
    assert (
        all(re.fullmatch(r"1\d{9}", npi) for npi in providers["npi"])
        and len(set(providers["npi"])) > 1990
    )
    assert set(providers["avg_cost_per_visit"]) <= set(range(65, 751))


def test_members(generated):
    members = generated["members"]
    as_of = date(2025, 1, 1)
    assert members["gender"] == (["M"] * 49 + ["F"] * 49 + ["Other"] * 2) * 100
    conditions = (
        ["None"] * 40
        + ["Hypertension"] * 25
        + ["Diabetes"] * 20
        + ["Heart Disease"] * 8
        + ["COPD"] * 7
    )
    assert members["chronic_condition"] == conditions * 100
    assert members["plan_id"] == [f"PLN{n:03d}" for n in range(1, 11)] * 1000
    assert Counter(members["plan_type"]) == {
        "HMO": 4000,
        "PPO": 3000,
        "HDHP": 2000,
        "EPO": 1000,
    }
    for column, length in {"plan_name": 10, "pcp": 15, "name": 60}.items():
        assert cycle_length(members[column]) == len(set(members[column])) == length
    day_ranges = {
        "dob": (8000, 29200),
        "enrollment_start": (730, 1825),
        "enrollment_end": (30, 365),
    }
    for column, (min_days, max_days) in day_ranges.items():
        days = days_between(members[column], as_of)
        assert (
            min_days <= min(days) < min_days + 20
            and max_days - 20 < max(days) <= max_days
        )
    assert sum(members["smoker_ind"]) == pytest.approx(2000, abs=150)
    assert members["enrollment_end"].count(None) == pytest.approx(8000, abs=150)


def test_medical_claims(generated):
    claims = generated["medical_claims"]
    assert (
        claims["claim_id"][-1] == "CLM0080000"
        and claims["member_id"] == generated["members"]["member_id"] * 8
    )
    assert (
        claims["claim_status"]
        == (["Denied"] * 10 + ["Pending"] * 5 + ["Approved"] * 85) * 800
    )
    assert claims["service_type"][2:9] == [
        "Office Visit",
        *["Outpatient"] * 2,
        "ER",
        *["Inpatient"] * 2,
        "Preventive",
    ]
    assert (
        cycle_length(claims["icd10_code"]),
        cycle_length(claims["procedure_code"]),
    ) == (50, 10)
    provider_counts = Counter(claims["provider_id"])
    assert (
        sorted(provider_counts) == generated["providers"]["provider_id"]
        and max(provider_counts.values()) < 75
    )
    assert (min(claims["service_date"]), max(claims["service_date"])) == (
        date(2023, 1, 1),
        date(2025, 12, 30),
    )
    assert (min(claims["billed_amt"]), max(claims["billed_amt"])) == (80, 12000)
    allowed_percents = {
        100 * allowed / billed
        for billed, allowed in zip(claims["billed_amt"], claims["allowed_amt"])
    }
    assert allowed_percents == set(range(40, 76))
    for allowed, paid, status in zip(
        claims["allowed_amt"][:3000], claims["paid_amt"], claims["claim_status"]
    ):
        valid_amounts = {
            (allowed * pct / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for pct in range(70, 96)
        }
        assert paid in ({0} if status == "Denied" else valid_amounts)


def test_pharmacy_claims(generated):
    fills = generated["pharmacy_claims"]
    drugs = {drug.name: drug for drug in DRUGS}
    assert fills["days_supply"] == ([90] * 3 + [30] * 7) * 3500
    assert (
        cycle_length(fills["ndc_code"]) == len(set(fills["ndc_code"])) == 25
        and len(set(fills["drug_class"])) == 10
    )
    assert all(re.fullmatch(r"\d{5}-\d{4}-\d{2}", code) for code in fills["ndc_code"])
    assert set(fills["prescriber_id"]) == set(generated["providers"]["provider_id"])
    for name, drug_class, paid in zip(
        fills["drug_name"], fills["drug_class"], fills["paid_amt"]
    ):
        assert drug_class == drugs[name].drug_class and paid % 1 == 0
        assert (
            5 <= drugs[name].lowest_price <= paid <= drugs[name].highest_price <= 2600
        )


@pytest.mark.parametrize("spec", PLAN_TABLES, ids=lambda spec: spec.name)
def test_rows_depend_on_seed_but_not_partition_count(spark, odd_rows, odd_folder, spec):
    def generate_rows(seed: int, num_partitions: int) -> list[tuple]:
        sizes = Sizes.for_members(len(odd_rows["members"]))
        return collect_tuples(
            Generator(spark, sizes, seed, partitions=num_partitions).tables()[spec.name]
        )

    result_df = getattr(synthetic, f"generate_{spec.name}")(spark, odd_folder)
    assert (
        result_df.dtypes == PlanTables.from_folder(spark, odd_folder)[spec.name].dtypes
    )
    assert (
        collect_tuples(result_df)
        == generate_rows(0, 1)
        == generate_rows(0, 7)
        != generate_rows(1, 7)
    )


def test_id_width_grows_with_table_size(spark):
    claim = Generator(spark, Sizes.for_members(10**10)).medical_claims().first()
    assert (claim.claim_id, claim.member_id, len(claim.provider_id)) == (
        "CLM00000000001",
        "MBR00000000001",
        13,
    )


def test_mixed_categories_are_independent(spark):
    members_df = Generator(spark, Sizes.for_members(2000), mixed=True).members()
    assert members_df.where(
        "chronic_condition = 'Diabetes' AND gender = 'M'"
    ).count() == pytest.approx(196, abs=50)


def test_build_dataset_overwrites_existing_dataset(spark, folder):
    build_dataset(folder, 50, namespace="test_generated")
    report_df = build_dataset(
        folder, 11, seed=3, namespace="test_generated", single_file=True
    )
    sizes = {"members": 11, "medical_claims": 88, "pharmacy_claims": 38, "providers": 3}
    assert_rows(
        report_df,
        [
            (name.upper(), size, size, size, 0, f"{name}.csv")
            for name, size in sizes.items()
        ],
    )
    assert spark.table("test_generated.members").count() == 11


def test_verify_table_detects_duplicate_ids_orphan_rows_and_truncated_export(
    spark, folder
):
    claims = [("C1", "M1", "P1"), ("C1", "M9", "P9"), ("C2", "M1", "P9")]
    tables = make_plan_tables(
        spark,
        members=[{"member_id": "M1"}],
        providers=[{"provider_id": "P1"}],
        medical_claims=[
            dict(zip(("claim_id", "member_id", "provider_id"), claim))
            for claim in claims
        ],
    )
    truncated_tables = PlanTables.from_frames(
        medical_claims=tables.medical_claims.limit(1)
    )
    export = CsvExport.overwrite(folder, truncated_tables, [MEDICAL_CLAIMS])
    assert_rows(
        verify_table(tables, export, MEDICAL_CLAIMS),
        [("MEDICAL_CLAIMS", 3, 2, 1, 2, "medical_claims.csv")],
    )
