"""Tests that compare job output with the reference SQL and check the physical plans."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from claimloom.plans import JOBS, list_jobs_with_sql, get_reference_sql
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    sample_folder,
    settings,
)

ORDERED_JOBS = {
    "top_conditions_by_cost",
    "pharmacy_spend_by_drug_class",
    "provider_avg_cost_by_specialty_in_network",
    "monthly_pharmacy_trend",
    "diabetes_members_top_pharmacy_spend",
    "metric_quarterly_trend",
}

# Jobs that select a join or window strategy based on input size and skew.
ADAPTIVE_JOBS = """
    attach_policy_context build_policy_index claims_outside_enrollment cost_of_care_cube cost_per_member_month
    days_covered diabetes_members_top_pharmacy_spend duplicate_billing formulary_exceptions gap_closure_by_cohort
    glp1_claims_criteria glp1_continuation_check hmo_referral_audit lookback_evidence mail_order_audit member_360
    member_claim_view metric_across_relationships metric_multi_fact metric_parent_by_child out_of_pocket_accumulator
    policy_search preventive_frequency_audit prior_auth_flags provider_avg_cost_by_specialty_in_network
    provider_claim_view provider_efficiency provider_identity_clusters step_therapy_audit top_conditions_by_cost
    upsert_claim_deliveries benefit_year_statement medication_episodes metric_cohort_request pcp_attribution
    pharmacy_payment_review
""".split()

# Jobs that write, iterate, stream or eagerly collect a value, and so could fail on empty input.
EAGER_JOBS = """
    answer_questions_in_batch approx_frequent_values attach_policy_context build_policy_index claim_denial_risk
    cost_of_care_cube export_tables_csv generate_and_export_dataset key_audit lookback_evidence measure_scorecard
    member_cost_risk member_segments outreach_response_score policy_search_by_meaning provider_efficiency
    provider_flow_rank provider_identity_clusters publish_claims_by_month setup_and_load_tables spend_concentration
    stage_file_inventory stream_er_admissions stream_hba1c_control stream_pharmacy_file_load stream_policy_index
    stream_preventive_gaps upsert_claim_deliveries outreach_contact_plan policy_search_hybrid stream_claim_dedup
    cost_trend_drivers metric_cohort_request pharmacy_payment_review
""".split()

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check_job(spark, name: str, folder: str) -> int:
    result = JOBS[name](spark, folder)
    row_count = assert_matches_sql(
        result, folder, get_reference_sql(name), ordered=name in ORDERED_JOBS
    )
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        result._jdf.queryExecution().executedPlan().toString()
    )
    return row_count


def run_selected_jobs(request, run_job: Callable[[str], object]) -> dict[str, Future]:
    """Run a test class's selected jobs in a thread pool, since planning a small job uses only one core."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="class")
def on_sample(request, spark):
    return run_selected_jobs(
        request, lambda name: check_job(spark, name, sample_folder("sf0.001"))
    )


@pytest.fixture(scope="class")
def on_odd_rows(request, spark, odd_folder):
    return run_selected_jobs(request, lambda name: check_job(spark, name, odd_folder))


@pytest.fixture(scope="class")
def on_large_routes(request, spark, odd_folder):
    with settings(spark, LARGE_SCALE_SETTINGS):
        return run_selected_jobs(
            request, lambda name: check_job(spark, name, odd_folder)
        )


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty_folder):
    def run_job(name: str) -> None:
        if name in list_jobs_with_sql():
            check_job(spark, name, empty_folder)
        else:
            assert all(
                row.row_count == 0 for row in JOBS[name](spark, empty_folder).collect()
            )

    return run_selected_jobs(request, run_job)


class TestSample:
    @pytest.mark.parametrize("name", list_jobs_with_sql())
    def test_job_matches_sql(self, on_sample, name):
        on_sample[name].result()


class TestOddRows:
    @pytest.mark.parametrize("name", list_jobs_with_sql())
    def test_job_matches_sql(self, on_odd_rows, name):
        assert on_odd_rows[name].result() > 0


class TestRoutesForLargeTables:
    @pytest.mark.parametrize("name", ADAPTIVE_JOBS)
    def test_job_matches_sql(self, on_large_routes, name):
        on_large_routes[name].result()


class TestEmptyTables:
    @pytest.mark.parametrize("name", EAGER_JOBS)
    def test_job_runs(self, on_empty_tables, name):
        on_empty_tables[name].result()


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("top_conditions_by_cost", "EqualTo(claim_status,Approved)", "billed_amt"),
        (
            "monthly_pharmacy_trend",
            "GreaterThanOrEqual(fill_date,2025-04-15)",
            "drug_name",
        ),
        (
            "metric_across_relationships",
            "EqualTo(network_status,In-Network)",
            "icd10_code",
        ),
        ("code_set_cohort", "StringStartsWith(icd10_code,E11)", "paid_amt"),
        ("care_gaps", "In(procedure_code", "paid_amt"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_folder, capsys, name, pushed, unread
):
    JOBS[name](spark, odd_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert any(
        pushed in line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert not any(
        unread in line for line in plan.splitlines() if line.startswith("ReadSchema")
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("generate_medical_claims", 0),
        ("policy_chunks", 0),
        ("rx_cost_share", 0),
        ("days_covered", 1),
        ("duplicate_billing", 1),
        ("er_admission_waiver", 1),
        ("mail_order_audit", 1),
        ("measure_eligibility", 1),
        ("out_of_pocket_accumulator", 2),
        ("member_360", 3),
    ],
)
def test_job_without_skew_shuffles_each_table_at_most_once(
    spark, odd_folder, capsys, name, shuffles
):
    JOBS[name](spark, odd_folder).explain()
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == shuffles


def test_scorecard_scans_each_large_table_once(spark, odd_folder, capsys):
    JOBS["measure_scorecard"](spark, odd_folder).explain("formatted")
    scans = re.findall(
        r"^Location: .*/(\w+)\.parquet", capsys.readouterr().out, re.MULTILINE
    )
    assert [
        scans.count(table)
        for table in ("members", "medical_claims", "pharmacy_claims", "lab_results")
    ] == [1] * 4
