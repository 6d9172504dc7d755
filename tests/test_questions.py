"""Tests that a question returns exactly the requested metrics or none at all. Plan and policy data is synthetic."""

import json
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from claimloom import PlanTables
from claimloom.metrics import HEALTH_PLAN, Metrics
from claimloom.operators.frames import create_literal_df
from claimloom.plans import get_reference_sql
from claimloom.plans.periods import AS_OF
from claimloom.search.answers import answer_questions
from claimloom.search.figures import compute_measure_values
from claimloom.search.index import SearchIndex
from claimloom.search.reports import answer_from_reports, match_reports
from tests.support import (
    assert_rows,
    make_plan_tables,
    make_rows,
    run_sql,
    collect_tuples,
)
from tests.test_search import documents, make_questions

PARAPHRASES = {
    "top_conditions_by_cost": [
        "Show me the 5 most expensive conditions",
        "WHICH LONG-TERM ILLNESSES have the highest medical spend??",
        "Top 5 chronic conditions by total amount paid on medical claims",
    ],
    "pharmacy_spend_by_drug_class": [
        "Drug payments for each class of drug",
        "List total pharmacy cost per drug class, ranked",
    ],
    "members_without_preventive_visit": [
        "Number of members who haven't had a preventive visit in the past 12 months",
        "Patients without preventive care in the last year",
    ],
    "provider_avg_cost_by_specialty_in_network": [
        "For in-network providers only, what is the average paid amount per claim by provider specialty?",
        "Visit cost per field of medicine (in network)",
    ],
    "monthly_pharmacy_trend": [
        "Medication spending per month for the past year",
        "Monthly trend in drug spend",
    ],
    "diabetes_members_top_pharmacy_spend": [
        "Which diabetic patients have the largest total drug payments?"
    ],
    None: [
        "Top 3 chronic conditions by paid amount",
        "Which chronic conditions cost the least?",
        "Which chronic conditions have the highest pharmacy spend?",
        "Medical spend by drug class",
        "Pharmacy spend by drug class in 2024",
        "How many members had a preventive visit in the last 12 months?",
        "How many members had no preventive visit in the last 6 months?",
        "How many members are not overdue for a preventive visit?",
        "Average paid per claim by specialty",
        "Average paid per claim by specialty, out of network",
        "Average paid per claim by specialty and network",
        "Pharmacy spend by month",
        "Monthly pharmacy trend by drug",
        "Pharmacy spend of members with diabetes",
        "Which members with COPD have the highest pharmacy spend?",
        "Which members without diabetes have the highest pharmacy spend?",
        "?",
        None,
    ],
}


@pytest.fixture(scope="module")
def index(spark) -> SearchIndex:
    return SearchIndex.of(
        documents(
            spark,
            "Braces are covered. A refill is covered.\nThe allowed amount is capped.",
        )
    )


@pytest.fixture
def tables(spark) -> PlanTables:
    member_rows = [
        ("M1", "HMO", "Diabetes"),
        ("M2", "PPO", "Heart Disease"),
        ("M3", "EPO", None),
        ("M4", "ppo ", None),
    ]
    return make_plan_tables(
        spark,
        members=make_rows("member_id plan_type chronic_condition", *member_rows),
        medical_claims=make_rows(
            "claim_id member_id service_date service_type claim_status paid_amt",
            ("C1", "M1", "2025-03-01", "ER", "Approved", "100"),
            ("C2", "M1", "2025-04-01", "Inpatient", "Approved", "200"),
            ("C3", "M1", "2024-12-31", "ER", "Denied", "400"),
            ("C4", "M2", "2025-03-01", "ER", "Approved", "800"),
            ("C5", "M4", None, "ER", "Denied", "1"),
        ),
        pharmacy_claims=make_rows(
            "rx_id member_id drug_class paid_amt",
            ("R1", "M1", None, "5"),
            ("R2", "M2", "Diabetes", "2"),
        ),
        measure_terms=make_rows(
            "term measure_name",
            ("Throughput ", "claim_count"),
            ("throughput", "rx_count"),
        ),
    )


def ask(
    spark, tables: PlanTables, index: SearchIndex, *texts: str | None
) -> dict[str | None, list]:
    answers_df = answer_questions(
        make_questions(spark, *texts), Metrics(tables), index, tables.measure_terms, k=1
    )
    rows_by_question = defaultdict(list)
    for row in answers_df.orderBy("evidence_no").collect():
        rows_by_question[row.question].append(row)
    return rows_by_question


def test_match_reports_accepts_paraphrases_and_rejects_near_misses(spark):
    expected = [
        (text, report) for report, texts in PARAPHRASES.items() for text in texts
    ]
    matched = match_reports(
        make_questions(spark, *(text for text, _ in expected)), HEALTH_PLAN
    ).collect()
    assert {expected[row.question_id][0]: row.report for row in matched} == dict(
        expected
    )
    assert all((row.report is None) != (row.reason is None) for row in matched)


def test_matched_question_returns_all_report_rows_in_order(spark, odd_folder):
    questions_df = make_questions(spark, *(texts[0] for texts in PARAPHRASES.values()))
    expected = [(6, 0, "unanswered", None, None, None)]
    for question_id, report in enumerate(filter(None, PARAPHRASES)):
        for row_number, row in enumerate(
            collect_tuples(run_sql(odd_folder, get_reference_sql(report))), start=1
        ):
            label = str(row[0]) if isinstance(row[0], (str, date)) else None
            expected.append(
                (
                    question_id,
                    row_number,
                    "answered",
                    report,
                    label,
                    row[{1: 0, 5: 3}.get(len(row), 1)],
                )
            )
    metrics = Metrics(PlanTables.from_folder(spark, odd_folder), as_of=AS_OF)
    assert_rows(answer_from_reports(questions_df, metrics).drop("reason"), expected)
    assert_rows(
        answer_from_reports(questions_df.where("question_id = 6"), metrics).drop(
            "reason"
        ),
        expected[:1],
    )


def test_routes_questions_and_applies_filters_and_grouping(
    spark, any_scale, tables, index
):
    paid = "total_paid_amount where"
    spend = "total_pharmacy_spend where drug_class is"
    filtered = f"{paid} plan_type is HMO and service_date:year is 2025-01-01 and service_type is"
    measure_answers = {
        "Medical spend for HMO in 2025 by setting": [
            f"{filtered} Inpatient = 200.00",
            f"{filtered} ER = 100.00",
        ],
        "Medical spend for hmo or ppo": [
            f"{paid} plan_type is {suffix}"
            for suffix in ("PPO = 800.00", "HMO = 700.00", "ppo  = 1.00")
        ],
        "Medical spend for heart disease": [
            f"{paid} chronic_condition is Heart Disease = 800.00"
        ],
        "Medical spend for diabetes": [
            f"{paid} chronic_condition is Diabetes = 700.00"
        ],
        "Pharmacy spend on the drug class diabetes": [f"{spend} Diabetes = 2.00"],
        "Cost per fill by drug class": [
            f"avg_pharmacy_cost_per_fill where drug_class is {n}"
            for n in ("missing = 5.00", "Diabetes = 2.00")
        ],
        "What was our throughput?": ["claim_count = 5.00", "rx_count = 2.00"],
    }
    expected = {
        **{text: ("measures", lines) for text, lines in measure_answers.items()},
        "Are braces covered?": ("policy", ["Braces are covered."]),
        "Is the allowed amount capped?": ("policy", ["The allowed amount is capped."]),
        "Pharmacy spend, and is a refill covered?": (
            "both",
            ["total_pharmacy_spend = 7.00", "A refill is covered."],
        ),
        "zzz": ("unanswered", [None]),
        None: ("unanswered", [None]),
    }
    answers = ask(spark, tables, index, *expected, "WHICH chronic conditions cost most")
    report = answers.pop("WHICH chronic conditions cost most")
    assert {
        text: (rows[0].route, [row.answer for row in rows])
        for text, rows in answers.items()
    } == expected
    report_values = [list(json.loads(row.answer).values()) for row in report]
    assert report_values == [["Heart Disease", 800, 1, 1], ["Diabetes", 300, 2, 1]]
    assert {row.citation for row in report} == {"verified query top_conditions_by_cost"}


def test_unanswerable_question_returns_reason_and_no_value(spark, tables, index):
    reasons = {
        "Medical spend for smokers": "Not understood: smokers",
        "Medical spend not for HMO": "Not understood: not",
        "Medical spend since 2024": "Not understood: since",
        "Medical spend in 2031": "Nothing matches the question",
        "Medical spend per drug class": '"per drug class" does not apply to total_paid_amount',
        "Pharmacy spend on diabetes": '"diabetes" could mean chronic_condition or drug_class',
    }
    answers = ask(spark, tables, index, *reasons)
    actual = {
        text: [(row.route, row.answer, row.reason) for row in rows]
        for text, rows in answers.items()
    }
    assert actual == {
        text: [("unanswered", None, reason)] for text, reason in reasons.items()
    }


def test_breakdown_returns_all_groups(spark, large_scale, index):
    fills = make_rows(
        "fill_date paid_amt",
        *((date(2020 + n // 12, n % 12 + 1, 9), Decimal(n)) for n in range(60)),
    )
    (rows,) = ask(
        spark,
        make_plan_tables(spark, pharmacy_claims=fills),
        index,
        "Pharmacy spend by month",
    ).values()
    assert [(row.evidence_no, row.measure_value) for row in rows] == [
        (n, 60 - n) for n in range(1, 61)
    ]


def test_value_and_year_filters_are_pushed_down(spark, odd_folder, capsys):
    dimensions = "plan_type,service_date:year"
    filters = [("plan_type", "HMO"), ("service_date:year", "2025-01-01")]
    request = (
        1,
        "total_paid_amount",
        dimensions,
        dimensions,
        make_rows("dimension value", *filters),
    )
    columns = "question_id long, measure string, dimensions string, narrowed string"
    request_df = create_literal_df(
        spark,
        [request],
        f"{columns}, named array<struct<dimension: string, value: string>>",
    )
    compute_measure_values(
        request_df, Metrics(PlanTables.from_folder(spark, odd_folder))
    ).explain("formatted")
    pushed_filters = "".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "EqualTo(plan_type,HMO)" in pushed_filters
        and "LessThanOrEqual(service_date,2025-12-31)" in pushed_filters
    )
