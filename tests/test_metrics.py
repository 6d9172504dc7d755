"""Tests for the metrics model: grain, outer joins, name resolution, validation errors and model files."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from claimloom import PlanTables
from claimloom.metrics import (
    HEALTH_PLAN,
    AmbiguousNameError,
    Between,
    Dimension,
    FanOutError,
    Has,
    HasNo,
    Metrics,
    Model,
    ModelError,
    Relationship,
    UnknownNameError,
    load_model,
)
from claimloom.metrics.model_file import model_from_dict
from claimloom.plans import JOBS
from claimloom.plans.periods import AS_OF
from tests.support import (
    assert_rows,
    make_plan_tables,
    make_rows,
    collect_tuples,
    write_folder,
)

MODEL_FILE = {
    "tables": [
        {
            "name": "members",
            "description": "Ignored.",
            "primary_key": {"columns": ["member_id"]},
            "dimensions": [
                {"name": "kind", "expr": "LOWER(PLAN_TYPE)", "synonyms": ["Plan Kind"]}
            ],
        },
        {
            "name": "bills",
            "base_table": {
                "database": "SHOP",
                "schema": "PLAN",
                "table": "MEDICAL_CLAIMS",
            },
            "primary_key": {"columns": ["claim_id"]},
            "dimensions": [
                {"name": "claim_id", "sample_values": ["C1"]},
                {"name": "claim_status", "sample_values": ["Denied"]},
                {"name": "service_date", "data_type": "DATE"},
            ],
            "measures": [
                {
                    "name": "bills",
                    "expr": "COUNT(DISTINCT CLAIM_ID)",
                    "agg": "COUNT_DISTINCT",
                },
                {"name": "outlay", "expr": "SUM(PAID_AMT)", "agg": "SUM"},
            ],
        },
    ],
    "relationships": [
        {
            "left_table": "members",
            "right_table": "bills",
            "relationship_columns": [
                {"left_column": "member_id", "right_column": "member_id"}
            ],
            "relationship_type": "ONE_TO_MANY",
        }
    ],
    "verified_queries": [
        {
            "name": "recent_bills",
            "question": "Which bills are recent?",
            "sql": """
                SELECT b.claim_id, 'shop.plan.medical_claims' AS origin FROM Shop.Plan.MEDICAL_CLAIMS b
                WHERE b.service_date >= DATEADD(YEAR, -1, CURRENT_DATE()) ORDER BY 1 DESC
            """,
        }
    ],
}


@pytest.fixture
def metrics(spark) -> Metrics:
    tables = make_plan_tables(
        spark,
        members=make_rows(
            "member_id name plan_type",
            ("M1", "Ann", "HMO"),
            ("M1", "Ann", "HMO"),
            ("M2", "Bo", None),
        ),
        providers=make_rows(
            "provider_id name specialty avg_cost_per_visit",
            ("P1", "Dr. A", "Eyes", "100"),
            ("P2", "Dr. B", "Eyes", "300"),
        ),
        medical_claims=make_rows(
            "claim_id member_id provider_id service_date claim_status paid_amt",
            ("C1", "M1", "P1", "2025-01-10", "Approved", "100"),
            ("C2", "M1", "P1", "2025-01-20", "Pending", "50"),
            ("C3", "M1", "P1", "2025-04-01", "Denied", "0"),
            ("C4", "unknown", "P2", "2025-04-02", "Approved", "7"),
        ),
        pharmacy_claims=make_rows(
            "rx_id member_id paid_amt",
            ("R1", "M1", "1"),
            ("R2", "M1", "2"),
            ("R3", "M1", "3"),
        ),
    )
    return Metrics(tables)


def test_builtin_model_is_complete():
    assert (
        len(HEALTH_PLAN.dimensions),
        len(HEALTH_PLAN.measures),
        len(HEALTH_PLAN.relationships),
    ) == (30, 13, 3)


def test_multi_fact_query_avoids_fan_out_and_keeps_members_without_claims(metrics):
    result = metrics.query(
        ["total_paid_amount", "total_pharmacy_spend", "claim_count"], by=["plan_type"]
    )
    assert_rows(result, [("HMO", 150, 6, 3), (None, None, None, 0)])


def test_duplicate_ids_are_counted_once_per_group(
    spark, tmp_path, any_scale, monkeypatch
):
    monkeypatch.setattr("claimloom.metrics.query.has_few_shared_ids", lambda *_: True)
    members = make_rows(
        "member_id plan_type",
        *[("A", "HMO")] * 2,
        ("B", "HMO"),
        ("B", "PPO"),
        ("C", "PPO"),
        ("", None),
        ("no ids", "EPO"),
        ("no claims", "HDHP"),
        (None, "HDHP"),
    )
    claims = make_rows(
        "claim_id member_id paid_amt",
        *[("resent", "A", "1")] * 3,
        *[("shared", member, "10") for member in ("A", "A", "B", "C")],
        *[("stray", member, "100") for member in (None, "C", "unknown")],
        *[("hot", member, "1000") for member in ("A", "B", None)] * 10,
        *[("", "", None)] * 2,
        *[(None, "no ids", "-0.25")] * 30,
    )
    fills = make_rows(
        "rx_id member_id paid_amt",
        *[(f"R{n}", member, "1") for n in range(30) for member in "AC"],
    )
    data_dir = write_folder(
        tmp_path, members=members, medical_claims=claims, pharmacy_claims=fills
    )
    expected = [
        ("HMO", 2, 20033, 3, 30, 30),
        ("PPO", 2, 10120, 3, 30, 30),
        (None, 1, None, 1, None, 0),
        ("EPO", 1, -7.5, 0, None, 0),
        ("HDHP", 1, None, 0, None, 0),
    ]
    assert_rows(
        JOBS["metric_multi_fact"](spark, data_dir).drop("chronic_condition"), expected
    )


def test_member_groups_are_preserved_when_claim_tables_are_empty(
    spark, tmp_path, any_scale
):
    data_dir = write_folder(
        tmp_path, members=make_rows("member_id plan_type", ("A", "HMO"))
    )
    assert_rows(
        JOBS["metric_multi_fact"](spark, data_dir), [("HMO", None, 1, None, 0, None, 0)]
    )


def test_claims_are_preaggregated_by_member_before_shuffle_join(
    spark, odd_folder, large_scale, capsys
):
    JOBS["metric_multi_fact"](spark, odd_folder).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search(r"\b(claim_id|rx_id|paid_amt)#", exchange) for exchange in exchanges
    )


@pytest.mark.parametrize(("owners", "uses_subtotals"), [(1, True), (2, False)])
def test_skips_preaggregation_when_most_claim_ids_span_members(
    spark, large_scale, capsys, owners, uses_subtotals
):
    claims_df = spark.range(40_000).selectExpr(
        "string(id DIV 2) AS claim_id", f"string(id % {owners}) AS member_id"
    )
    members_df = spark.range(2).selectExpr(
        "string(id) AS member_id", "'HMO' AS plan_type"
    )
    result = Metrics({"members": members_df, "medical_claims": claims_df}).query(
        ["claim_count"], ["plan_type"]
    )
    result.explain()
    assert ("_shared_id" in capsys.readouterr().out) == uses_subtotals
    assert_rows(result, [("HMO", 20_000)])


@pytest.mark.parametrize(
    ("measure", "by", "where", "expected"),
    [
        (
            "total_paid_amount",
            ["plan_type"],
            {"claim_status": "Pending"},
            [("HMO", 1, 50), (None, 0, None)],
        ),
        ("total_paid_amount", ["plan_type"], {"member_name": "Ann"}, [("HMO", 3, 150)]),
        ("total_paid_amount", ["specialty"], {}, [("Eyes", 4, 157)]),
        (
            "total_paid_amount",
            ["plan_type", "service_type"],
            {},
            [("HMO", None, 3, 150)],
        ),
        ("avg_paid_per_claim", ["specialty"], {}, [("Eyes", 4, 39.25)]),
    ],
)
def test_claim_count_combines_with_other_measures_at_large_scale(
    metrics, large_scale, measure, by, where, expected
):
    assert_rows(metrics.query(["claim_count", measure], by, where), expected)


def test_parent_measure_is_not_weighted_by_child_row_count(metrics):
    assert_rows(
        metrics.query(["avg_cost_benchmark"], by=["service_date:year"]),
        [(date(2025, 1, 1), 200.0)],
    )


def test_claim_filter_restricts_members_but_preserves_groups(metrics):
    unapproved_filter = {"claim_status": ["Pending", "Denied"]}
    result = metrics.query(
        ["member_count", "avg_paid_per_claim"], ["plan_type"], unapproved_filter
    )
    assert_rows(result, [("HMO", 1, 25.0), (None, 0, None)])


def test_members_join_to_providers_through_claims(metrics):
    assert_rows(
        metrics.query(["member_count"], by=["provider_name"]),
        [("Dr. A", 1), ("Dr. B", 0)],
    )


def test_duplicate_column_names_across_tables_do_not_collide(metrics):
    assert_rows(
        metrics.query(["claim_count"], by=["member_name", "provider_name"]),
        [("Ann", "Dr. A", 3)],
    )


def test_filters_order_and_limit(metrics):
    where = {
        "service_date": Between(low=date(2025, 1, 20)),
        "claim_id": lambda claim_id: claim_id != "C3",
    }
    result = metrics.query(
        ["Medical Spend "],
        ["service_date:month"],
        where,
        ["-total_paid_amount"],
        limit=1,
    )
    assert result.columns == ["service_date_month", "total_paid_amount"]
    assert_rows(result, [(date(2025, 1, 1), Decimal(50))])


def test_query_reads_only_required_tables(metrics):
    assert_rows(
        Metrics({"providers": metrics.tables.providers}).query(["provider_count"]),
        [(2,)],
    )


def test_row_view_left_joins_from_first_table(metrics):
    result = metrics.rows(
        ["claim_id", "member_name", "specialty"], where={"claim_status": "Approved"}
    )
    assert_rows(
        result, [("C1", "Ann", "Eyes"), ("C1", "Ann", "Eyes"), ("C4", None, "Eyes")]
    )


@pytest.mark.parametrize(
    ("request_", "error"),
    [
        ({"measures": ["profit"]}, UnknownNameError),
        ({"measures": ["claim_count"], "by": ["colour"]}, UnknownNameError),
        ({"measures": ["claim_count"], "where": {"colour": "red"}}, UnknownNameError),
        ({"measures": ["visit cost"]}, AmbiguousNameError),
        ({"measures": ["total_paid_amount"], "by": ["drug_class"]}, FanOutError),
        ({"measures": ["rx_count"], "where": {"specialty": "Eyes"}}, FanOutError),
        ({"measures": ["provider_count"], "by": ["drug_name"]}, FanOutError),
        ({"measures": ["claim_count"], "by": ["service_date:century"]}, ModelError),
        ({"measures": ["claim_count"], "order_by": ["rx_count"]}, ModelError),
        ({"measures": []}, ModelError),
    ],
)
def test_rejects_invalid_requests(metrics, request_, error):
    with pytest.raises(error):
        metrics.query(**request_)


def test_row_view_across_both_claim_tables_raises_fan_out_error(metrics):
    with pytest.raises(FanOutError):
        metrics.rows(["member_id", "claim_id", "rx_id"])


def test_name_resolution_prefers_exact_match_and_lists_ambiguous_candidates():
    model = HEALTH_PLAN.extended(
        "members", Dimension("sex_at_birth", "gender", ("gender",))
    )
    assert model.dimension("gender").name == "gender"
    with pytest.raises(AmbiguousNameError) as exc_info:
        model.dimension("plan")
    assert exc_info.value.candidates == ["plan_name", "plan_type"]


def test_rejects_model_with_cycle_or_duplicate_name():
    prescriber_relationship = Relationship(
        "providers", "provider_id", "pharmacy_claims", "prescriber_id"
    )
    with pytest.raises(ModelError, match="cycle"):
        Model(HEALTH_PLAN.tables, (*HEALTH_PLAN.relationships, prescriber_relationship))
    with pytest.raises(ModelError, match="unique"):
        HEALTH_PLAN.extended("providers", Dimension("gender", "name"))


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_loads_model_from_file(metrics, tmp_path, suffix):
    dump = json.dumps if suffix == "json" else pytest.importorskip("yaml").safe_dump
    (tmp_path / f"model.{suffix}").write_text(dump(MODEL_FILE))
    file_metrics = Metrics(metrics.tables, load_model(tmp_path / f"model.{suffix}"))
    assert_rows(
        file_metrics.query(["bills", "outlay"], by=["plan kind"]),
        [("hmo", 3, 150), (None, 0, None)],
    )


def test_model_file_identifies_categorical_and_date_dimensions():
    bills = model_from_dict(MODEL_FILE).table("bills")
    assert [dim.name for dim in bills.dimensions if dim.is_category] == ["claim_status"]
    assert bills.dated_by == "service_date"


def test_model_file_verified_sql_runs_as_written(metrics):
    file_metrics = Metrics(
        metrics.tables, model_from_dict(MODEL_FILE), as_of=date(2026, 4, 1)
    )
    expected = [("C4", "shop.plan.medical_claims"), ("C3", "shop.plan.medical_claims")]
    assert_rows(
        file_metrics.verified("which bills are recent?"), expected, ordered=True
    )
    with pytest.raises(UnknownNameError):
        file_metrics.verified("top_conditions_by_cost")


@pytest.mark.parametrize("name", [query.name for query in HEALTH_PLAN.verified_queries])
def test_builtin_verified_query_matches_job_with_same_name(spark, odd_folder, name):
    result = Metrics(PlanTables.from_folder(spark, odd_folder), as_of=AS_OF).verified(
        name
    )
    assert_rows(result, collect_tuples(JOBS[name](spark, odd_folder)), ordered=True)


def test_resolves_measure_synonyms():
    expected_names = {
        "drug spend": "total_pharmacy_spend",
        "Pharmacy cost": "total_pharmacy_spend",
        "paid amount": "total_paid_amount",
        "billed amount": "total_billed_amount",
        "number of members": "member_count",
        "claim count": "claim_count",
    }
    assert {
        term: HEALTH_PLAN.measure(term).name for term in expected_names
    } == expected_names


def test_has_no_filter_matches_members_without_preventive_visit_job(spark, odd_folder):
    where = {"service_type": "Preventive", "service_date": Between(date(2025, 4, 15))}
    metrics = Metrics(PlanTables.from_folder(spark, odd_folder))
    no_visit = HasNo("members", "medical_claims", where)
    result = metrics.query(
        ["member_count"], where={"enrollment_end": None}, having=[no_visit]
    )
    assert_rows(
        result,
        collect_tuples(JOBS["members_without_preventive_visit"](spark, odd_folder)),
    )


def test_has_filters_apply_across_relationships_without_fan_out(spark):
    metrics = Metrics(
        make_plan_tables(
            spark,
            members=make_rows("member_id", ("A",), ("A",), ("B",)),
            providers=make_rows("provider_id specialty", ("P", "Allergy")),
            medical_claims=make_rows(
                "member_id provider_id paid_amt",
                ("A", None, 1),
                ("B", "P", 2),
                ("C", "P", 4),
            ),
            pharmacy_claims=make_rows(
                "member_id drug_class paid_amt",
                *[("A", "Lung", "1")] * 2,
                ("A", "Skin", "8"),
            ),
        )
    )

    def query_totals(*having: Has) -> tuple:
        return tuple(
            metrics.query(["paid amount", "drug spend"], having=having).first()
        )

    assert query_totals(Has("members", "pharmacy_claims", {"drug_class": "Lung"})) == (
        1,
        10,
    )
    assert query_totals(Has("members", "medical_claims", {"specialty": "Allergy"})) == (
        2,
        None,
    )
    assert_rows(
        metrics.query(["paid amount"], having=[HasNo("medical_claims", "members")]),
        [(4,)],
    )
    for invalid_filter in (
        Has("members", "providers"),
        Has("members", "medical_claims", {"drug_class": "Lung"}),
    ):
        with pytest.raises(ModelError):
            query_totals(invalid_filter)
