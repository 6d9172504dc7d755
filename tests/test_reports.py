"""Tests for reports against hand-computed results, and for the error bounds of approximate aggregations."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from claimloom.analytics import audits, cost, standard_reports
from claimloom.functions.money import cents, divide_to_cents, cents_to_dollars
from claimloom.plans import reports
from tests.support import (
    assert_rows,
    make_df,
    make_plan_tables,
    make_rows,
    run_sql,
    sample_folder,
    collect_tuples,
)


def test_mean_is_rounded_to_cents_only_once(spark):
    cases = [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("49999.60", 10**7, "0.00"),
        ("0.00", 0, None),
    ]
    df = spark.createDataFrame(
        [(Decimal(amount), n) for amount, n, _ in cases], "amount decimal(20,2), n long"
    )
    means_df = df.select(divide_to_cents(col("amount"), col("n")))
    assert_rows(
        means_df, [(mean and Decimal(mean),) for _, _, mean in cases], ordered=True
    )


def test_twelve_month_lookback_has_inclusive_start_and_no_upper_bound(spark):
    visits = [("M1", "2025-04-14"), ("M2", "2025-04-15"), ("M3", "2026-05-01")]
    tables = make_plan_tables(
        spark,
        members=make_rows(
            "member_id enrollment_end",
            ("M1", None),
            ("M2", None),
            ("M3", None),
            ("M4", "2099-01-01"),
        ),
        medical_claims=make_rows(
            "member_id service_date service_type",
            *((*visit, "Preventive") for visit in visits),
        ),
    )
    result = standard_reports.members_without_preventive_visit(
        tables.members, tables.medical_claims, date(2026, 4, 15)
    )
    assert_rows(result, [(1,)])


def test_pharmacy_trend_as_of_date_defaults_to_today(spark):
    recent = date.today() - timedelta(360)
    old = date.today() - timedelta(370)
    df = make_df(
        spark,
        "pharmacy_claims",
        make_rows("rx_id fill_date paid_amt", ("R1", recent, "5"), ("R2", old, "9")),
    )
    assert_rows(
        standard_reports.monthly_pharmacy_trend(df), [(recent.replace(day=1), 5, 1)]
    )


def test_enrollment_audit_flags_one_day_gap_but_not_adjacent_spans(spark):
    spans = [
        ("2025-01-01", "2025-03-31"),
        ("2025-02-01", "2025-02-10"),
        ("2025-04-01", "2025-06-29"),
        ("2025-07-01", None),
    ]
    tables = make_plan_tables(
        spark,
        members=make_rows(
            "member_id enrollment_start enrollment_end",
            *(("M", *span) for span in spans),
        ),
        medical_claims=make_rows(
            "claim_id member_id service_date",
            *((day, "M", day) for day in ("2025-02-11", "2025-04-01", "2025-06-30")),
        ),
    )
    audit_df = audits.claims_outside_enrollment(
        tables.members, tables.medical_claims, tables.pharmacy_claims
    )
    assert_rows(audit_df, [("medical", "2025-06-30", "M", date(2025, 6, 30), 1, None)])


def test_spend_shares_are_null_when_total_is_zero(spark):
    tables = make_plan_tables(
        spark,
        members=make_rows("member_id", ["A"], ["B"], ["C"]),
        pharmacy_claims=make_rows(
            "member_id fill_date paid_amt",
            ("C", "2025-01-01", "5"),
            ("A", "2025-12-31", "-5"),
        ),
    )
    ranking_df = cost.spend_concentration(
        tables.members, tables.medical_claims, tables.pharmacy_claims, 2025
    )
    assert_rows(
        ranking_df,
        [
            ("C", 5, 1, 5, None, 34),
            ("B", 0, 2, 5, None, 67),
            ("A", -5, 3, 0, None, 100),
        ],
    )


@pytest.fixture(params=["odd rows", "sample"])
def data_folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd rows" else sample_folder("sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, data_folder):
    exact_counts = run_sql(
        data_folder,
        """
        SELECT service_type, month, count(DISTINCT member_id), count(DISTINCT provider_id), count(DISTINCT claim_id)
        FROM (SELECT *, date_trunc('month', service_date)::DATE AS month FROM medical_claims WHERE month IS NOT NULL)
        GROUP BY GROUPING SETS ((service_type, month), (service_type))
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(
            reports.approx_distinct_utilization(spark, data_folder)
        )
    }
    assert len(estimates) == exact_counts.num_rows
    for row in collect_tuples(exact_counts):
        assert all(
            abs(estimate - exact) <= 0.05 * exact + 2
            for estimate, exact in zip(estimates[row[:2]], row[2:])
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_folder
):
    query = """
        SELECT procedure_code, list(paid_amt ORDER BY paid_amt) FROM medical_claims
        WHERE claim_status = 'Approved' AND paid_amt IS NOT NULL GROUP BY procedure_code
    """
    groups = dict(collect_tuples(run_sql(data_folder, query)))
    estimates = collect_tuples(reports.approx_paid_percentiles(spark, data_folder))
    assert len(estimates) == len(groups)
    for code, size, *values in estimates:
        assert size == len(groups[code]) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(groups[code], value) + 1
            max_rank = bisect_right(groups[code], value)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_cents_conversion_round_trips_exactly(spark):
    random_cents = (
        "pmod(xxhash64(id), bigint(pow(10, 1 + id % 15))) * if(id % 2 = 0, 1, -1)"
    )
    df = (
        spark.range(1_000_000)
        .selectExpr(f"{random_cents} AS exact")
        .withColumn("amount", cents_to_dollars("exact"))
    )
    assert df.where(
        (cents("amount") != col("exact")) | (col("amount") * 100 != col("exact"))
    ).isEmpty()
