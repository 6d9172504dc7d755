"""Tests for model accuracy on the holdout period and for data leakage from that period."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from claimloom.ml.logistic import fit_logistic
from claimloom.ml.outreach import CHANNELS, build_contact_plan
from claimloom.ml.segments import UTILIZATION_COLUMNS, member_segments
from claimloom.plans import models, get_reference_sql
from tests.support import (
    in_order,
    make_plan_tables,
    make_rows,
    run_sql,
    sample_folder,
    collect_tuples,
    write_folder,
)

DENIALS_SQL = """
    SELECT claim_id, bool_or(claim_status = 'Denied') FILTER (claim_status IN ('Approved', 'Denied')) AS outcome
    FROM medical_claims WHERE service_date >= DATE '2025-07-01' GROUP BY claim_id
"""
RESPONSES_SQL = """
    SELECT DISTINCT contact_id, responded AS outcome FROM outreach_contacts WHERE contact_date >= DATE '2025-07-01'
"""
HIGH_COST_SQL = """
    WITH paid AS (
        SELECT member_id, paid_amt FROM medical_claims WHERE claim_status = 'Approved' AND year(service_date) = 2025
        UNION ALL SELECT member_id, paid_amt FROM pharmacy_claims WHERE year(fill_date) = 2025
    ), covered AS (
        SELECT DISTINCT member_id FROM members
        WHERE DATE '2024-12-31' BETWEEN enrollment_start AND coalesce(enrollment_end, DATE '2024-12-31')
    )
    SELECT member_id, coalesce(sum(paid_amt) >= 10000, false) AS outcome
    FROM covered LEFT JOIN paid USING (member_id) GROUP BY member_id
"""


def validate_and_label_scores(scores_df, folder: str, labels_sql: str) -> pd.DataFrame:
    """Check that exactly the expected rows have a valid score, and return those whose outcome is known."""
    scores_pdf = scores_df.toPandas()
    labels_pdf = run_sql(folder, labels_sql).to_pandas()
    key = labels_pdf.columns[0]
    assert (
        sorted(scores_pdf[key]) == sorted(labels_pdf[key])
        and scores_pdf["score"].between(0, 1).all()
    )
    return (
        scores_pdf.merge(labels_pdf, on=key)
        .dropna(subset="outcome")
        .astype({"outcome": bool})
    )


def roc_auc(rows: pd.DataFrame) -> float:
    num_positives = rows["outcome"].sum()
    u_statistic = (
        rows["score"].rank()[rows["outcome"]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(rows) - num_positives))


@pytest.mark.parametrize(
    ("job", "outcomes", "scale", "min_area", "max_bias"),
    [
        (models.claim_denial_risk, DENIALS_SQL, "sf0.01", 0.65, 0.03),
        (models.member_cost_risk, HIGH_COST_SQL, "sf0.01", 0.78, 0.05),
        (models.outreach_response_score, RESPONSES_SQL, "sf0.1", 0.66, 0.05),
    ],
    ids=["denial", "cost", "response"],
)
def test_holdout_scores_meet_auc_and_calibration_thresholds(
    spark, job, outcomes, scale, min_area, max_bias
):
    labeled_pdf = validate_and_label_scores(
        job(spark, sample_folder(scale)), sample_folder(scale), outcomes
    )
    assert roc_auc(labeled_pdf) >= min_area
    assert labeled_pdf["score"].mean() == pytest.approx(
        labeled_pdf["outcome"].mean(), abs=max_bias
    )


def test_logistic_scores_each_category_level_and_shrinks_rare_levels(spark):
    rows = [(f"v{level:02d}", i < 10 + level) for level in range(60) for i in range(80)]
    train_df = spark.createDataFrame(
        [*rows, ("rare", True)], "kind string, outcome boolean"
    )
    test_df = (
        train_df.select("kind")
        .distinct()
        .union(spark.createDataFrame([("unseen",), (None,)], "kind string"))
    )
    scores = dict(
        collect_tuples(fit_logistic(train_df, "outcome", [], ["kind"]).score(test_df))
    )
    assert [scores[f"v{level:02d}"] for level in range(60)] == pytest.approx(
        np.arange(10, 70) / 80, abs=0.05
    )
    assert len({scores[f"v{level:02d}"] for level in range(60)}) == 60
    assert scores[None] == scores["unseen"] < scores["rare"] < scores["v59"]


def test_contact_plan_job_ranks_all_channels_only_for_members_with_gaps(
    spark, odd_folder
):
    gaps = collect_tuples(
        run_sql(
            odd_folder,
            f"SELECT member_id, count(*) FROM ({get_reference_sql('care_gaps')}) GROUP BY ALL",
        )
    )
    plan_df = models.outreach_contact_plan(spark, odd_folder).select(
        "member_id", "open_gaps", "preference"
    )
    expected = [(*member, rank + 1) for member in gaps for rank in range(len(CHANNELS))]
    assert expected and in_order(collect_tuples(plan_df)) == in_order(expected)


def update_rows_since(
    rows: list[dict], column: str, since: str, **changes
) -> list[dict]:
    return [{**row, **changes} if (row[column] or "") >= since else row for row in rows]


def test_holdout_decisions_do_not_leak_into_denial_scores(
    spark, odd_rows, odd_folder, tmp_path
):
    changes = {"claim_status": "Denied", "allowed_amt": None, "paid_amt": "0"}
    claims = update_rows_since(
        odd_rows["medical_claims"], "service_date", "2025-07-01", **changes
    )
    modified_folder = write_folder(tmp_path, **{**odd_rows, "medical_claims": claims})
    scores_df = models.claim_denial_risk(spark, odd_folder)
    validate_and_label_scores(scores_df, odd_folder, DENIALS_SQL)
    assert in_order(collect_tuples(scores_df)) == in_order(
        collect_tuples(models.claim_denial_risk(spark, modified_folder))
    )


def test_holdout_claims_do_not_leak_into_cost_scores(
    spark, odd_rows, odd_folder, tmp_path
):
    claims = update_rows_since(
        odd_rows["medical_claims"],
        "service_date",
        "2025-01-01",
        member_id="M1",
        paid_amt="9",
    )
    fills = update_rows_since(
        odd_rows["pharmacy_claims"], "fill_date", "2025-01-01", paid_amt=None
    )
    modified_folder = write_folder(
        tmp_path, **{**odd_rows, "medical_claims": claims, "pharmacy_claims": fills}
    )
    scores_df = models.member_cost_risk(spark, odd_folder)
    labeled_pdf = validate_and_label_scores(scores_df, odd_folder, HIGH_COST_SQL)
    assert (
        labeled_pdf["high_cost"].equals(labeled_pdf["outcome"])
        and labeled_pdf["score"].nunique() > 1
    )
    rescored_df = models.member_cost_risk(spark, modified_folder)
    assert in_order(collect_tuples(scores_df.drop("high_cost"))) == in_order(
        collect_tuples(rescored_df.drop("high_cost"))
    )


def test_holdout_responses_do_not_leak_into_response_scores(
    spark, odd_rows, odd_folder, tmp_path
):
    contacts = update_rows_since(
        odd_rows["outreach_contacts"], "contact_date", "2025-07-01", responded=True
    )
    modified_folder = write_folder(
        tmp_path, **{**odd_rows, "outreach_contacts": contacts}
    )
    scores_df = models.outreach_response_score(spark, odd_folder)
    validate_and_label_scores(scores_df, odd_folder, RESPONSES_SQL)
    assert in_order(collect_tuples(scores_df)) == in_order(
        collect_tuples(models.outreach_response_score(spark, modified_folder))
    )


def test_contact_plan_selects_highest_response_channel_by_age(spark):
    channel_by_dob = {"1995-01-01": "text message", "1950-01-01": "letter"}
    members = [
        {"member_id": f"{dob}/{i}", "dob": dob}
        for dob in channel_by_dob
        for i in range(60)
    ]
    contacts = make_rows(
        "contact_id member_id contact_date channel responded",
        *(
            (
                i,
                member["member_id"],
                "2025-06-01",
                channel,
                channel == channel_by_dob[member["dob"]],
            )
            for i, (member, channel) in enumerate(product(members, CHANNELS))
        ),
    )
    young_id = members[0]["member_id"]
    old_id = members[-1]["member_id"]
    open_gaps = [
        (young_id, "statin_use", 2),
        (young_id, "breast_screening", 2),
        (old_id, "statin_use", 1),
        ("unknown", "x", 1),
    ]
    gaps_df = spark.createDataFrame(
        open_gaps, "member_id string, measure string, open_gaps int"
    )
    tables = make_plan_tables(spark, members=members, outreach_contacts=contacts)
    plan_df = build_contact_plan(
        gaps_df,
        tables.outreach_contacts,
        tables.members,
        tables.medical_claims,
        date(2026, 1, 1),
    )
    options = plan_df.collect()
    preferred = {row.member_id: row for row in options if row.preference == 1}
    assert preferred.keys() == {young_id, old_id, "unknown"} and len(
        options
    ) == 3 * len(CHANNELS)
    assert (
        preferred[young_id].channel,
        preferred[old_id].channel,
        preferred[old_id].topic,
    ) == ("text message", "letter", "statin_use")
    assert (
        preferred[young_id].expected_gaps_reached == 2 * preferred[young_id].score > 1
    )


def test_segments_are_compact_and_assign_members_to_nearest_centroid(spark):
    segments_pdf = models.member_segments(spark, sample_folder("sf0.01")).toPandas()
    log_features = np.log1p(segments_pdf[list(UTILIZATION_COLUMNS)].astype(float))
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(segments_pdf["segment"]).mean()
    distances = ((points.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.97
    assert (
        distances[segments_pdf.index, segments_pdf["segment"]].sum()
        <= 0.30 * (points**2).to_numpy().sum()
    )


def test_segment_features_match_member_utilization(spark, odd_folder):
    utilization_sql = """
        SELECT member_id, greatest(medical_paid, 0), coalesce(claims, 0), greatest(pharmacy_paid, 0), coalesce(fills, 0)
        FROM (SELECT DISTINCT member_id FROM members)
        LEFT JOIN (SELECT member_id, sum(paid_amt) AS medical_paid, count(DISTINCT claim_id) AS claims
                   FROM medical_claims WHERE claim_status = 'Approved' AND year(service_date) = 2025
                   GROUP BY member_id) USING (member_id)
        LEFT JOIN (SELECT member_id, sum(paid_amt) AS pharmacy_paid, count(DISTINCT rx_id) AS fills
                   FROM pharmacy_claims WHERE year(fill_date) = 2025 GROUP BY member_id) USING (member_id)
    """
    segments_df = models.member_segments(spark, odd_folder)
    assert in_order(collect_tuples(segments_df.drop("segment"))) == in_order(
        collect_tuples(run_sql(odd_folder, utilization_sql))
    )


@pytest.mark.parametrize("levels", [[7], [0, 9], [0, 1, 2, 3, 10**7]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, levels):
    rows = [(f"M{level}-{i}", level, 1, 0, 0) for level, i in product(levels, range(3))]
    rows += [(f"M{i}", levels[0], 1, 0, 0) for i in range(500)]
    segments_df = member_segments(
        spark.createDataFrame(rows, ["member_id", *UTILIZATION_COLUMNS])
    )
    assert sorted(
        collect_tuples(segments_df.select("segment", "medical_paid").distinct())
    ) == list(enumerate(levels))
