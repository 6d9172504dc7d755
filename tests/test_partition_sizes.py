"""Tests that memory-intensive stages scale their task count with row count, regardless of spark.sql.shuffle.partitions."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from claimloom import PlanTables
from claimloom.benefits.accumulator import apply_family_maximum
from claimloom.benefits.medical import compute_claim_copays
from claimloom.plans import JOBS, get_reference_sql
from claimloom.search.index import SearchIndex
from claimloom.search.quotes import get_top_sentences
from tests.support import (
    assert_matches_sql,
    assert_rows,
    settings,
    collect_tuples,
    write_folder,
)

ROWS, ROWS_PER_PARTITION = 1200, 40
PARTITIONS = ROWS // ROWS_PER_PARTITION


@pytest.fixture(autouse=True)
def small_partitions(spark):
    limits = {
        "spark.claimloom.rowsPerTask": "32",
        "spark.claimloom.rowsPerPartition": str(ROWS_PER_PARTITION),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **limits}):
        yield


@pytest.fixture(scope="module")
def even_folder(tmp_path_factory) -> str:
    """Write a synthetic plan dataset with four claims and four fills per member."""
    events = [(n, f"M{n // 4}", f"2025-0{1 + n % 3}-10") for n in range(ROWS)]
    visit = {
        "procedure_code": "X1",
        "claim_status": "Approved",
        "service_type": "ER",
        "paid_amt": "90.00",
    }
    fill = {"drug_name": "Metformin", "days_supply": 30, "paid_amt": "9.00"}
    member_fields = {"dob": "1965-01-01", "enrollment_start": "2020-01-01"}
    contact = {"channel": "phone", "contact_date": "2026-03-01"}
    return write_folder(
        tmp_path_factory.mktemp("even"),
        members=[
            {"member_id": member, **member_fields} for _, member, _ in events[::4]
        ],
        providers=[
            {"provider_id": f"P{n}", "network_status": "In-Network"} for n in range(100)
        ],
        medical_claims=[
            {
                "claim_id": f"C{n}",
                "member_id": member,
                "service_date": day,
                "provider_id": f"P{n // 6 % 100}",
                **visit,
            }
            for n, member, day in events
        ],
        pharmacy_claims=[
            {"rx_id": f"R{n}", "member_id": member, "fill_date": day, **fill}
            for n, member, day in events
        ],
        formulary=[
            {
                "drug_name": "Metformin",
                "therapy_class": "metformin",
                "tier": 1,
                "maintenance": True,
            }
        ],
        outreach_contacts=[
            {"contact_id": n, "member_id": member, **contact}
            for n, member, _ in events[::40]
        ],
        policy_docs=[
            {"doc_id": n, "text": f"Rules cover visit {n:05d} under plans."}
            for n in range(ROWS // 6)
        ],
    )


@pytest.fixture(scope="module", params=[1, 25], ids=["on one day", "on many days"])
def hot_member_folder(request, tmp_path_factory) -> str:
    """Write a skewed synthetic plan dataset: one member has 100 claims and 100 fills, all others two of each."""
    events = [(n, f"M{n // 2}", "2025-01-10") for n in range(ROWS)]
    events += [
        (ROWS + n // 2, "UNKNOWN", f"2025-02-{1 + n // 2 % request.param:02d}")
        for n in range(100)
    ]
    visit = {
        "provider_id": "P1",
        "procedure_code": "X1",
        "claim_status": "Approved",
        "service_type": "ER",
    }
    fill = {"drug_name": "Metformin", "days_supply": 30, "paid_amt": "9.00"}
    contact = {"channel": "phone", "contact_date": "2026-01-01"}
    return write_folder(
        tmp_path_factory.mktemp("hot"),
        providers=[{"provider_id": "P1", "network_status": "In-Network"}],
        medical_claims=[
            {
                "claim_id": f"C{n}",
                "member_id": member,
                "service_date": day,
                "paid_amt": "90.00",
                **visit,
            }
            for n, member, day in events
        ],
        pharmacy_claims=[
            {"rx_id": f"R{n}", "member_id": member, "fill_date": day, **fill}
            for n, member, day in events
        ],
        formulary=[
            {
                "drug_name": "Metformin",
                "therapy_class": "metformin",
                "tier": 1,
                "maintenance": True,
            }
        ],
        outreach_contacts=[
            {"contact_id": n, "member_id": member, **contact}
            for n, member, _ in events[::100]
        ],
    )


@pytest.fixture
def divisible_folder(spark, even_folder, tmp_path) -> Iterator[str]:
    """Copy ``even_folder``, splitting large tables into 20-row files, and set the session to scan each table in one task."""
    for table_path in Path(even_folder).iterdir():
        dataset = ds.dataset(table_path)
        target = tmp_path / table_path.name
        if dataset.count_rows() < ROWS:
            target.write_bytes(table_path.read_bytes())
        else:
            ds.write_dataset(
                dataset,
                target,
                format="parquet",
                max_rows_per_file=20,
                max_rows_per_group=20,
            )
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield str(tmp_path)


@contextmanager
def runs_a_stage_of(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Assert that the block runs a stage with at least ``tasks`` tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= tasks
    )


def max_shuffle_partitions(df: DataFrame, key: str, capsys) -> int:
    """Return the maximum partition count among the physical plan's shuffles whose keys include ``key``."""
    df.explain()
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\(.*\b{key}#.*?, (\d+)\), [A-Z]",
                capsys.readouterr().out,
            ),
        )
    )


def assert_stage_partitioned_and_correct(
    spark: SparkSession, folder: str, job_name: str
) -> None:
    with runs_a_stage_of(spark, PARTITIONS):
        assert assert_matches_sql(
            JOBS[job_name](spark, folder), folder, get_reference_sql(job_name)
        )


def assert_output_partitioned_and_correct(
    spark: SparkSession, folder: str, job_name: str
) -> None:
    result_df = JOBS[job_name](spark, folder)
    assert (
        len({row[-1] for row in result_df.select("*", spark_partition_id()).collect()})
        >= PARTITIONS
    )
    assert assert_matches_sql(result_df, folder, get_reference_sql(job_name))


def test_family_maximum_partitions_scale_with_row_count(spark, capsys):
    members_df = spark.range(ROWS).selectExpr(
        "string(id) AS member_id", "string(id div 3) AS family_id"
    )
    shares_df = members_df.selectExpr(
        "member_id",
        "DATE '2025-01-10' AS share_date",
        "3000::DECIMAL(20, 2) AS day_share",
    )
    capped_df = apply_family_maximum(shares_df, members_df)
    assert max_shuffle_partitions(capped_df, "family_id", capsys) == PARTITIONS
    assert capped_df.groupBy("member_pays", "plan_absorbs").agg(
        F.count("*")
    ).collect() == [(8000, 1000, ROWS // 3)]


def test_accumulator_partitions_scale_with_daily_cost_share_count(spark, even_folder):
    assert_stage_partitioned_and_correct(
        spark, even_folder, "out_of_pocket_accumulator"
    )


def test_benefit_statement_partitions_scale_with_charge_count(spark, even_folder):
    assert_stage_partitioned_and_correct(spark, even_folder, "benefit_year_statement")


def test_medication_episode_partitions_scale_with_fill_count(spark, even_folder):
    assert_stage_partitioned_and_correct(spark, even_folder, "medication_episodes")


def test_flow_rank_partitions_scale_with_visit_count(spark, even_folder):
    with runs_a_stage_of(spark, PARTITIONS):
        ranks = JOBS["provider_flow_rank"](spark, even_folder).collect()
    assert (len(ranks), sum(row.inflow for row in ranks)) == (100, 200)
    assert sum(row.score for row in ranks) == pytest.approx(1)


def test_dimension_value_partitions_scale_with_id_count(spark, even_folder, capsys):
    values_df = JOBS["dimension_values"](spark, even_folder)
    assert max_shuffle_partitions(values_df, "sample_value", capsys) >= PARTITIONS
    assert_matches_sql(values_df, even_folder, get_reference_sql("dimension_values"))


def test_dimension_values_counts_skewed_id_exactly(spark, tmp_path):
    folder = write_folder(
        tmp_path, medical_claims=[{"claim_id": f"C{min(n, 200)}"} for n in range(300)]
    )
    assert assert_matches_sql(
        JOBS["dimension_values"](spark, folder),
        folder,
        get_reference_sql("dimension_values"),
    )


def test_pre_contact_history_partitions_scale_with_row_count(spark, even_folder):
    with runs_a_stage_of(spark, PARTITIONS):
        assert JOBS["outreach_response_score"](spark, even_folder).count() == ROWS // 40


def test_rolling_care_gap_partitions_scale_with_fill_and_snapshot_counts(
    spark, even_folder, capsys
):
    gaps_df = JOBS["rolling_care_gaps"](spark, even_folder)
    assert max_shuffle_partitions(gaps_df, "member_id", capsys) == 4 * PARTITIONS
    # In each quarter, every member has open gaps for colorectal screening and diabetes medication adherence.
    assert (
        gaps_df.select("eligible_members", "open_gaps").collect()
        == [(ROWS // 4, ROWS // 4)] * 8
    )


def test_days_covered_partitions_scale_with_fill_count(spark, even_folder):
    assert_stage_partitioned_and_correct(spark, even_folder, "days_covered")


def test_policy_index_partitions_scale_with_word_count(spark, even_folder, tmp_path):
    entries_df = JOBS["build_policy_index"](spark, even_folder, str(tmp_path))
    assert (
        assert_matches_sql(
            entries_df, even_folder, get_reference_sql("build_policy_index")
        )
        == ROWS
    )
    assert len(list(tmp_path.rglob("term_frequencies/*.parquet"))) > PARTITIONS * 0.8


def test_streaming_policy_index_partitions_scale_with_word_count(
    spark, even_folder, tmp_path
):
    terms_df = JOBS["stream_policy_index"](spark, even_folder, str(tmp_path))
    assert assert_matches_sql(
        terms_df, even_folder, get_reference_sql("stream_policy_index")
    )
    assert len(list(tmp_path.rglob("term_frequencies/*.parquet"))) > PARTITIONS * 0.8


def test_duplicate_billing_partitions_scale_with_service_count(spark, even_folder):
    assert_stage_partitioned_and_correct(spark, even_folder, "duplicate_billing")


def test_sentence_partitions_scale_with_word_count(spark, even_folder, capsys):
    questions_df = spark.sql(
        "SELECT 1L AS question_id, 'visit 00007' AS text, string(NULL) AS category"
    )
    quotes_df = get_top_sentences(
        SearchIndex.of(spark.read.parquet(f"{even_folder}/policy_docs.parquet")),
        questions_df,
        1,
    )
    assert max_shuffle_partitions(quotes_df, "position", capsys) == PARTITIONS
    assert [quote.answer for quote in quotes_df.collect()] == [
        "Rules cover visit 00007 under plans."
    ]


def test_claim_dedup_state_partitions_scale_with_backlog(spark, even_folder, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert JOBS["stream_claim_dedup"](spark, even_folder, str(tmp_path)).count() == ROWS
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == PARTITIONS // 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_accumulator_keeps_parallelism_under_member_skew(spark, hot_member_folder):
    assert_output_partitioned_and_correct(
        spark, hot_member_folder, "out_of_pocket_accumulator"
    )


def test_benefit_statement_keeps_parallelism_under_member_skew(
    spark, hot_member_folder
):
    assert_output_partitioned_and_correct(
        spark, hot_member_folder, "benefit_year_statement"
    )


def test_medication_episodes_keep_parallelism_under_member_skew(
    spark, hot_member_folder
):
    assert_output_partitioned_and_correct(
        spark, hot_member_folder, "medication_episodes"
    )


def test_pre_contact_history_keeps_parallelism_under_member_skew(
    spark, hot_member_folder
):
    with runs_a_stage_of(spark, PARTITIONS):
        assert (
            JOBS["outreach_response_score"](spark, hot_member_folder).count()
            == ROWS // 100 + 1
        )


def test_days_covered_keeps_parallelism_under_member_skew(spark, hot_member_folder):
    assert_output_partitioned_and_correct(spark, hot_member_folder, "days_covered")


def test_duplicate_billing_keeps_parallelism_under_member_skew(
    spark, hot_member_folder
):
    assert_output_partitioned_and_correct(spark, hot_member_folder, "duplicate_billing")


@pytest.mark.parametrize(
    "name", ["benefit_year_statement", "out_of_pocket_accumulator"]
)
def test_charge_scan_tasks_scale_with_row_count(
    spark, even_folder, divisible_folder, name
):
    tracker = spark.sparkContext.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    with settings(
        spark,
        {
            "spark.claimloom.rowsPerPartition": "10",
            "spark.sql.autoBroadcastJoinThreshold": "10k",
        },
    ):
        assert assert_matches_sql(
            JOBS[name](spark, divisible_folder), even_folder, get_reference_sql(name)
        )
    stage_ids = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    # One stage scans visits, admissions and fills with at least 30 tasks each. The next stage has 240 tasks.
    assert any(
        90 <= stage.numTasks < 240
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_small_splits_preserve_rows_and_session_config(
    spark, divisible_folder, in_catalog
):
    tables = PlanTables.from_folder(spark, divisible_folder)
    if in_catalog:
        spark.sql("CREATE DATABASE test_splits")
        spark.catalog.createTable(
            "test_splits.pharmacy_claims", f"{divisible_folder}/pharmacy_claims.parquet"
        )
        tables = PlanTables.from_catalog(spark, "test_splits")
    original_conf = spark.conf.getAll
    fills_df = tables.in_small_splits("pharmacy_claims")
    assert (
        max(
            count
            for _, count in fills_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 4 * ROWS_PER_PARTITION
    )
    assert_rows(fills_df, collect_tuples(tables.pharmacy_claims))
    assert fills_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert tables.pharmacy_claims.select(spark_partition_id()).distinct().count() == 1


@pytest.mark.parametrize(
    "rows_per_task", ["32", "5000"], ids=["hot drug", "no hot key"]
)
def test_provider_and_drug_joins_keep_parallelism_without_broadcast(
    spark, even_folder, rows_per_task, capsys
):
    tables = PlanTables.from_folder(spark, even_folder)
    with settings(spark, {"spark.claimloom.rowsPerTask": rows_per_task}):
        visits_df = compute_claim_copays(
            tables.medical_claims, tables.providers, tables.code_sets
        )
        fills_df = JOBS["rx_cost_share"](spark, even_folder)
    assert max_shuffle_partitions(visits_df, "provider_id", capsys) == PARTITIONS
    assert max_shuffle_partitions(fills_df, "drug_name", capsys) == PARTITIONS
    with runs_a_stage_of(spark, PARTITIONS):
        assert [visit.copay for visit in visits_df.collect()] == [250] * ROWS
    with runs_a_stage_of(spark, PARTITIONS):
        assert [fill.member_share for fill in fills_df.collect()] == [10] * ROWS
