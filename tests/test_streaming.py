"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans import JOBS, get_reference_sql
from claimloom.schemas import PHARMACY_CLAIMS, TABLE_SPECS
from claimloom.sources.storage import Folder
from claimloom.streaming import base
from claimloom.streaming.claims import (
    EmergencyAdmissions,
    MonthlyMedicalCost,
    PreventiveGaps,
)
from claimloom.streaming.files import DeliveryLoad
from claimloom.streaming.labs import Hba1cControl
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_rows,
    collect_tuples,
    write_folder,
)

STREAM_SOURCE_TABLES = {
    "stream_claim_dedup": "medical_claims",
    "stream_er_admissions": "medical_claims",
    "stream_monthly_medical_cost": "medical_claims",
    "stream_preventive_gaps": "medical_claims",
    "stream_therapy_alerts": "medical_claims",
    "stream_hba1c_control": "lab_results",
    "stream_pharmacy_file_load": "staged_files",
    "stream_policy_index": "policy_docs",
}

LAB_COLUMNS = "result_id member_id test_name result_date result_value"


def write_source_batches(
    data_dir: Path,
    rows_by_table: dict[str, list[dict]],
    source_table: str,
    lots: int = 3,
):
    """Write the static tables, then write the shuffled source rows in `lots` batches, yielding after each one."""
    (data_dir / f"{source_table}.parquet").mkdir(parents=True)
    for name in TABLE_SPECS.keys() - {source_table}:
        pq.write_table(
            make_arrow_table(name, rows_by_table[name]), data_dir / f"{name}.parquet"
        )
    shuffled_rows = random.Random(1).sample(
        rows_by_table[source_table], len(rows_by_table[source_table])
    )
    for batch_index in range(lots):
        pq.write_table(
            make_arrow_table(source_table, shuffled_rows[batch_index::lots]),
            data_dir / "arriving",
        )
        (data_dir / "arriving").rename(
            data_dir / f"{source_table}.parquet" / f"{batch_index}.parquet"
        )
        yield batch_index


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_rows, odd_folder, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 2)
    data_dir = tmp_path / "data"
    destination = tmp_path / "job"
    for batch_index in write_source_batches(
        data_dir, odd_rows, STREAM_SOURCE_TABLES[name]
    ):
        result_df = JOBS[name](spark, str(data_dir), str(destination))
        if batch_index == 1:
            delete_last_commit(destination / "checkpoint")
    assert_matches_sql(result_df, odd_folder, get_reference_sql(name))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (EmergencyAdmissions, "stream_er_admissions"),
        (Hba1cControl, "stream_hba1c_control"),
    ],
)
def test_micro_batch_does_not_read_previous_output(
    spark, odd_rows, odd_folder, tmp_path, folder, job, name
):
    backups = {}
    for _ in write_source_batches(
        tmp_path / "data", odd_rows, STREAM_SOURCE_TABLES[name], lots=2
    ):
        job(folder).start(
            base.read_table_stream(
                spark, str(tmp_path / "data"), STREAM_SOURCE_TABLES[name]
            )
        ).awaitTermination()
        # Deliberately corrupt the output files so that any read by a later micro-batch fails.
        for path in Path(folder.path.removeprefix("file:")).glob(
            "table/**/part-*.parquet"
        ):
            backups.setdefault(path, path.read_bytes())
            path.write_bytes(b"unreadable")
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and assert_matches_sql(
        job(folder).result(), odd_folder, get_reference_sql(name)
    )


def test_hba1c_control_avoids_grouped_python_udf_and_limits_hot_key_shuffle(
    spark, tmp_path, folder
):
    results = [
        (result_id, "hot", "HbA1c", "2025-03-01", "7.0")
        for result_id in [*range(3000), *[2999] * 3000]
    ]
    data_dir = write_folder(
        tmp_path / "data", lab_results=make_rows(LAB_COLUMNS, *results)
    )
    row_counts = []

    class Hba1cControlSpy(Hba1cControl):
        def changed_rows(self, batch):
            row_counts.append(batch.count())
            return super().changed_rows(batch)

    query = Hba1cControlSpy(folder).start(
        base.read_table_stream(spark, data_dir, "lab_results")
    )
    query.awaitTermination()
    assert "FlatMapGroups" not in query._jsq.explainInternal(False)
    assert row_counts == [2]


@pytest.mark.parametrize("batches_per_compaction", [1, 100])
def test_stored_hba1c_status_is_current_after_each_micro_batch(
    spark, tmp_path, folder, monkeypatch, batches_per_compaction
):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", batches_per_compaction)
    job = Hba1cControl(folder)
    source_dir = tmp_path / "lab_results.parquet"
    source_dir.mkdir()
    # Each step pairs an input batch with the expected (result_id, previous_value, poor_control).
    steps = [
        ([(5, "2025-05-01", "9.5"), (5, "2025-05-01", "9.5")], (5, None, True)),
        ([(6, "2025-01-01", "6.0")], (5, 6, True)),
        ([(9, "2025-09-01", "9.0"), (7, "2025-07-01", "7.0")], (9, 7, False)),
        ([(10, "2025-06-01", "10.0"), (9, "2025-09-01", "9.0")], (9, 7, False)),
        ([(8, "2025-09-01", "11.0")], (9, 11, False)),
    ]
    for batch_index, (results, expected_status) in enumerate(steps):
        rows = make_rows(
            LAB_COLUMNS,
            *(
                (result_id, "M", "HbA1c", day, value)
                for result_id, day, value in results
            ),
        )
        pq.write_table(
            make_arrow_table("lab_results", rows), source_dir / f"{batch_index}.parquet"
        )
        job.catch_up(base.read_table_stream(spark, str(tmp_path), "lab_results"))
        assert_rows(
            job.table.read().select("result_id", "previous_value", "poor_control"),
            [expected_status],
        )


def test_hba1c_control_skips_incomplete_results_and_breaks_id_ties_by_value(
    spark, tmp_path
):
    day, max_id = date(2025, 3, 1), 2**63 - 1
    results = make_rows(
        LAB_COLUMNS,
        (1, None, "HbA1c", day, "7.0"),
        (2, "incomplete", "HbA1c", None, "7.0"),
        (3, "incomplete", "HbA1c", day, None),
        (4, "incomplete", None, day, "7.0"),
        (5, "incomplete", "hba1c", day, "7.0"),
        (6, "repeated", "HbA1c", day, "8.0"),
        (6, "repeated", "HbA1c", day, "9.5"),
        (max_id, "", "HbA1c", day, "-1.5"),
        (max_id - 1, "", "HbA1c", day, "999.5"),
    )
    status_df = JOBS["stream_hba1c_control"](
        spark, write_folder(tmp_path, lab_results=results)
    )
    assert_rows(
        status_df,
        [("repeated", 6, day, 9.5, 8, True), ("", max_id, day, -1.5, 999.5, False)],
    )


def test_hba1c_control_rejects_destination_with_state_store_checkpoint(folder):
    (folder / "checkpoint/state").create()
    with pytest.raises(ValueError, match="new destination"):
        Hba1cControl(folder)


def test_stored_preventive_gaps_update_when_as_of_date_advances(
    spark, tmp_path, folder
):
    visit = {
        "claim_id": "C1",
        "member_id": "M",
        "service_type": "Preventive",
        "service_date": "2025-01-05",
    }
    data_dir = write_folder(
        tmp_path / "data", members=[{"member_id": "M"}], medical_claims=[visit]
    )
    for as_of, has_gap in ((date(2026, 1, 5), False), (date(2026, 1, 6), True)):
        job = PreventiveGaps(
            folder, spark.read.parquet(f"{data_dir}/members.parquet"), as_of
        )
        job.catch_up(base.read_table_stream(spark, data_dir, "medical_claims"))
        assert_rows(job.table.read().select("member_id", "has_gap"), [("M", has_gap)])


def test_failed_micro_batch_is_replayed_on_restart(
    spark, odd_rows, odd_folder, tmp_path, folder
):
    class FailsOnSecondBatch(MonthlyMedicalCost):
        batches = 0

        def changed_rows(self, batch):
            self.batches += 1
            if self.batches == 2:
                raise OSError("storage is away")
            return batch

    list(write_source_batches(tmp_path / "data", odd_rows, "medical_claims"))
    stream_df = base.read_table_stream(
        spark, str(tmp_path / "data"), "medical_claims", files_per_batch=1
    )
    with pytest.raises(StreamingQueryException):
        FailsOnSecondBatch(folder).catch_up(stream_df)
    result_df = MonthlyMedicalCost(folder).catch_up(stream_df)
    assert_matches_sql(
        result_df, odd_folder, get_reference_sql("stream_monthly_medical_cost")
    )


def test_running_job_ingests_new_files_and_preserves_spark_conf(
    spark, odd_rows, odd_folder, tmp_path, folder
):
    original_conf = spark.conf.getAll
    batches = write_source_batches(
        tmp_path / "data", odd_rows, "medical_claims", lots=2
    )
    next(batches)
    job = MonthlyMedicalCost(folder)
    query = job.start(
        base.read_table_stream(spark, str(tmp_path / "data"), "medical_claims"),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), odd_folder, get_reference_sql("stream_monthly_medical_cost")
    )
    assert spark.conf.getAll == original_conf


def test_preventive_gaps_reflect_enrollment_changes_between_runs(spark, tmp_path):
    visit = {
        "claim_id": "C1",
        "member_id": "joins",
        "service_type": "Preventive",
        "service_date": "2026-01-05",
    }
    data_dir = write_folder(
        tmp_path / "data", members=[{"member_id": "leaves"}], medical_claims=[visit]
    )
    assert_rows(
        JOBS["stream_preventive_gaps"](spark, data_dir, str(tmp_path / "job")),
        [("leaves", None, True)],
    )
    members = make_rows(
        "member_id enrollment_end",
        ("leaves", "2026-01-31"),
        ("joins", None),
        ("unseen", None),
    )
    pq.write_table(make_arrow_table("members", members), f"{data_dir}/members.parquet")
    gaps_df = JOBS["stream_preventive_gaps"](spark, data_dir, str(tmp_path / "job"))
    assert_rows(gaps_df, [("joins", date(2026, 1, 5), False), ("unseen", None, True)])


def test_deduplicate_locally_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS value", "'same' AS text"
    )
    value_counts = Counter(
        value for value, _ in collect_tuples(base.deduplicate_locally(df))
    )
    assert value_counts.pop(None) == 3 and value_counts == Counter(
        number for number in range(9000) if number % 3
    )


def test_streaming_load_quarantines_rows_rejected_by_batch_load(
    spark, odd_folder, tmp_path
):
    JOBS["stream_pharmacy_file_load"](spark, odd_folder, str(tmp_path))
    rejects_df = (
        DeliveryLoad(Folder(spark, str(tmp_path)), PHARMACY_CLAIMS)
        .rejects()
        .drop("file_name")
    )
    expected_sql = f"SELECT * EXCLUDE (target_table) FROM ({get_reference_sql('load_rejects')}) WHERE target_table LIKE 'ph%'"
    assert assert_matches_sql(rejects_df, odd_folder, expected_sql) > 0


@pytest.mark.parametrize(("every", "unloads"), [(None, "true"), ("1 second", "false")])
def test_state_store_unloads_on_commit_unless_trigger_interval_is_set(
    spark, odd_folder, folder, every, unloads
):
    observed_settings = []

    class MonthlyMedicalCostSpy(MonthlyMedicalCost):
        def changed_rows(self, batch):
            observed_settings.append(
                batch.sparkSession.conf.get(
                    "spark.sql.streaming.stateStore.unloadOnCommit"
                )
            )
            return super().changed_rows(batch)

    query = MonthlyMedicalCostSpy(folder).start(
        base.read_table_stream(spark, odd_folder, "medical_claims"), every
    )
    query.processAllAvailable()
    query.stop()
    assert observed_settings == [unloads]
