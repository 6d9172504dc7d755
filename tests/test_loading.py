"""Tests for validation, loading, upserts and export. Input lines are synthetic, and many are deliberately malformed."""

import csv
import hashlib
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from claimloom import PlanTables
from claimloom.ingest.loading import get_deliveries
from claimloom.ingest.upsert import UpsertTable
from claimloom.ingest.validation import validate_lines
from claimloom.plans import loading, get_reference_sql
from claimloom.schemas import MEDICAL_CLAIMS, PHARMACY_CLAIMS, PLAN_TABLES, PROVIDERS
from claimloom.sources.csv_export import CsvExport
from claimloom.sources.stage import explode_lines
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    run_sql,
    sample_folder,
    collect_tuples,
)


def collect_checked_lines(spark, *lines: str) -> list:
    rows = [
        ("7.csv", line_no, line)
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    lines_df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    return validate_lines(lines_df, PHARMACY_CLAIMS).orderBy("line_no").collect()


def test_accepted_lines_preserve_text_and_round_amounts(spark):
    first, second = collect_checked_lines(
        spark,
        'R1, M 1 ,"Pen, 2""",a\\b"c,None,+0090,-1.005,2024-02-29,Null',
        '"R2",NULL,null,"","NULL",,99999999.994,,',
    )
    columns = list(PHARMACY_CLAIMS.columns)
    text = ["R1", " M 1 ", 'Pen, 2"', 'a\\b"c', "None"]
    values = [90, Decimal("-1.01"), date(2024, 2, 29), "Null"]
    assert [first[name] for name in columns] == text + values
    assert [second[name] for name in columns] == [
        "R2",
        *[None] * 5,
        Decimal("99999999.99"),
        None,
        None,
    ]
    assert (first.file_id, first.line_no, first.outcome) == (7, 2, "accepted")


def test_rejected_line_reports_first_matching_reason(spark):
    expected_reasons = {
        "R,,,,,,,": "field_count",
        "R,,,,,,,,,": "field_count",
        'R,"open,,,,,,,': "field_count",
        'R,"shut"early,,,,,,,': "field_count",
        " ": "field_count",
        f"NULL,{'x' * 21},,,,many,,,": "null_id",
        f"R,{'x' * 21},,,,many,,,": "too_long",
        "R,,,,,100000,,,": "bad_value",
        "R,,,,,30.0,,,": "bad_value",
        "R,,,,,,99999999.995,,": "bad_value",
        "R,,,,,,1e2,,": "bad_value",
        "R,,,,,, 5,,": "bad_value",
        "R,,,,,,,2025-02-29,": "bad_value",
        "R,,,,,,,2025-2-1,": "bad_value",
    }
    assert {
        row.line: row.reason for row in collect_checked_lines(spark, *expected_reasons)
    } == expected_reasons


def test_setup_overwrites_typed_tables_readable_by_other_jobs(
    spark, odd_folder, tmp_path
):
    loading.setup_and_load_tables(
        spark, sample_folder("sf0.001"), str(tmp_path), "test_setup"
    )
    counts_df = loading.setup_and_load_tables(
        spark, odd_folder, str(tmp_path), "test_setup"
    )
    assert_matches_sql(
        counts_df, odd_folder, get_reference_sql("setup_and_load_tables")
    )
    assert_rows(
        loading.table_row_counts(spark, str(tmp_path)),
        collect_tuples(counts_df.drop("rejected_count")),
    )
    target = PlanTables.from_catalog(spark, "test_setup")
    source = PlanTables.from_folder(spark, odd_folder)
    assert all(
        target[spec.name].dtypes == source[spec.name].dtypes for spec in PLAN_TABLES
    )
    rejects_sql = f"SELECT * EXCLUDE (target_table) FROM ({get_reference_sql('load_rejects')}) WHERE target_table = 'members'"
    assert_matches_sql(
        spark.table("test_setup.members_rejects").drop("file_name"),
        odd_folder,
        rejects_sql,
    )


def test_upsert_is_idempotent_and_order_independent_across_runs(
    spark, odd_folder, folder
):
    tables = PlanTables.from_folder(spark, odd_folder)
    for file_filter in ("file_id > 15", "file_id <= 15", "file_id < 25"):
        target = UpsertTable(folder, MEDICAL_CLAIMS)
        target.start_from(tables.medical_claims)
        target.apply(
            explode_lines(
                get_deliveries(tables.staged_files.where(file_filter), MEDICAL_CLAIMS)
            )
        )
        if file_filter == "file_id > 15":
            target.compact()
    assert_matches_sql(
        target.rows(), odd_folder, get_reference_sql("upsert_claim_deliveries")
    )
    rejected = run_sql(
        odd_folder,
        f"FROM ({get_reference_sql('load_rejects')}) WHERE target_table = 'medical_claims'",
    )
    assert target.rejects().count() == rejected.num_rows > 0


def test_delivery_stays_pending_until_merge_succeeds(spark, folder, monkeypatch):
    files = [
        (f"{file_id}.csv", f"header\nC{file_id},,,,,,,,,,\nbroken on purpose")
        for file_id in (1, 2)
    ]
    deliveries_df = spark.createDataFrame(files, "file_name string, text string")
    target = UpsertTable(folder, MEDICAL_CLAIMS)
    target.start_from(make_df(spark, "medical_claims", []))
    target.apply(explode_lines(deliveries_df.where("file_name = '1.csv'")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            target.table, "merge", Mock(side_effect=OSError("storage is away"))
        )
        target.apply(explode_lines(target.pending(deliveries_df)))
    assert_rows(target.pending(deliveries_df), files[1:])
    target.apply(explode_lines(target.pending(deliveries_df)))
    assert target.pending(deliveries_df).isEmpty()
    assert_rows(
        target.rows().select("claim_id", "source_file_id"), [("C1", 1), ("C2", 2)]
    )


def test_publish_is_idempotent_and_uses_partition_pruning(
    spark, odd_rows, odd_folder, tmp_path, capsys
):
    for _ in range(2):
        totals_df = loading.publish_claims_by_month(
            spark, odd_folder, str(tmp_path), "test_publish"
        )
    assert spark.table("test_publish.medical_claims_by_month").count() == len(
        odd_rows["medical_claims"]
    )
    totals_df.explain("formatted")
    assert any(
        "2025-04-01" in line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_export_writes_standard_csv_and_replaces_previous_export(
    spark, odd_rows, odd_folder, folder, single_file
):
    loading.export_tables_csv(
        spark, sample_folder("sf0.001"), folder.path, not single_file
    )
    summary_df = loading.export_tables_csv(spark, odd_folder, folder.path, single_file)
    expected = []
    for spec in PLAN_TABLES:
        export_path = (
            Path(CsvExport.current(folder).folder.path.removeprefix("file:"))
            / f"{spec.name}.csv"
        )
        files = [export_path] if single_file else sorted(export_path.glob("[!._]*"))
        records = []
        for path in files:
            with path.open(newline="", encoding="utf-8") as file:
                header, *data_rows = csv.reader(file)
            assert header == list(spec.columns)
            records += data_rows
        assert sorted(records) == sorted(
            [to_csv_field(value) for value in row.values()]
            for row in odd_rows[spec.name]
        )
        empty_count = sum(record.count("") for record in records)
        size = sum(path.stat().st_size for path in files)
        expected.append(
            (
                f"{spec.name}.csv",
                ",".join(spec.columns),
                len(records),
                empty_count,
                size,
            )
        )
    assert_rows(summary_df, expected)


def to_csv_field(value) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return "" if value is None else str(value)


def test_export_preserves_unrelated_files_in_destination(spark, tmp_path, odd_folder):
    (tmp_path / "providers.csv").mkdir()
    (tmp_path / "providers.csv" / "notes.txt").write_text("keep")
    loading.providers_csv_round_trip(spark, odd_folder, str(tmp_path))
    assert (tmp_path / "providers.csv" / "notes.txt").read_text() == "keep"


def test_csv_round_trip_preserves_special_characters(spark, folder):
    chars = ["", "a", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "𝔘", "﻿"]
    texts = sorted({a + b + c for a in chars for b in chars for c in chars} - {""})
    rows = [
        {
            "provider_id": text,
            "name": text,
            "location": text,
            "avg_cost_per_visit": "-0.10",
        }
        for text in texts
    ]
    providers_df = make_df(spark, "providers", rows)
    export = CsvExport.overwrite(
        folder, PlanTables.from_frames(providers=providers_df), [PROVIDERS]
    )
    assert_rows(export.load(PROVIDERS), collect_tuples(providers_df))


def test_inventory_lists_all_files_in_both_stages(spark, odd_rows, odd_folder):
    files = [
        ("data", f"{row['file_id']}.csv", row["csv_text"].encode())
        for row in odd_rows["staged_files"]
    ]
    files += [
        ("documents", f"{row['doc_id']}.txt", row["text"].encode())
        for row in odd_rows["policy_docs"]
    ]
    expected = [
        (stage, name, len(content), hashlib.md5(content).hexdigest())
        for stage, name, content in files
    ]
    assert_rows(loading.stage_file_inventory(spark, odd_folder), expected)
