"""End-to-end CLI tests, from dataset generation to querying."""

import pyarrow.parquet as pq
import pytest

from claimloom.cli import COMMANDS, main
from tests.support import collect_tuples


def run(command: str, *extra_args) -> None:
    main([*command.split(), *map(str, extra_args)])


def test_generate_export_load_and_query(spark, tmp_path, capsys):
    run("generate --members 100 --single-file --destination", tmp_path / "made")
    run(
        "load --namespace test_cli --csv-dir",
        tmp_path / "made/export",
        "--destination",
        tmp_path / "plan",
    )
    run(
        "table_row_counts --data-dir",
        tmp_path / "plan",
        "--output",
        tmp_path / "counts",
    )
    counts = dict(collect_tuples(pq.read_table(tmp_path / "counts")))
    assert counts == {
        "MEMBERS": 100,
        "MEDICAL_CLAIMS": 800,
        "PHARMACY_CLAIMS": 350,
        "PROVIDERS": 20,
    }

    capsys.readouterr()
    options = "--measures claim_count --by status --where plan_type=HMO|PPO dob=1900-01-01.. --order-by=-claim_count"
    run(f"metrics {options} --limit 1 --data-dir", tmp_path / "plan")
    assert "|Approved    |472        |" in capsys.readouterr().out
    run(
        "sql --data-dir",
        tmp_path / "made/tables",
        "--statement",
        "SELECT max(member_id) FROM members",
    )
    assert "MBR000100" in capsys.readouterr().out


def test_loads_csv_files_and_indexes_text_files(spark, odd_folder, tmp_path, capsys):
    for name in ("members", "medical_claims", "pharmacy_claims"):
        (tmp_path / f"{name}.csv").write_text("header\n")
    (tmp_path / "providers.csv").write_text("header\nP1,,,,,,5\nbroken on purpose\n")
    run(
        "load --namespace test_cli --csv-dir",
        tmp_path,
        "--destination",
        tmp_path / "plan",
    )
    assert "|PROVIDERS      |1        |1             |" in capsys.readouterr().out

    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "made up policy.txt").write_text(
        "Travel\n------\nFerries are covered.\nTaxis are not.\n"
    )
    run("index --text-dir", tmp_path / "texts", "--destination", tmp_path / "search")
    run(
        "ask --data-dir",
        odd_folder,
        "--index",
        tmp_path / "search",
        "--questions",
        "What about taxis?",
    )
    stdout = capsys.readouterr().out
    assert "made up policy.txt" in stdout and "|Taxis are not.|" in stdout


def test_unknown_measure_exits_with_usage_error(spark, odd_folder, capsys):
    with pytest.raises(SystemExit):
        run("metrics --measures profit --data-dir", odd_folder)
    assert "no measure called 'profit'" in capsys.readouterr().err


def test_lists_and_runs_verified_queries(spark, odd_folder, capsys):
    run("fields")
    assert "Which drug classes cost the most?" in capsys.readouterr().out
    run(
        "verified --name monthly_pharmacy_trend --as-of 2027-06-01 --data-dir",
        odd_folder,
    )
    stdout = capsys.readouterr().out
    assert "2026-12-01" in stdout and "2026-01-01" not in stdout


def test_every_command_has_help(capsys):
    for command in ["", *COMMANDS]:
        with pytest.raises(SystemExit) as exc_info:
            run(f"{command} --help")
        assert (
            exc_info.value.code == 0 and "usage: claimloom" in capsys.readouterr().out
        )
