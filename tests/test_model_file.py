"""Tests for validating, staging and running model files."""

from datetime import date

import pytest
import yaml

from claimloom.metrics import HEALTH_PLAN, ModelError, load_model
from claimloom.metrics.model_file import HEALTH_PLAN_FILE, load_staged_model
from claimloom.plans import get_reference_sql
from claimloom.plans.metrics import run_model_file
from tests.support import assert_rows, run_sql


def test_bundled_model_file_matches_builtin_model():
    model = load_model(HEALTH_PLAN_FILE)
    expected_exprs = {dim.name: dim.expr for dim in HEALTH_PLAN.dimensions}
    assert {dim.name: dim.expr for dim in model.dimensions} == expected_exprs
    assert {measure.name for measure in model.measures} == {
        measure.name for measure in HEALTH_PLAN.measures
    }
    assert model.relationships == HEALTH_PLAN.relationships


def test_model_file_queries_match_reference_sql(spark, odd_folder):
    def to_typed_columns(value) -> list:
        type_index = (
            0 if isinstance(value, str) else 1 if isinstance(value, date) else 2
        )
        return [value if i == type_index else None for i in range(3)]

    expected = [
        (query.name, row_no, column, *to_typed_columns(value))
        for query in HEALTH_PLAN.verified_queries
        for row_no, row in enumerate(
            run_sql(odd_folder, get_reference_sql(query.name)).to_pylist(), start=1
        )
        for column, value in row.items()
    ]
    assert_rows(run_model_file(spark, odd_folder), expected)


def test_uses_custom_model_file_and_as_of_date(spark, odd_folder, tmp_path, folder):
    model_spec = yaml.safe_load(HEALTH_PLAN_FILE.read_text())
    statement = "SELECT DATE_TRUNC('month', CURRENT_DATE) AS Month, COUNT(*) > 0 AS filled FROM members"
    model_spec["verified_queries"] = [
        {"name": "today", "question": "What month is it?", "sql": statement}
    ]
    (tmp_path / "own.yaml").write_text(yaml.safe_dump(model_spec))
    result = run_model_file(
        spark, odd_folder, str(tmp_path / "own.yaml"), folder.path, date(2030, 5, 6)
    )
    expected = [("month", None, date(2030, 5, 1), None), ("filled", "true", None, None)]
    assert_rows(result, [("today", 1, *cell) for cell in expected])
    assert [query.name for query in load_staged_model(folder).verified_queries] == [
        "today"
    ]


@pytest.mark.parametrize(
    ("sound", "faulty"),
    [
        ("columns: [rx_id]", "columns: [missing]"),
        ("expr: dob", "expr: missing"),
        ("sum(billed_amt)", "sum(missing)"),
        ("left_column: provider_id", "left_column: missing"),
        ("FROM recent", "FROM missing"),
        ("providers", "missing"),
    ],
)
def test_model_with_unknown_name_is_rejected_and_not_staged(
    spark, odd_folder, tmp_path, folder, sound, faulty
):
    (tmp_path / "faulty.yaml").write_text(
        HEALTH_PLAN_FILE.read_text().replace(sound, faulty)
    )
    with pytest.raises(ModelError, match="missing"):
        run_model_file(spark, odd_folder, str(tmp_path / "faulty.yaml"), folder.path)
    assert not folder.find()
