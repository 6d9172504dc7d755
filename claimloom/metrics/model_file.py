"""Load a metrics model from a YAML or JSON semantic model file."""

import json
from collections.abc import Mapping
from importlib.resources import files
from pathlib import Path

from claimloom.metrics.model import (
    Dimension,
    Measure,
    Model,
    ModelError,
    Relationship,
    Table,
    VerifiedQuery,
)
from claimloom.operators.frames import create_literal_df
from claimloom.sources.stage import Stage
from claimloom.sources.storage import Folder

# Bundled model file defining the health plan tables and their standard reports.
HEALTH_PLAN_FILE = files(__package__) / "health_plan.yaml"


def load_model(path: str | Path) -> Model:
    """Load a model file with ``tables``, ``relationships`` and ``verified_queries``. See the README for the format.

    Non-key dimensions with sample values are treated as categorical. If a table has exactly one date dimension,
    it is used as ``dated_by``. Descriptions and other documentation fields are ignored.
    """
    return parse_model(Path(path).name, Path(path).read_text(encoding="utf-8"))


def stage_model(root: Folder, file_name: str, text: str) -> None:
    """Publish a model file as the current version at ``root``, where every job and machine can read it."""
    Stage.replace(
        root,
        create_literal_df(
            root.spark, [(file_name, text)], "file_name string, text string"
        ),
    )


def load_staged_model(root: Folder) -> Model:
    """Load the model most recently published to ``root`` by ``stage_model``."""
    return parse_model(*Stage.current(root).texts().first())


def parse_model(file_name: str, text: str) -> Model:
    """Parse a model from JSON or YAML text, depending on the file extension."""
    if file_name.endswith(".json"):
        return model_from_dict(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ModelError(
            "A YAML model needs the PyYAML package; install it or use JSON"
        ) from error
    return model_from_dict(yaml.safe_load(text))


def model_from_dict(spec: Mapping) -> Model:
    """Build a model from the parsed contents of a model file."""
    return Model(
        tuple(_table(table) for table in spec["tables"]),
        tuple(
            _parse_relationship(relationship)
            for relationship in spec.get("relationships", ())
        ),
        tuple(
            _parse_verified_query(query) for query in spec.get("verified_queries", ())
        ),
        tuple(map(tuple, spec.get("glossary", ()))),
    )


def _table(spec: Mapping) -> Table:
    primary_key = _require_single_column(
        spec["primary_key"]["columns"], f"The primary key of {spec['name']}"
    )
    dimensions = tuple(
        Dimension(
            field["name"],
            field.get("expr", field["name"]),
            tuple(field.get("synonyms", ())),
            is_category="sample_values" in field
            and field["name"].lower() != primary_key.lower(),
        )
        for field in spec.get("dimensions", ())
    )
    # The expression is already an aggregate. The agg tag is only used to identify counts.
    measures = tuple(
        Measure(
            field["name"],
            field["expr"],
            tuple(field.get("synonyms", ())),
            is_count=field.get("agg", "").upper().startswith("COUNT"),
        )
        for field in spec.get("measures", ())
    )
    date_dims = [
        field["name"]
        for field in spec.get("dimensions", ())
        if field.get("data_type", "").upper() == "DATE"
    ]
    base_table = spec.get("base_table", {})
    stored_as = tuple(
        base_table[part].lower()
        for part in ("database", "schema", "table")
        if part in base_table
    )
    return Table(
        spec["name"],
        primary_key,
        dimensions,
        measures,
        date_dims[0] if len(date_dims) == 1 else None,
        stored_as,
    )


def _parse_verified_query(spec: Mapping) -> VerifiedQuery:
    paraphrases = tuple(spec.get("paraphrases", ()))
    return VerifiedQuery(spec["name"], spec["question"], spec["sql"], paraphrases)


def _parse_relationship(spec: Mapping) -> Relationship:
    label = f"The relationship of {spec['left_table']} and {spec['right_table']}"
    join_columns = _require_single_column(spec["relationship_columns"], label)
    left = (spec["left_table"], join_columns["left_column"])
    right = (spec["right_table"], join_columns["right_column"])
    match spec.get("relationship_type", "one_to_many").lower():
        case "one_to_many":
            return Relationship(*left, *right)
        case "many_to_one":
            return Relationship(*right, *left)
        case other:
            raise ModelError(f"{label} must be one_to_many or many_to_one, not {other}")


def _require_single_column(columns: list, label: str):
    if len(columns) != 1:
        raise ModelError(f"{label} must have exactly one column")
    return columns[0]
