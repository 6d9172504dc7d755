"""Named business metrics over related tables, computed without double counting."""

from claimloom.metrics.health_plan import HEALTH_PLAN
from claimloom.metrics.model import (
    AmbiguousNameError,
    Dimension,
    FanOutError,
    Measure,
    Model,
    ModelError,
    Relationship,
    Table,
    UnknownNameError,
    VerifiedQuery,
)
from claimloom.metrics.model_file import load_model
from claimloom.metrics.query import Between, Has, HasNo, Metrics

__all__ = [
    "HEALTH_PLAN",
    "AmbiguousNameError",
    "Between",
    "Dimension",
    "FanOutError",
    "Has",
    "HasNo",
    "Measure",
    "Metrics",
    "Model",
    "ModelError",
    "Relationship",
    "Table",
    "UnknownNameError",
    "VerifiedQuery",
    "load_model",
]
