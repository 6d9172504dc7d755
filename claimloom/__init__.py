"""Health-plan analytics on Spark: loading, metrics, quality measures, benefit audits and policy search."""

from claimloom.session import build_session
from claimloom.sources.tables import PlanTables

__all__ = ["PlanTables", "build_session"]
