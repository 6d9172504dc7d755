"""Recurring quality job that reads the claims once and publishes all of the quality team's tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from claimloom.operators.frames import union_all
from claimloom.quality import gaps
from claimloom.quality.measures import member_outcomes
from claimloom.session import run_concurrently
from claimloom.sources.tables import PlanTables
from claimloom.sources.warehouse import Warehouse


def publish_quality_tables(
    warehouse: Warehouse, tables: PlanTables, year: int
) -> DataFrame:
    """Overwrite the outcome, scorecard, star rating, care gap and outreach tables and return their row counts."""
    outcomes = warehouse.replace_table("member_outcomes", member_outcomes(tables, year))
    scorecard = warehouse.replace_table(
        "measure_scorecard", gaps.measure_scorecard(outcomes)
    )
    reports = {
        "star_percentiles": gaps.star_percentiles(scorecard),
        "care_gaps": gaps.care_gaps(outcomes),
        "outreach_priority": gaps.outreach_priority(outcomes, tables.members),
    }
    run_concurrently(
        warehouse.spark,
        lambda report: warehouse.replace_table(*report),
        reports.items(),
    )
    return union_all(
        warehouse.tables[name].agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in ("member_outcomes", "measure_scorecard", *reports)
    )
