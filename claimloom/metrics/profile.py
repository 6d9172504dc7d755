"""Jobs that run over a whole model: its business terms, the values of its dimensions, and its keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lit,
    lower,
    size,
    sort_array,
    trim,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.metrics.query import Metrics
from claimloom.operators.frames import union_all
from claimloom.operators.ranking import top_k_per_group
from claimloom.operators.skew import (
    HotKeys,
    is_broadcastable,
    estimate_num_partitions,
    repartition_for_size,
)


def resolve_terms(metrics: Metrics, measure_terms: DataFrame) -> DataFrame:
    """One row per business ``term``, in lower case and trimmed, with the sorted measures it can mean.

    A term that is a measure's own name means that measure alone. Unknown measures are ignored.
    """
    names = [measure.name for measure in metrics.model.measures]
    term = trim(lower("term"))
    meaning = when(term.isin(names), term).otherwise(col("measure_name"))
    return (
        measure_terms.where(col("measure_name").isin(names))
        .groupBy(term.alias("term"))
        .agg(sort_array(collect_set(meaning)).alias("candidates"))
    )


def compute_measure_values(metrics: Metrics) -> DataFrame:
    """Every measure's value over its whole table, as rows of (measure_name, measure_value)."""
    return union_all(
        metrics.query(names)
        .select(*(col(name).cast("double") for name in names))
        .unpivot([], names, "measure_name", "measure_value")
        for table in metrics.model.tables
        if (names := [measure.name for measure in table.measures])
    )


def compute_metric_by_synonym(metrics: Metrics, measure_terms: DataFrame) -> DataFrame:
    """The value of the measure that each business term stands for, unless the term is ambiguous."""
    ambiguous = size("candidates") > 1
    terms = resolve_terms(metrics, measure_terms).select(
        "term",
        array_join("candidates", ",").alias("candidates"),
        ambiguous.alias("ambiguous"),
        when(~ambiguous, col("candidates")[0]).alias("measure_name"),
    )
    # There is one value per measure of the model, whatever the size of the tables.
    return terms.join(
        broadcast(compute_measure_values(metrics)), "measure_name", "left"
    ).drop("measure_name")


def dimension_values(metrics: Metrics, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every dimension, as text, and its number of distinct values."""
    counts = _value_counts(
        metrics.tables[table.name].select(
            *(expr(each.expr).cast("string").alias(each.name) for each in dimensions)
        )
        for table in metrics.model.tables
        if (dimensions := table.dimensions)
    )
    top = top_k_per_group(counts, ["dimension"], [desc("row_count"), "sample_value"], k)
    # Reading row_count here too keeps both uses of the counts identical, so they share one shuffle.
    cardinality = counts.groupBy("dimension").agg(
        count_if(col("row_count") > 0).alias("distinct_values")
    )
    return top.select("dimension", "rank", "sample_value", "row_count").join(
        cardinality, "dimension"
    )


def key_audit(metrics: Metrics) -> DataFrame:
    """For each declared key: nulls and repeated values. For each relationship: nulls and orphans."""
    tables = metrics.tables

    def value_counts(table: str, column: str) -> DataFrame:
        return (
            tables[table]
            .groupBy(col(column).alias("value"))
            .agg(F.count("*").alias("rows"))
        )

    findings = [
        _summarize(
            value_counts(table.name, table.key),
            col("rows") > 1,
            table.name,
            table.key,
            "primary",
        )
        for table in metrics.model.tables
    ]
    for each in metrics.model.relationships:
        parents = value_counts(each.parent, each.parent_column).withColumnRenamed(
            "rows", "parent_rows"
        )
        counts = value_counts(each.child, each.child_column).join(
            parents, "value", "left"
        )
        findings.append(
            _summarize(
                counts,
                col("parent_rows").isNull(),
                each.child,
                each.child_column,
                "foreign",
            )
        )
    return union_all(findings)


def _value_counts(tables: Iterable[DataFrame]) -> DataFrame:
    """The ``row_count`` of each non-null ``sample_value`` of each column, or ``dimension``, of the tables.

    Values that repeat much are combined on the map side. That gains little for a column of ids, of which a task
    would hold all that it reads, so those are first spread over as many partitions as they need.
    """
    key = ("dimension", "sample_value")
    repeating = []
    spread_out = []

    def values_of(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.unpivot([], columns, *key).where(all_not_null("sample_value"))

    for rows in tables:
        row_count, varied = _find_high_cardinality_columns(rows)
        if others := [column for column in rows.columns if column not in varied]:
            repeating.append(values_of(rows, others))
        if varied:
            values = values_of(rows, varied)
            if hot := HotKeys.find(values, "sample_value"):
                frequent, values = hot.split(values)
                repeating.append(frequent)
            spread_out.append(
                repartition_for_size(values, row_count * len(varied), *key)
            )
    parts = [union_all(repeating), *spread_out] if repeating else spread_out
    return union_all(
        part.groupBy(*key).agg(F.count("*").alias("row_count")) for part in parts
    )


def _find_high_cardinality_columns(rows: DataFrame) -> tuple[int, list[str]]:
    """The number of rows, and the columns with more different values than one partition takes. Small input has none."""
    if is_broadcastable(rows):
        return 0, []
    row_count, *values = rows.agg(
        F.count("*"), *(approx_count_distinct(name, 0.2) for name in rows.columns)
    ).first()
    varied = [
        name
        for name, count in zip(rows.columns, values)
        if estimate_num_partitions(rows.sparkSession, count) > 1
    ]
    return row_count, varied


def _summarize(
    counts: DataFrame, is_bad: Column, table: str, column: str, kind: str
) -> DataFrame:
    def rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    bad = all_not_null("value") & is_bad
    return counts.agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(kind).alias("kind"),
        rows_where(lit(True)).alias("row_count"),
        rows_where(~all_not_null("value")).alias("null_rows"),
        count_if(bad).alias("bad_values"),
        rows_where(bad).alias("bad_rows"),
    )
