"""Translate requests for named measures and dimensions into standard joins and aggregations.

All results follow one rule: each row of a measure's table counts once per distinct combination of related
dimension values. This prevents join fan-out: a provider's benchmark is not weighted by their claim count, a
duplicate member row does not double their spend, and fills never multiply medical claims.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    trunc,
)

from claimloom.metrics.health_plan import HEALTH_PLAN
from claimloom.metrics.model import (
    FanOutError,
    DirectedRelationship,
    Measure,
    Model,
    ModelError,
)
from claimloom.metrics.subtotals import (
    has_few_shared_ids,
    measure_by_subtotals,
    supports_subtotals,
)
from claimloom.operators.frames import union_all
from claimloom.operators.skew import is_broadcastable, join_children, join_parent
from claimloom.sources.storage import materialize
from claimloom.sources.tables import PlanTables

DATE_GRAINS = ("week", "month", "quarter", "year")


@dataclass(frozen=True)
class Between:
    """An inclusive range filter. Either bound may be omitted."""

    low: Any = None
    high: Any = None

    def __call__(self, column: Column) -> Column:
        meets_lower_bound = (
            column.isNotNull() if self.low is None else column >= self.low
        )
        return (
            meets_lower_bound
            if self.high is None
            else meets_lower_bound & (column <= self.high)
        )


@dataclass(frozen=True)
class Has:
    """A semi-join filter that keeps rows of ``table`` with at least one ``related`` row matching ``where``.

    It only filters ``table``. It never duplicates rows and does not filter ``related`` itself.
    """

    table: str
    related: str
    where: Mapping[str, Any] | None = None
    join_type: ClassVar[str] = "left_semi"


class HasNo(Has):
    """An anti-join filter that keeps the rows ``Has`` would drop."""

    join_type = "left_anti"


@dataclass(frozen=True)
class _SelectedDimension:
    """A requested dimension: its output column and the table on which it is evaluated."""

    name: str
    table: str
    value: Column


class Metrics:
    """Query interface for a model and its underlying tables.

    Fields are referenced by name or synonym. A date dimension can be truncated to a grain: for example,
    ``"fill_date:month"`` produces the column ``fill_date_month``. In ``where``, a dimension maps to
    a value, a list of values, None, a ``Between`` or any function from a Column to a condition.
    ``as_of`` overrides the current date in verified queries and SQL.
    """

    def __init__(
        self,
        tables: PlanTables | Mapping[str, DataFrame],
        model: Model = HEALTH_PLAN,
        as_of: date | None = None,
    ):
        self.tables = PlanTables(
            lambda name: tables[(name, *model.table(name).stored_as)[-1]]
        )
        self.model = model
        self.as_of = as_of

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.tables[self.model.tables[0].name].sparkSession

    def validate(self) -> "Metrics":
        """Raise ``ModelError`` if the model references a missing table or column. No rows are read."""
        try:
            for table in self.model.tables:
                error_context = f"Table {table.name}"
                df = self.tables[table.name]
                keys = [
                    table.key,
                    *(link.column for link in self.model.links(table.name)),
                ]
                df.select(
                    *keys, *(expr(dimension.expr) for dimension in table.dimensions)
                )
                df.agg(count("*"), *(expr(measure.expr) for measure in table.measures))
            for query in self.model.verified_queries:
                error_context = f"Verified query {query.name}"
                if isinstance(query.answer, str):
                    self.sql(query.answer)
        except (AnalysisException, KeyError) as error:
            raise ModelError(
                f"{error_context} does not fit the data: {str(error).splitlines()[0]}"
            ) from error
        return self

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, Any] | None = None,
        order_by: Sequence[str] = (),
        limit: int | None = None,
        having: Sequence[Has] = (),
    ) -> DataFrame:
        """Compute ``measures`` grouped by the ``by`` dimensions.

        If all dimensions belong to one table, every combination in that table is returned, with counts of 0
        where there are no related rows. Dimensions from multiple tables return only the combinations that occur.
        ``order_by`` lists output columns, with a leading '-' for descending order; nulls sort last.
        ``having`` selects a cohort, such as members who have a given fill but not a given claim.
        """
        resolved_measures = list(
            dict.fromkeys(self.model.measure(term) for term in measures)
        )
        if not resolved_measures:
            raise ModelError("Name at least one measure")
        request = _Request(self, by, where or {}, having)
        measures_by_table: dict[str, list[Measure]] = {}
        for measure in resolved_measures:
            measures_by_table.setdefault(self.model.table_of(measure), []).append(
                measure
            )
        agg_dfs = [
            request.measured(table, table_measures)
            for table, table_measures in measures_by_table.items()
        ]
        if (dim_table := request.sole_dimension_table) and (
            dim_table not in measures_by_table or request.tables != {dim_table}
        ):
            agg_dfs.append(
                request.own_rows(dim_table).select(*request.names).distinct()
            )
        result = (
            agg_dfs[0]
            if len(agg_dfs) == 1
            else _merge_aggregates(agg_dfs, request.names, resolved_measures)
        )
        result = result.select(
            *request.outputs, *(measure.name for measure in resolved_measures)
        )
        if order_by:
            result = result.orderBy(
                *(_sort_key(term, result.columns) for term in order_by)
            )
        return result if limit is None else result.limit(limit)

    def rows(
        self, dimensions: Sequence[str], where: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return a row-level view by left-joining related tables to the first dimension's table.

        Each table is filtered before it is joined, so a filter on claims never removes a member.
        """
        request = _Request(self, dimensions, where or {})
        if not request.selected:
            raise ModelError("Name at least one dimension")
        return request.outer_rows(request.selected[0].table).select(*request.outputs)

    def verified(self, term: str) -> DataFrame:
        """Run one of the model's verified queries, given its name or its question."""
        answer = self.model.verified_query(term).answer
        return (
            self.sql(answer)
            if isinstance(answer, str)
            else answer(self.tables, self.as_of)
        )

    def sql(self, statement: str) -> DataFrame:
        """Register the model's tables as temporary views and run a Spark SQL statement against them.

        The statement may also reference a table by its qualified ``stored_as`` name, so SQL written for
        another warehouse runs unchanged.
        """
        for table in self.model.tables:
            self.tables[table.name].createOrReplaceTempView(table.name)
            if table.stored_as:
                statement = _replace_name(
                    statement, re.escape(".".join(table.stored_as)), table.name
                )
        if self.as_of:
            statement = _replace_name(
                statement, r"current_date(?:\(\))?", f"DATE '{self.as_of}'"
            )
        return self.tables[self.model.tables[0].name].sparkSession.sql(statement)


class _Request:
    """Resolves a request's dimensions and filters and builds the joins needed to apply them to a table."""

    def __init__(
        self,
        metrics: Metrics,
        dimensions: Sequence[str],
        where: Mapping[str, Any],
        having: Sequence[Has] = (),
    ):
        self._source = metrics.tables
        self._model = metrics.model
        self.selected = list(
            {dim.name: dim for dim in map(self._select, dimensions)}.values()
        )
        self._conditions = [
            (dim := self._select(term), _filter_condition(dim.value, spec))
            for term, spec in where.items()
        ]
        self.tables = {dim.table for dim in self.selected} | {
            dim.table for dim, _ in self._conditions
        }
        # Internal aliases prevent collisions between a dimension and a same-named column in another table.
        self.names = [_internal_alias(dim) for dim in self.selected]
        self.outputs = [
            col(_internal_alias(dim)).alias(dim.name) for dim in self.selected
        ]
        # Materialize each cohort, since it is joined once per measure table.
        cohorts = {
            cohort_filter.table: self._filtered(cohort_filter.table)
            for cohort_filter in having
        }
        for cohort_filter in having:
            cohorts[cohort_filter.table] = _apply_existence_filter(
                cohort_filter, cohorts[cohort_filter.table], metrics
            )
        self._cohorts = {table: materialize(df) for table, df in cohorts.items()}
        self.tables |= cohorts.keys()

    @property
    def sole_dimension_table(self) -> str | None:
        """The table that all selected dimensions belong to, or None if there is no single such table."""
        tables = {dim.table for dim in self.selected}
        return tables.pop() if len(tables) == 1 else None

    def own_rows(self, table: str) -> DataFrame:
        """Return a table with its own filters applied and its own selected dimensions added."""
        df = self._cohorts[table] if table in self._cohorts else self._filtered(table)
        dim_cols = [
            dim.value.alias(_internal_alias(dim))
            for dim in self.selected
            if dim.table == table
        ]
        return df.select("*", *dim_cols)

    def measured(self, table: str, measures: Sequence[Measure]) -> DataFrame:
        """Aggregate one table's measures by the selected dimensions."""
        link = self._grouping_parent(table)
        id_column = self._model.table(table).key
        if (
            link
            and supports_subtotals(measures, id_column)
            and not is_broadcastable(dim_df := self._values(table, link))
        ):
            df = _with_join_key(self.own_rows(table), link)
            if has_few_shared_ids(df, id_column):
                return measure_by_subtotals(df, id_column, dim_df, self.names, measures)
        return (
            self.related_rows(table)
            .groupBy(*self.names)
            .agg(*(expr(m.expr).alias(m.name) for m in measures))
        )

    def related_rows(self, table: str, previous_table: str | None = None) -> DataFrame:
        """Return each row of a table once per distinct combination of related dimension values."""
        df = self.own_rows(table)
        for link in self._onward_links(table, previous_table):
            dim_df = self._values(table, link)
            if link.to_parent:
                df = join_parent(
                    _with_join_key(df, link),
                    dim_df,
                    "_key",
                    keys_of=_with_join_key(self.own_rows(table), link),
                )
            else:
                child_keys = self._source[link.other].select(
                    col(link.other_column).alias("_key")
                )
                df = join_parent(
                    dim_df, _with_join_key(df, link), "_key", keys_of=child_keys
                )
        return df.drop("_key")

    def outer_rows(self, table: str, previous_table: str | None = None) -> DataFrame:
        """Left-join a table to the related tables in the request, keeping unmatched rows."""
        links = self._onward_links(table, previous_table)
        child_tables = [link.other for link in links if not link.to_parent]
        if len(child_tables) > 1:
            raise FanOutError(
                f"The rows of {' and '.join(child_tables)} would multiply each other"
            )
        df = self.own_rows(table)
        for link in links:
            related_df = self._carried(self.outer_rows(link.other, table), link)
            if link.to_parent:
                df = join_parent(
                    _with_join_key(df, link),
                    related_df,
                    "_key",
                    "left",
                    _with_join_key(self.own_rows(table), link),
                )
            else:
                df = join_children(_with_join_key(df, link), related_df, "_key")
        return df.drop("_key")

    def _filtered(self, table: str) -> DataFrame:
        df = self._source[table]
        for dim, condition in self._conditions:
            if dim.table == table:
                df = df.where(condition)
        return df

    def _onward_links(
        self, table: str, previous_table: str | None
    ) -> list[DirectedRelationship]:
        """Return the first join from ``table`` towards each requested table, without revisiting ``previous_table``."""
        remaining_tables = self.tables & self._model.reachable(
            table, avoiding=previous_table
        ) - {table}
        return list(
            dict.fromkeys(
                self._model.path(table, target)[0]
                for target in sorted(remaining_tables)
            )
        )

    def _grouping_parent(self, table: str) -> DirectedRelationship | None:
        """Return the single parent link that all dimensions join through, if any, unless another table is filtered."""
        links = self._onward_links(table, None)
        filtered_tables = {dim.table for dim, _ in self._conditions}
        if (filtered_tables | self._cohorts.keys()) - {table} or any(
            dim.table == table for dim in self.selected
        ):
            return None
        return links[0] if len(links) == 1 and links[0].to_parent else None

    def _values(self, table: str, link: DirectedRelationship) -> DataFrame:
        """Return the distinct combinations of dimension values for each join key of ``link``."""
        return self._carried(self.related_rows(link.other, table), link).distinct()

    def _carried(self, df: DataFrame, link: DirectedRelationship) -> DataFrame:
        dim_cols = [name for name in self.names if name in df.columns]
        return df.select(col(link.other_column).alias("_key"), *dim_cols)

    def _select(self, term: str) -> _SelectedDimension:
        name, _, grain = term.partition(":")
        dimension = self._model.dimension(name)
        table = self._model.table_of(dimension)
        value = expr(dimension.expr)
        if not grain:
            return _SelectedDimension(dimension.name, table, value)
        if grain not in DATE_GRAINS:
            raise ModelError(
                f"A date can be coarsened to {', '.join(DATE_GRAINS)}, but not to {grain!r}"
            )
        return _SelectedDimension(
            f"{dimension.name}_{grain}", table, trunc(value, grain)
        )


def _apply_existence_filter(spec: Has, df: DataFrame, metrics: Metrics) -> DataFrame:
    link = metrics.model.link(spec.table, spec.related)
    subquery = _Request(metrics, (), spec.where or {})
    if unreachable := subquery.tables - metrics.model.reachable(
        spec.related, avoiding=spec.table
    ):
        raise ModelError(
            f"A filter on {', '.join(sorted(unreachable))} says nothing about the rows of {spec.related}"
        )
    keys = (
        subquery.related_rows(spec.related, spec.table)
        .select(col(link.other_column).alias("_key"))
        .distinct()
    )
    unfiltered_df = _with_join_key(metrics.tables[spec.table], link)
    return join_parent(
        _with_join_key(df, link), keys, "_key", spec.join_type, keys_of=unfiltered_df
    ).drop("_key")


def _with_join_key(df: DataFrame, link: DirectedRelationship) -> DataFrame:
    return df.withColumn("_key", col(link.column))


def _replace_name(statement: str, name_pattern: str, replacement: str) -> str:
    """Replace case-insensitive matches of ``name_pattern``, skipping single-quoted string literals."""
    literal_or_name = rf"('(?:[^'\\]|\\.)*')|(?<![\w.]){name_pattern}(?!\w)"
    return re.sub(
        literal_or_name,
        lambda match: match[1] or replacement,
        statement,
        flags=re.IGNORECASE,
    )


def _internal_alias(dim: _SelectedDimension) -> str:
    return f"_by_{dim.name}"


def _filter_condition(column: Column, filter_spec: Any) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    if isinstance(filter_spec, (list, tuple, set, frozenset)):
        in_list = column.isin([value for value in filter_spec if value is not None])
        return in_list | column.isNull() if None in filter_spec else in_list
    return column.isNull() if filter_spec is None else column == filter_spec


def _merge_aggregates(
    agg_dfs: list[DataFrame], group_cols: list[str], measures: list[Measure]
) -> DataFrame:
    """Merge per-table aggregates with a union and group-by, which, unlike a join, treats null keys as equal."""

    def merge_measure(measure: Measure) -> Column:
        value = F.max(measure.name)
        return (coalesce(value, lit(0)) if measure.is_count else value).alias(
            measure.name
        )

    return union_all(agg_dfs).groupBy(*group_cols).agg(*map(merge_measure, measures))


def _sort_key(term: str, columns: list[str]) -> Column:
    name = term.removeprefix("-")
    if name not in columns:
        raise ModelError(
            f"Cannot order by {name!r}; the result has {', '.join(columns)}"
        )
    return desc_nulls_last(name) if term.startswith("-") else asc_nulls_last(name)
