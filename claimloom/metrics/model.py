"""Metrics model definitions: tables with dimensions and measures, relationships and verified queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

from claimloom.sources.tables import PlanTables


class ModelError(ValueError):
    """Raised when a model is invalid or cannot answer a request."""


class UnknownNameError(ModelError):
    """Raised when a name or synonym is not found in the model."""


class AmbiguousNameError(ModelError):
    """Raised when a synonym matches multiple fields, whose names are listed in ``candidates``."""

    def __init__(self, term: str, candidates: list[str]):
        super().__init__(f"{term!r} could mean any of: {', '.join(candidates)}")
        self.candidates = candidates


class FanOutError(ModelError):
    """Raised when a request would cause fan-out by joining two child tables through their common parent."""


@dataclass(frozen=True)
class Dimension:
    """A field to group or filter by. ``expr`` is a SQL expression over the columns of the dimension's table.

    If ``is_category`` is set, a question can refer to one of the dimension's values, such as "HMO".
    """

    name: str
    expr: str
    synonyms: tuple[str, ...] = ()
    is_category: bool = False


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over the columns of its table. On empty input, counts are 0 and other measures are null.

    ``is_additive`` means that subtotals over any partitioning of the rows sum exactly to the overall value.
    """

    name: str
    expr: str
    synonyms: tuple[str, ...] = ()
    is_count: bool = False
    is_additive: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the declared primary key; it is audited but not assumed to be unique.

    ``dated_by`` is the date dimension used for phrases like "by month" or "in 2025". ``stored_as`` holds the parts
    of the qualified name used in the model's SQL; the last part is the name used to load the table.
    """

    name: str
    key: str
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...] = ()
    dated_by: str | None = None
    stored_as: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    """A one-to-many relationship: each ``child`` row references at most one ``parent`` row."""

    parent: str
    parent_column: str
    child: str
    child_column: str


@dataclass(frozen=True)
class DirectedRelationship:
    """One direction of a relationship: the source table's ``column`` joins to ``other_column`` of ``other``."""

    column: str
    other: str
    other_column: str
    to_parent: bool


@dataclass(frozen=True)
class VerifiedQuery:
    """A question with an approved answer: a SQL statement, or a function of the tables and the as-of date.

    ``paraphrases`` are alternative phrasings. Together, the phrasings should mention everything the query applies.
    """

    name: str
    question: str
    answer: str | Callable[[PlanTables, date | None], DataFrame]
    paraphrases: tuple[str, ...] = ()

    @property
    def synonyms(self) -> tuple[str, ...]:
        """The question and its paraphrases, which can also be used to look up the query."""
        return (self.question, *self.paraphrases)


Field = TypeVar("Field", Dimension, Measure, VerifiedQuery)


@dataclass(frozen=True)
class Model:
    """A set of tables with acyclic relationships, so there is at most one join path between any two tables.

    Each ``glossary`` entry lists phrases that are synonymous in a question but do not refer to a field.
    """

    tables: tuple[Table, ...]
    relationships: tuple[Relationship, ...] = ()
    verified_queries: tuple[VerifiedQuery, ...] = ()
    glossary: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self) -> None:
        names = [field.name.lower() for field in self.dimensions + self.measures]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ModelError(f"Field names must be unique: {', '.join(duplicates)}")
        components = {table.name: {table.name} for table in self.tables}
        for relationship in self.relationships:
            if not {relationship.parent, relationship.child} <= components.keys():
                raise ModelError(f"{relationship} names a table that the model lacks")
            if relationship.child in components[relationship.parent]:
                raise ModelError(f"{relationship} closes a cycle")
            merged = components[relationship.parent] | components[relationship.child]
            components.update(dict.fromkeys(merged, merged))

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions of all tables."""
        return tuple(
            dimension for table in self.tables for dimension in table.dimensions
        )

    @property
    def measures(self) -> tuple[Measure, ...]:
        """The measures of all tables."""
        return tuple(measure for table in self.tables for measure in table.measures)

    def dimension(self, term: str) -> Dimension:
        """Look up a dimension by name, then by synonym, ignoring case and surrounding whitespace."""
        return _resolve_field(term, self.dimensions, "dimension")

    def measure(self, term: str) -> Measure:
        """Look up a measure by name, then by synonym, ignoring case and surrounding whitespace."""
        return _resolve_field(term, self.measures, "measure")

    def verified_query(self, term: str) -> VerifiedQuery:
        """Look up a verified query by name, then by question, ignoring case and surrounding whitespace."""
        return _resolve_field(term, self.verified_queries, "verified query")

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        for table in self.tables:
            if table.name == name:
                return table
        raise UnknownNameError(f"The model has no table called {name!r}")

    def extended(self, table: str, *fields: Dimension | Measure) -> "Model":
        """Return a copy of the model with the given dimensions or measures added to ``table``."""
        original = self.table(table)
        updated = replace(
            original,
            dimensions=original.dimensions
            + tuple(field for field in fields if isinstance(field, Dimension)),
            measures=original.measures
            + tuple(field for field in fields if isinstance(field, Measure)),
        )
        return replace(
            self, tables=tuple(updated if t is original else t for t in self.tables)
        )

    def table_of(self, field: Dimension | Measure) -> str:
        """Return the name of the table that declares the field."""
        return next(
            table.name
            for table in self.tables
            if field in table.dimensions + table.measures
        )

    def links(self, table: str) -> Iterator[DirectedRelationship]:
        """Yield the relationships from a table to its parents and children."""
        for rel in self.relationships:
            if rel.child == table:
                yield DirectedRelationship(
                    rel.child_column, rel.parent, rel.parent_column, to_parent=True
                )
            elif rel.parent == table:
                yield DirectedRelationship(
                    rel.parent_column, rel.child, rel.child_column, to_parent=False
                )

    def link(self, table: str, other: str) -> DirectedRelationship:
        """Return the direct relationship from ``table`` to ``other``."""
        for link in self.links(table):
            if link.other == other:
                return link
        raise ModelError(f"No relationship is declared between {table} and {other}")

    def reachable(self, table: str, avoiding: str | None = None) -> set[str]:
        """Return ``table`` and all tables reachable from it without visiting its neighbour ``avoiding``."""
        subtrees = (
            self.reachable(link.other, table)
            for link in self.links(table)
            if link.other != avoiding
        )
        return {table}.union(*subtrees)

    def path(self, start: str, end: str) -> list[DirectedRelationship]:
        """Return the join path between two tables. Raise ``FanOutError`` on a child-parent-child traversal."""
        if end not in self.reachable(start):
            raise ModelError(f"No relationship leads from {start} to {end}")
        steps: list[DirectedRelationship] = []
        table = start
        while table != end:
            step = next(
                link
                for link in self.links(table)
                if end in self.reachable(link.other, table)
            )
            if steps and steps[-1].to_parent and not step.to_parent:
                raise FanOutError(
                    f"{start} cannot be combined with a dimension of {end}: "
                    f"the rows on either side of {table} would multiply each other"
                )
            steps.append(step)
            table = step.other
        return steps


def _resolve_field(term: str, fields: Sequence[Field], kind: str) -> Field:
    normalized = term.strip().lower()
    name_matches = [
        field for field in fields if field.name.lower() == normalized.replace(" ", "_")
    ]
    matches = name_matches or [
        field for field in fields if normalized in map(str.lower, field.synonyms)
    ]
    if not matches:
        raise UnknownNameError(f"The model has no {kind} called {term!r}")
    if len(matches) > 1:
        raise AmbiguousNameError(term, sorted(field.name for field in matches))
    return matches[0]
