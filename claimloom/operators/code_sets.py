"""Matching claims to clinical code sets.

A claim matches a set if its diagnosis or procedure code equals one of the set's codes, or starts with
a code that is marked as a prefix.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    substring,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.functions.literals import sql_list, sql_literal
from claimloom.operators.skew import join_parent

CODE_COLUMNS = ("icd10_code", "procedure_code")

# Up to this many codes are inlined as query predicates. Larger tables are joined.
MAX_INLINE_CODES = 500

_MATCHED_CODES_TYPE = "array<struct<set_name:string,lookback_months:int>>"


class CodeSets:
    """Matches batch or streaming claims against a (set_name, code, is_prefix) table."""

    def __init__(self, table: DataFrame, max_inline_codes: int = MAX_INLINE_CODES):
        self._table = table
        codes = table.take(max_inline_codes + 1)
        self._inline = codes if len(codes) <= max_inline_codes else None

    def matching(
        self,
        claims: DataFrame,
        set_names: Sequence[str],
        or_where: Column | bool = False,
    ) -> DataFrame:
        """Return claims that match any named set or satisfy ``or_where``, with a flag column for each set.

        With inline codes the filter is pushed down to the Parquet scan. It is deliberately not built from the
        flags: the optimizer would then infer a constraint for every subset of them.
        """
        if self._inline is not None:
            flags = {name: self._in_any([name]).eqNullSafe(True) for name in set_names}
            return claims.where(self._in_any(set_names) | or_where).withColumns(flags)
        matched = _attach_matched_codes(
            claims, self._table.where(col("set_name").isin(list(set_names)))
        )
        flags = {
            name: array_contains("matched_codes.set_name", name) for name in set_names
        }
        return (
            matched.where((size("matched_codes") > 0) | or_where)
            .withColumns(flags)
            .drop("matched_codes")
        )

    def per_set(self, claims: DataFrame, set_names: Sequence[str]) -> DataFrame:
        """Explode each claim row into one row per named set it matches, identified by ``set_name``."""
        set_name_col = explode(
            array(*(when(col(name), name) for name in set_names))
        ).alias("set_name")
        return (
            self.matching(claims, set_names)
            .select(*claims.columns, set_name_col)
            .dropna(subset="set_name")
        )

    def per_lookback(self, claims: DataFrame) -> DataFrame:
        """Return a row per claim row and matched (set_name, lookback_months), ignoring codes without a lookback."""
        if self._inline is None:
            matched = _attach_matched_codes(
                claims, self._table.where(all_not_null("lookback_months"))
            )
            return matched.select(*claims.columns, inline("matched_codes"))
        grouped_codes = defaultdict(list)
        for code in self._inline:
            grouped_codes[code.set_name, code.lookback_months].append(code)
        entries = [
            when(
                _matches_any_code(codes),
                struct(
                    lit(name).alias("set_name"), lit(months).alias("lookback_months")
                ),
            )
            for (name, months), codes in grouped_codes.items()
            if months is not None
        ]
        filtered = claims.where(
            _matches_any_code(
                code for code in self._inline if code.lookback_months is not None
            )
        )
        return filtered.select(
            "*", inline(array(*entries).cast(_MATCHED_CODES_TYPE))
        ).where(all_not_null("set_name"))

    def _in_any(self, set_names: Sequence[str]) -> Column:
        return _matches_any_code(
            code for code in self._inline if code.set_name in set_names
        )


def _matches_any_code(codes: Iterable[Row]) -> Column:
    """Build a predicate for claims that match any of the given code table rows."""
    unique_codes = sorted({(code.is_prefix, code.code) for code in codes})
    exact_codes = [code for is_prefix, code in unique_codes if not is_prefix]
    prefixes = [code for is_prefix, code in unique_codes if is_prefix]
    predicates = [
        f"{column} IN {sql_list(exact_codes)}" for column in CODE_COLUMNS if exact_codes
    ]
    predicates += [
        f"startswith({column}, {sql_literal(prefix)})"
        for column in CODE_COLUMNS
        for prefix in prefixes
    ]
    return expr(" OR ".join(predicates) or "false")


def _attach_matched_codes(claims: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Add ``matched_codes``: the (set_name, lookback_months) of each code that the claim matches.

    Prefixes are matched with equi-joins for each distinct prefix length, which avoids comparing
    every claim with every code.
    """
    # A null length means an exact match on the full code.
    codes = code_sets.withColumn("length", when(col("is_prefix"), F.length("code")))
    empty_array = array().cast(_MATCHED_CODES_TYPE)
    matched = claims.withColumn("matched_codes", empty_array)
    for (length,) in codes.select("length").distinct().collect():
        lookup = (
            codes.where(col("length").eqNullSafe(length))
            .groupBy(col("code").alias("_code"))
            .agg(collect_set(struct("set_name", "lookback_months")).alias("_entries"))
        )
        for column in CODE_COLUMNS:
            join_key = col(column) if length is None else substring(column, 1, length)
            joined = join_parent(
                matched.withColumn("_code", join_key), lookup, "_code", "left"
            )
            matched = joined.select(
                *claims.columns,
                concat("matched_codes", coalesce("_entries", empty_array)).alias(
                    "matched_codes"
                ),
            )
    return matched
