"""Compute the measure values requested by questions.

"Medical spend for HMO in 2025 by setting" is a request with one measure, two filter values and a group-by dimension.
Requests with the same filter and group-by dimensions share one aggregation regardless of their filter values, so
the tables are scanned once per combination of dimensions rather than once per question.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_number,
    format_string,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from claimloom.functions.lookup import lookup
from claimloom.metrics import Between, Metrics, Model, ModelError
from claimloom.operators.frames import create_literal_df, union_all
from claimloom.operators.skew import join_parent
from claimloom.search import routing

# Maximum number of filter values to push down into the queries. Above this, filtering happens after aggregation.
MAX_PUSHED_VALUES = 1_000

_QUERY_KEY_COLUMNS = ["dimensions", "narrowed"]


def build_measure_requests(questions: DataFrame, model: Model) -> DataFrame:
    """Build one row per measure in a question's ``mentions``, with a ``reason`` if the request is invalid.

    A request is invalid if a word is unrecognized, or if a filter or grouping does not apply to the measure or is
    ambiguous (e.g. "Diabetes" is both a condition and a drug class). For valid requests, ``dimensions`` lists the
    group-by dimensions, ``named`` holds the (dimension, value) filters, and ``narrowed`` lists the filter dimensions.
    """
    groupable_dimensions = create_literal_df(
        questions.sparkSession,
        _iter_groupable_dimensions(model),
        "measure string, usable array<string>",
    )
    dimension_mentions = F.filter(
        "mentions", lambda mention: mention["dimension"].isNotNull()
    )

    def is_applicable(mention: Column) -> Column:
        return array_contains("usable", substring_index(mention["dimension"], ":", 1))

    def get_mention_error(mention: Column) -> Column:
        candidates = array_distinct(
            F.filter("applying", lambda other: other["start"] == mention["start"])[
                "dimension"
            ]
        )
        ambiguous_error = format_string(
            '"%s" could mean %s',
            routing.wording(mention),
            array_join(candidates, " or "),
        )
        inapplicable_error = format_string(
            '"%s" does not apply to %s', routing.wording(mention), "measure"
        )
        return when(size(candidates) == 0, inapplicable_error).when(
            size(candidates) > 1, ambiguous_error
        )

    def build_dimension_key(dimensions_column: str) -> Column:
        return array_join(sort_array(array_distinct(dimensions_column)), ",")

    unmatched_error = concat(
        lit("Not understood: "),
        nullif(array_join(routing.unmatched_words(), ", "), lit("")),
    )
    errors = array_distinct(
        array_append(transform(dimension_mentions, get_mention_error), unmatched_error)
    )
    pairs = transform(
        "applying",
        lambda mention: struct(
            *(mention[name].alias(name) for name in ("dimension", "value"))
        ),
    )
    return (
        questions.withColumn(
            "measure", explode(array_distinct(array_compact("mentions.measure")))
        )
        .join(broadcast(groupable_dimensions), "measure")
        .withColumn("applying", F.filter(dimension_mentions, is_applicable))
        .withColumn("named", F.filter(pairs, lambda pair: pair["value"].isNotNull()))
        .select(
            "question_id",
            "measure",
            nullif(array_join(errors, "; "), lit("")).alias("reason"),
            build_dimension_key("applying.dimension").alias("dimensions"),
            build_dimension_key("named.dimension").alias("narrowed"),
            "named",
        )
    )


def compute_measure_values(requests: DataFrame, metrics: Metrics) -> DataFrame | None:
    """Compute each request's measure for every group matching its filters. Return None if there are no requests."""
    measures_by_query = defaultdict(list)
    # Each collected row defines a query. The rows depend on the model's fields, not on filter values or question text.
    for *query_key, measure in sorted(
        requests.select(*_QUERY_KEY_COLUMNS, "measure").distinct().collect()
    ):
        measures_by_query[tuple(query_key)].append(measure)
    if not measures_by_query:
        return None
    filters_by_query = defaultdict(lambda: defaultdict(list))
    filter_rows = (
        requests.select(*_QUERY_KEY_COLUMNS, inline("named"))
        .distinct()
        .take(MAX_PUSHED_VALUES + 1)
    )
    for *query_key, dimension, value in (
        filter_rows if len(filter_rows) <= MAX_PUSHED_VALUES else ()
    ):
        filters_by_query[tuple(query_key)][dimension].append(value)
    aggregates = union_all(
        _compute_measures(metrics, measures_by_query[key], *key, filters_by_query[key])
        for key in measures_by_query
    )

    def explode_first_filter_values(pairs_column: str) -> Column:
        first_filter_pairs = F.filter(
            pairs_column,
            lambda pair: pair["dimension"] == substring_index("narrowed", ",", 1),
        )
        return explode(
            when(col("narrowed") == "", lit([""])).otherwise(
                array_distinct(first_filter_pairs["value"])
            )
        )

    def format_condition(pair: Column) -> Column:
        return concat_ws(
            " is ", pair["dimension"], coalesce(pair["value"], lit("missing"))
        )

    # Add the first filter dimension's value to the join key to limit the candidate requests for each group.
    keyed_groups = aggregates.withColumn("value", explode_first_filter_values("group"))
    keyed_requests = requests.withColumn("value", explode_first_filter_values("named"))
    matches_filters = size(array_intersect("group", "named")) == size(
        array_distinct("named.dimension")
    )
    conditions = array_join(transform("group", format_condition), " and ")
    where_text = when(size("group") > 0, concat(lit("where "), conditions))
    table_name = lookup(
        "measure", {m.name: metrics.model.table_of(m) for m in metrics.model.measures}
    )
    formatted_value = coalesce(format_number("measure_value", 2), lit("no value"))
    matched_groups = join_parent(
        keyed_groups, keyed_requests, ["value", *_QUERY_KEY_COLUMNS, "measure"]
    ).where(matches_filters)
    return matched_groups.select(
        "question_id",
        concat_ws(" ", "measure", where_text, lit("="), formatted_value).alias(
            "answer"
        ),
        concat_ws(
            " ", "measure", lit("over all rows of"), table_name, where_text
        ).alias("citation"),
        "measure_value",
    )


def _iter_groupable_dimensions(model: Model) -> Iterator[tuple[str, list[str]]]:
    """Yield each measure's name and the dimensions it can be grouped by."""
    for measure in model.measures:
        groupable_dimensions = []
        for dimension in model.dimensions:
            with suppress(ModelError):
                model.path(model.table_of(measure), model.table_of(dimension))
                groupable_dimensions.append(dimension.name)
        yield measure.name, groupable_dimensions


def _compute_measures(
    metrics: Metrics,
    measures: list[str],
    dimensions: str,
    filter_dimensions: str,
    filters: dict,
) -> DataFrame:
    """Return (dimensions, narrowed, group, measure, measure_value) rows. ``group`` holds one value per dimension."""
    group_by = dimensions.split(",") if dimensions else []
    where = {}
    for dimension, values in filters.items():
        name, _, grain = dimension.partition(":")
        years = sorted(map(date.fromisoformat, values)) if grain else ()
        where[name] = (
            Between(years[0], years[-1].replace(month=12, day=31))
            if grain
            else sorted(values)
        )
    result = metrics.query(measures, group_by, where)
    group_pairs = (
        struct(lit(name), col(column).cast("string"))
        for name, column in zip(group_by, result.columns)
    )
    return result.select(
        lit(dimensions).alias("dimensions"),
        lit(filter_dimensions).alias("narrowed"),
        array(*group_pairs)
        .cast("array<struct<dimension: string, value: string>>")
        .alias("group"),
        *(col(measure).cast("double") for measure in measures),
    ).unpivot([*_QUERY_KEY_COLUMNS, "group"], measures, "measure", "measure_value")
