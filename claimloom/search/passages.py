"""Cutting policy documents into titled passages.

A heading is a line that has a row of dashes directly below it. Every other line with text on it, the
rows of dashes aside, is a body line. The cutting is done inside each document's row, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.functions.text import is_blank, normalize_line_endings
from claimloom.sources.stage import Stage, parse_file_id

# Match in multiline mode, with LF as the only line terminator.
_MULTILINE_FLAGS = "(?dm)"
_DASHES_PATTERN = r"-{3,}+[ \t]*+"
_TEXT_LINE_PATTERN = rf"^(?![ \t]*+(?:{_DASHES_PATTERN})?$).++"
_UNDERLINE_PATTERN = rf"\n[ \t]*+{_DASHES_PATTERN}$"

_SECTION_SPLIT_PATTERN = (
    rf"{_MULTILINE_FLAGS}(?={_TEXT_LINE_PATTERN}{_UNDERLINE_PATTERN})"
)
_LEADING_HEADING_PATTERN = (
    rf"{_MULTILINE_FLAGS}\A({_TEXT_LINE_PATTERN}){_UNDERLINE_PATTERN}"
)
_BODY_LINE_PATTERN = rf"{_MULTILINE_FLAGS}{_TEXT_LINE_PATTERN}(?!{_UNDERLINE_PATTERN})"


def to_document_files(documents: DataFrame) -> DataFrame:
    """Convert documents to (file_name, text) rows for writing to a stage."""
    return documents.select(
        concat(col("doc_id").cast("string"), lit(".txt")).alias("file_name"), "text"
    )


def read_staged_documents(
    stage: Stage, categories: DataFrame | None = None
) -> DataFrame:
    """Read staged text files as documents, left-joining the optional (doc_id, category) lookup table."""
    documents = stage.texts().select(_doc_id_from_file_name(), "file_name", "text")
    if categories is None:
        return documents.withColumn("category", lit(None).cast("string"))
    return documents.join(categories.select("doc_id", "category"), "doc_id", "left")


def read_document_lines(stage: Stage) -> DataFrame:
    """Read the non-blank lines of staged documents, unsplit and with their line numbers."""
    return (
        stage.lines()
        .where(~is_blank("line"))
        .select(_doc_id_from_file_name(), "line_no", "line")
    )


def split_passages(documents: DataFrame, max_lines: int = 20) -> DataFrame:
    """Split each document section into passages of at most ``max_lines`` body lines, one row per passage.

    ``chunk_id`` is the passage's 1-based position in its document. ``title`` is the section heading, or null
    before the first heading. All other document columns are preserved.
    """

    def chunk_section(section: Column) -> Column:
        heading = btrim(
            regexp_extract(section, _LEADING_HEADING_PATTERN, 1), lit(" \t")
        )
        body = array_join(regexp_extract_all(section, lit(_BODY_LINE_PATTERN), 0), "\n")
        chunks = regexp_extract_all(
            body, lit(rf"{_MULTILINE_FLAGS}.++(?:\n.++){{0,{max_lines - 1}}}+"), 0
        )
        return struct(heading.alias("heading"), chunks.alias("texts"))

    def add_titles(section: Column) -> Column:
        title = when(section["heading"] != "", section["heading"])
        return transform(
            section["texts"],
            lambda text: struct(title.alias("title"), text.alias("text")),
        )

    sections = split(normalize_line_endings("text"), _SECTION_SPLIT_PATTERN)
    passages = flatten(transform(transform(sections, chunk_section), add_titles))
    passthrough_cols = [column for column in documents.columns if column != "text"]
    exploded = documents.select(
        *passthrough_cols, posexplode(passages).alias("index", "passage")
    )
    return exploded.select(
        *passthrough_cols, (col("index") + 1).alias("chunk_id"), "passage.*"
    )


def _doc_id_from_file_name() -> Column:
    """Parse ``doc_id`` from a file name such as ``17.txt``, falling back to a hash of the full name."""
    has_numeric_name = col("file_name") == concat(
        parse_file_id().cast("string"), lit(".txt")
    )
    return (
        when(has_numeric_name, parse_file_id())
        .otherwise(xxhash64("file_name"))
        .alias("doc_id")
    )
