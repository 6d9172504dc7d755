"""Column expressions for line splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

# Matches a carriage return immediately before a line feed or at the end of the text.
LINE_END_CR = r"\r(?=\n|\z)"


def normalize_line_endings(text: Column | str) -> Column:
    """Remove one trailing carriage return from each line, if present."""
    return regexp_replace(text, LINE_END_CR, "")


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings, keeping empty lines."""
    return split(normalize_line_endings(text), "\n")


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def extract_words(text: Column | str) -> Column:
    """Extract sequences of Unicode letters and digits, preserving order and case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize text with ``extract_words`` and lowercase each token.

    Words are extracted first because lowercasing can introduce a combining mark that would split a word.
    """
    return transform(extract_words(text), lambda word: lower(word))
