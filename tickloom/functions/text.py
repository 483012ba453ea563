"""Helpers for trimming, truncating and searching free text. Whitespace matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

_OUTER_WHITESPACE = r"(?U)^\s+|(?<!\s)\s+\z"
_WHITESPACE = r"(?U)\s+"
_FIRST_TO_LAST_BRACKET = r"(?s)^[^\[]*+(\[.*\])"
_ARRAY_OF_OBJECTS = r"(?sU)\[\s*\{.*?\}\s*\]"
_THROUGH_LAST_ARRAY_END = r"(?sU)^.*\}\s*\]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def first_non_empty(*columns: Column) -> Column:
    """Return the first string that is neither null nor empty, or '' if there is none."""
    empty = lit("")
    return coalesce(*(nullif(column, empty) for column in columns), empty)


def truncate_words(text: Column, max_words: int) -> Column:
    """Truncate to ``max_words`` words joined by single spaces. Text within the limit is returned unchanged."""
    words = split(strip(text), _WHITESPACE)
    return when(
        size(words) > max_words, array_join(F.slice(words, 1, max_words), " ")
    ).otherwise(text)


def extract_bracketed_span(text: Column) -> Column:
    """Return the substring from the first '[' through the last ']', or '' if there is none."""
    return regexp_extract(text, _FIRST_TO_LAST_BRACKET, 1)


def extract_longest_object_array(text: Column) -> Column:
    """Return the longest substring of the form ``[{...}]`` (the first on ties), or '' if there is none."""
    # No match can end after the last '}]'; searching there would take quadratic time on unclosed arrays.
    search_text = regexp_extract(text, _THROUGH_LAST_ARRAY_END, 0)
    matches = regexp_extract_all(search_text, lit(_ARRAY_OF_OBJECTS), 0)
    return aggregate(
        matches,
        lit(""),
        lambda longest, match: when(length(match) > length(longest), match).otherwise(
            longest
        ),
    )
