"""Lenient JSON parsing, one nesting level at a time.

Objects are parsed as maps of strings and arrays as arrays of strings. Each value is nested JSON, the text of a number
or boolean, or a string prefixed with `STRING_MARKER` so it cannot be mistaken for another type. JSON null becomes null.
Values are cast only on access, so one invalid value never affects the others.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, from_json, inline, struct

# No other JSON value starts with this character.
STRING_MARKER = "~"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_DECIMAL = rf"^{STRING_MARKER}[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Capture everything through the opening quote of the next non-key string, then the rest of that string.
_UP_TO_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+")'
_NEXT_STRING_VALUE = f"{_UP_TO_VALUE}({_REST_OF_STRING})"
_NEXT_MARKED_VALUE = f"{_UP_TO_VALUE}{STRING_MARKER}({_REST_OF_STRING})"


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent predicate pushdown from re-evaluating expensive expressions."""
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(computed))
    )


def with_parsed_json(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` as JSON, adding ``is_json``, ``members`` (for objects) and ``elements`` (for arrays).

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the
    first element of an array, and the second element is checked against a sentinel: the hash of the text.
    """
    marked_json = (
        f"regexp_replace({column}, r'{_NEXT_STRING_VALUE}', '$1{STRING_MARKER}$2')"
    )

    def build_parse_sql(
        start_pattern: str,
        element_type: str,
        brackets: tuple[str, str],
        sentinel_sql: str,
    ) -> str:
        wrapped_json = f"concat('[', {marked_json}, ',{brackets[0]}', xxhash64({column}), '{brackets[1]}]')"
        options = ", ".join(
            f"'{option}', '{value}'" for option, value in _STRICT_JSON_OPTIONS.items()
        )
        return f"""CASE WHEN {column} RLIKE r'^\\s*+{start_pattern}' THEN get(filter(
            array(from_json({wrapped_json}, 'array<{element_type}>', map({options}))),
            pair -> {sentinel_sql} = string(xxhash64({column}))), 0) END"""

    parsed_columns = {
        "members": expr(
            build_parse_sql(
                r"\{", "map<string,string>", ('{"hash":', "}"), "get(pair, 1).hash"
            )
            + "[0]"
        ),
        "elements": expr(
            build_parse_sql(r"\[", "array<string>", ("[", "]"), "get(get(pair, 1), 0)")
            + "[0]"
        ),
        "is_json": expr(
            build_parse_sql(r"[^{\[]", "string", ("", ""), "get(pair, 1)")
            + " IS NOT NULL"
        ),
    }
    is_json = expr("is_json OR members IS NOT NULL OR elements IS NOT NULL")
    return with_columns_no_pushdown(df, parsed_columns).withColumn("is_json", is_json)


def parse_object(value: Column | str) -> Column:
    """Parse a nested JSON object into a map of strings; return null if the value is not an object."""
    return from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS)


def parse_array(value: Column | str) -> Column:
    """Parse a nested JSON array into an array of strings; return null if the value is not an array."""
    return from_json(value, "array<string>", _STRICT_JSON_OPTIONS)


def get_member_by_selector(
    selector: str, map_column: str, keys: Mapping[str, str]
) -> Column:
    """Look up a value in ``map_column``, using ``keys`` to map the value of column ``selector`` to the lookup key."""
    cases = " ".join(
        f"WHEN '{selector_value}' THEN '{key}'" for selector_value, key in keys.items()
    )
    return expr(f"{map_column}[CASE {selector} {cases} END]")


def as_double(value: str, default: float | None = None) -> Column:
    """Cast column ``value`` to double if it is a JSON number or a quoted decimal; otherwise return ``default``."""
    default_sql = "NULL" if default is None else f"double({default})"
    return expr(
        rf"""CASE WHEN {value} RLIKE r'^-?\d' THEN try_cast({value} AS DOUBLE)
                  WHEN {value} RLIKE r'{_QUOTED_DECIMAL}' THEN double(substr({value}, 2)) ELSE {default_sql} END"""
    )


def as_long(value: str, default: int | None = None) -> Column:
    """Return the result of `as_double` truncated toward zero, or null if it overflows 64 bits."""
    return as_double(value, default).try_cast("bigint")


def string(value: str) -> Column:
    """Return the content of the SQL expression ``value`` if it is a JSON string, otherwise null."""
    return expr(f"if(startswith({value}, '{STRING_MARKER}'), substr({value}, 2), NULL)")


def text(value: str) -> Column:
    """Like `string`, but return other non-null values as JSON text with nested string markers removed."""
    return coalesce(
        string(value), expr(f"regexp_replace({value}, r'{_NEXT_MARKED_VALUE}', '$1$2')")
    )


def string_literal(content: str) -> str:
    """Build a SQL literal for comparing a parsed value with the JSON string ``content``."""
    return f"'{STRING_MARKER}{content}'"


def is_true(value: str) -> Column:
    """Check whether column ``value`` is the JSON boolean ``true``; the string "true" does not match."""
    return expr(f"{value} <=> 'true'")
