"""DuckDB reference queries, written independently of the Spark code to validate its results.

Each file in ``sql/`` is named for what it computes and reads the input tables by name. ``{{name}}`` expands to
another file's query and ``$as_of`` to the default as-of timestamp. The connection's time zone must be UTC.
"""

import re
from importlib.resources import files

from tickloom.plans.defaults import AS_OF

_SQL_DIR = files(__package__) / "sql"
# The `number(json)` macro casts a JSON number or quoted decimal to double; any other value becomes null.
_JSON_NUMBER_SQL = r"""(CASE WHEN json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR regexp_full_match(({0}) ->> '$', '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(({0}) ->> '$' AS DOUBLE) END)"""


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_query_sql(name: str) -> str:
    """Load the reference SQL for the query ``name``, expanding all placeholders and macros."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    sql = sql.replace("$as_of", f"TIMESTAMPTZ '{AS_OF}'")
    sql = re.sub(
        r"\bnumber\(([^()]+)\)", lambda match: _JSON_NUMBER_SQL.format(match[1]), sql
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query_sql(match[1])})", sql
    )
