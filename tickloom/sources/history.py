"""Parse OHLCV bars from history responses in four source formats."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    map_from_arrays,
    posexplode_outer,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tickloom.functions import json
from tickloom.functions.times import (
    DAY,
    from_epoch_seconds,
    from_iso,
    timestamp_literal,
    to_micros,
)
from tickloom.sources.payloads import ENVELOPE_COLUMNS, decode

HISTORY_DAYS = 60

# Each source's field names are listed in the order of `OHLCV_COLUMNS`.
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
OHLCV_FIELDS_BY_SOURCE = {
    "flatfeed": ("o", "h", "l", "c", "v"),
    "seriesfeed": OHLCV_COLUMNS,
    "listfeed": OHLCV_COLUMNS,
    "keyedfeed": ("1. open", "2. high", "3. low", "4. close", "6. volume"),
}

_TIME_FIELD_EXPR = "entry[if(source = 'seriesfeed', 'datetime', 'date')]"
# Daily bars are identified by a date, all others by a full timestamp.
_IS_WELL_FORMED_TIME = r"""if(source = 'keyedfeed', label RLIKE r'^\d{4}-\d\d-\d\d\z',
                                                 label RLIKE r'^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z')"""


def history_entries(
    payloads: DataFrame, as_of: datetime | Column, days: int = HISTORY_DAYS
) -> DataFrame:
    """Parse 'history' responses into entries. Valid entries are bars in a lookback of ``days`` ending at ``as_of``.

    flatfeed sends parallel arrays; its invalid values become null without invalidating the bar. Bars from other
    sources are valid only if all values are numeric, except that keyedfeed may omit any value and seriesfeed and
    listfeed may leave the volume blank; these default to 0.
    """
    time_text = when(expr("source = 'keyedfeed'"), col("label")).otherwise(
        json.string(_TIME_FIELD_EXPR)
    )
    raw_columns = {"label": time_text, "epoch": json.as_double("label")}
    typed_columns = {}
    for index, name in enumerate(OHLCV_COLUMNS):
        keys = {
            source: names[index] for source, names in OHLCV_FIELDS_BY_SOURCE.items()
        }
        defaults_to_zero = f"source = 'keyedfeed' AND NOT map_contains_key(entry, '{keys['keyedfeed']}')"
        if name == "volume":
            defaults_to_zero += f" OR source IN ('seriesfeed', 'listfeed') AND nullif(volume, {json.string_literal('')}) IS NULL"
        raw_columns[name] = json.get_member_by_selector("source", "entry", keys)
        typed_columns[name] = when(expr(defaults_to_zero), 0.0).otherwise(
            json.as_double(name)
        )
    typed_columns["time"] = when(
        expr("source = 'flatfeed'"), from_epoch_seconds("epoch")
    ).when(expr(_IS_WELL_FORMED_TIME), from_iso("label"))
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in OHLCV_COLUMNS)
    end_time = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    is_recent = col("time").between(
        timestamp_micros(unix_micros(end_time) - to_micros(days * DAY)), end_time
    )
    is_valid = (
        expr(f"requested IS NOT NULL AND (source = 'flatfeed' OR {is_complete})")
        & is_recent
    )
    bars = decode(payloads, "history").select(
        *ENVELOPE_COLUMNS, posexplode_outer(_normalize_bars()).alias("position", "bar")
    )
    return (
        json.with_columns_no_pushdown(
            bars.selectExpr(*ENVELOPE_COLUMNS, "position", "bar.*").withColumns(
                raw_columns
            ),
            typed_columns,
        )
        .withColumns(
            {
                "valid": is_valid.eqNullSafe(True),
                "volume": expr("try_cast(volume AS BIGINT)"),
            }
        )
        .selectExpr(
            *ENVELOPE_COLUMNS,
            "position",
            "requested AS ticker",
            "time",
            *OHLCV_COLUMNS,
            "valid",
        )
    )


def _normalize_bars() -> Column:
    """Normalize any source format to an array of bar structs.

    Each struct has an ``entry`` map of fields and a ``label`` holding the timestamp if it is not part of the entry.
    """

    def build_bar(label: Column, entry: Column) -> Column:
        return struct(label.alias("label"), entry.alias("entry"))

    keys = OHLCV_FIELDS_BY_SOURCE["flatfeed"]
    zipped = arrays_zip(
        *(
            coalesce(json.parse_array(f"members.{key}"), array()).alias(key)
            for key in ("t", *keys)
        )
    )
    field_names = lit(list(keys))
    flatfeed_bars = transform(
        zipped,
        lambda bar: build_bar(
            bar["t"], map_from_arrays(field_names, array(*(bar[key] for key in keys)))
        ),
    )
    raw_bars = when(expr("source = 'listfeed'"), col("elements")).otherwise(
        json.parse_array("members.values")
    )
    daily_bars = map_entries(json.parse_object(expr("members['Time Series (Daily)']")))
    return (
        when(
            expr(f"source = 'flatfeed' AND members.s = {json.string_literal('ok')}"),
            flatfeed_bars,
        )
        .when(
            expr(
                "source = 'listfeed' OR source = 'seriesfeed' AND problem != 'api_error'"
            ),
            transform(
                raw_bars,
                lambda bar: build_bar(expr("string(NULL)"), json.parse_object(bar)),
            ),
        )
        .when(
            expr("source = 'keyedfeed' AND problem != 'rate_limit'"),
            transform(
                daily_bars,
                lambda bar: build_bar(bar["key"], json.parse_object(bar["value"])),
            ),
        )
    )
