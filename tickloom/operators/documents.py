"""Nested JSON documents, one per ticker, for consumers that fetch all of a ticker's data at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    from_json,
    inline,
    sort_array,
    struct,
    to_json,
)

from tickloom.functions import json
from tickloom.functions.times import add_minutes
from tickloom.sources.companies import fundamentals, news

FORECAST_DOCUMENT = """
    ticker string, time timestamp, current_price double,
    horizons map<string, struct<predicted_price: double, change_pct: double, eta: timestamp>>"""
# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def build_forecast_documents(current_forecasts: DataFrame) -> DataFrame:
    """Build one JSON ``document`` per ticker with its current forecasts keyed by horizon.

    All price changes are relative to the ``current_price`` of the ticker's latest forecast.
    """
    per_ticker = current_forecasts.groupBy("ticker").agg(
        expr("max(time) AS time"),
        expr("max_by(current_price, forecast_id) AS current_price"),
        sort_array(
            collect_list(
                struct(
                    "horizon",
                    "predicted_price",
                    add_minutes("time", "horizon").alias("eta"),
                )
            )
        ).alias("forecasts"),
    )
    horizons = """map_from_entries(transform(forecasts, forecast -> struct(
        string(forecast.horizon),
        named_struct('predicted_price', forecast.predicted_price,
                     'change_pct', try_divide(forecast.predicted_price - current_price, current_price),
                     'eta', forecast.eta))))"""
    document = expr(f"struct(ticker, time, current_price, {horizons} AS horizons)")
    return per_ticker.select(to_json(document, _JSON_OPTIONS).alias("document"))


def parse_forecast_documents(documents: DataFrame) -> DataFrame:
    """Parse `build_forecast_documents` output to one row per ticker and horizon, skipping empty or malformed documents."""
    return (
        json.with_parsed_json(documents, "document")
        .filter("is_json")
        .select(inline(array(from_json("document", FORECAST_DOCUMENT, _JSON_OPTIONS))))
        .selectExpr(
            "ticker",
            "time",
            "current_price",
            "explode(horizons) AS (horizon, forecast)",
        )
        .selectExpr(
            "ticker",
            "try_cast(horizon AS INT) AS horizon",
            "time",
            "current_price",
            "forecast.*",
        )
        .filter("ticker IS NOT NULL AND horizon IS NOT NULL")
    )


def ticker_documents(indicators: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a JSON ``document`` of daily history, fundamentals and news for each ticker that has daily history.

    The other columns summarise the document. Its size is bounded, as the history has one entry per trading day.
    """
    daily_columns = ", ".join(
        name for name in indicators.columns if name not in ("ticker", "trade_date")
    )
    histories = indicators.groupBy("ticker").agg(
        expr(
            f"sort_array(collect_list(struct(trade_date, {daily_columns}))) AS historical_data"
        ),
        expr("count(*) AS data_points"),
    )
    ticker_fundamentals = fundamentals(companies).selectExpr(
        "ticker", "struct(* EXCEPT (ticker)) AS fundamentals"
    )
    articles = news(companies).groupBy("ticker")
    articles = articles.agg(
        expr(
            "sort_array(collect_list(struct(item_no, title, publisher, published, sentiment))) AS news"
        )
    )
    return (
        histories.join(ticker_fundamentals, "ticker", "left")
        .join(articles, "ticker", "left")
        .withColumns(
            {
                "fundamentals": expr("struct(fundamentals.*)"),
                "news": expr("coalesce(news, array())"),
            }
        )
        .select(
            "ticker",
            "data_points",
            expr("historical_data[0].trade_date AS first_date"),
            expr("element_at(historical_data, -1).trade_date AS last_date"),
            expr("element_at(historical_data, -1).close AS last_close"),
            "fundamentals.sector",
            expr("size(news) AS news_count"),
            to_json(
                expr(
                    "struct(ticker, data_points, historical_data, fundamentals, news)"
                ),
                _JSON_OPTIONS,
            ).alias("document"),
        )
    )
