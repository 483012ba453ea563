"""Queries for candles, prices, indicators and company data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.times import as_utc, date_range
from tickloom.jobs import charts, rollups
from tickloom.jobs import prices as price_jobs
from tickloom.jobs.indicators import publish_indicators, publish_ticker_documents
from tickloom.operators import candles, indicators, prices
from tickloom.operators.market_hours import with_market_status
from tickloom.plans.defaults import AS_OF, HOLIDAYS, create_empty_warehouse
from tickloom.sources import companies
from tickloom.sources.warehouse import read_input

CHART_RANGE = ("2024-03-04T15:07:00Z", "2024-03-11T17:00:00Z")


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store 15-minute, hourly and daily candles for all tickers."""
    return rollups.build_rollups(create_empty_warehouse(spark, data_dir))


def rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollups, load late-arriving history and return the changed candles."""
    warehouse = create_empty_warehouse(spark, data_dir)
    rollups.build_rollups(warehouse)
    return rollups.load_late_history(warehouse, AS_OF)


def chart_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 candles per ticker for all seven chart timeframes."""
    return charts.last_candles(create_empty_warehouse(spark, data_dir), AS_OF)


def candle_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week of candles for watched tickers: hourly from the rollup table, half-hourly aggregated from bars."""
    warehouse = create_empty_warehouse(spark, data_dir)
    dates = date_range(*(as_utc(bound).date() for bound in CHART_RANGE))
    rollups.write_rollups(
        warehouse, warehouse["bars"].read_dates(dates), dates, ["1hour"]
    )
    watched_tickers = (
        warehouse.read("account_settings")
        .selectExpr("explode(watchlist) AS ticker")
        .distinct()
    )
    hourly, half_hourly = (
        charts.candle_range(warehouse, name, *CHART_RANGE, watched_tickers)
        for name in ("1hour", "30min")
    )
    return hourly.unionByName(half_hourly)


def ohlcv_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``ohlcv`` SQL function for 45-minute and 7-day candles across all tickers."""
    charts.register_sql_functions(create_empty_warehouse(spark, data_dir))
    return spark.sql(
        """SELECT ticker, '45 minutes' AS timeframe, * EXCEPT (ticker) FROM ohlcv(NULL, '45 minutes')
           UNION ALL
           SELECT ticker, '7 days' AS timeframe, * EXCEPT (ticker) FROM ohlcv(NULL, '7 days')"""
    )


def running_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly candle as of each bar."""
    return candles.with_running_candle(
        read_input(spark, data_dir, "bars")
    ).withColumnRenamed("bucket", "hour_start")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar and its change from the previous bar."""
    return price_jobs.latest_prices(create_empty_warehouse(spark, data_dir), AS_OF)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's ten best- and ten worst-performing tickers."""
    return prices.top_movers(read_input(spark, data_dir, "bars"), AS_OF)


def market_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct bar timestamp with the market status and the next market open."""
    bar_counts = (
        read_input(spark, data_dir, "bars")
        .groupBy("time")
        .agg(expr("count(*) AS bar_count"))
    )
    session_sql = "if(market_open, 'OPEN', 'CLOSED') AS market_session"
    market_status = with_market_status(bar_counts, holidays=HOLIDAYS)
    return market_status.selectExpr(
        "time", "bar_count", "local_date", "trading_day", session_sql, "next_open"
    )


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, RSI, MACD, Bollinger bands and volume ratio over each ticker's daily history."""
    return publish_indicators(create_empty_warehouse(spark, data_dir))


def intraday_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each ticker's full bar series."""
    macd = indicators.intraday_macd(read_input(spark, data_dir, "bars"))
    return macd.withColumnsRenamed({"ema_fast": "ema_12", "ema_slow": "ema_26"})


def ticker_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per ticker with its indicator history, fundamentals and news."""
    return publish_ticker_documents(create_empty_warehouse(spark, data_dir))


def company_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw company profiles into typed fundamentals."""
    return companies.fundamentals(read_input(spark, data_dir, "companies"))


def company_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first five news articles."""
    return companies.news(read_input(spark, data_dir, "companies"))
