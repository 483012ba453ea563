"""Reports over the log of per-ticker training runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tickloom.functions.times import at_or_before
from tickloom.operators.features import BAR_FEATURES, HORIZONS, MIN_SCORING_BARS
from tickloom.operators.ranking import last_per_key, top

# Cap on the per-ticker bar count reported in diagnostics.
DIAGNOSTIC_BAR_COUNT = 60

_SUCCESS_CONDITION = "status = 'success'"


def ticker_outcomes(runs: DataFrame) -> DataFrame:
    """Count the trained and failed models per run and ticker."""
    return runs.groupBy("run_id", "ticker").agg(
        expr(f"count_if({_SUCCESS_CONDITION}) AS models_trained"),
        expr("count_if(status = 'failed') AS models_failed"),
    )


def run_totals(runs: DataFrame) -> DataFrame:
    """Aggregate ticker, model and error counts per run, with the progress percentage rounded down."""
    return (
        ticker_outcomes(runs)
        .groupBy("run_id")
        .agg(
            expr("count(*) AS total_tickers"),
            expr("count_if(models_trained > 0) AS completed_tickers"),
            expr("sum(models_trained) AS completed_models"),
            expr("sum(models_failed) AS error_count"),
            expr(
                f"int(100 * sum(models_trained) div ({len(HORIZONS)} * count(*))) AS progress_percent"
            ),
        )
    )


def training_summary(runs: DataFrame) -> DataFrame:
    """Return the training status per run and ticker, joined with `run_totals`."""
    status_sql = f"""CASE WHEN models_trained >= {len(HORIZONS)} THEN 'success'
                      WHEN models_trained > 0 THEN 'partial_success' ELSE 'failed' END AS ticker_status"""
    outcomes = ticker_outcomes(runs).selectExpr(
        "run_id", "ticker", "models_trained", status_sql
    )
    return outcomes.join(run_totals(runs), "run_id")


def training_history(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` runs with the mean metrics of their successful models per horizon."""
    metric_columns = [f"mean_{name}" for name in ("mae", "mape", "r2")]
    horizon_metrics = runs.groupBy("run_id", "horizon").agg(
        expr(f"count_if({_SUCCESS_CONDITION}) AS model_count"),
        *(
            expr(
                f"avg({name.removeprefix('mean_')}) FILTER (WHERE {_SUCCESS_CONDITION}) AS {name}"
            )
            for name in metric_columns
        ),
    )
    run_times = runs.groupBy("run_id").agg(expr("max(time) AS run_time"))
    latest_runs = top(run_times, [desc("run_time"), desc("run_id")], limit)
    return (
        horizon_metrics.join(latest_runs, "run_id")
        .selectExpr(
            "run_id", "horizon", "place", "run_time", "model_count", *metric_columns
        )
        .withColumn("total_runs", run_times.groupBy().count().scalar())
    )


def model_catalog(runs: DataFrame) -> DataFrame:
    """List trained models with counts per ticker, per horizon and overall; ticker '*' and horizon 0 mark totals."""
    # A cube over empty input has no grand total row, so add a placeholder row without a model.
    placeholder = runs.sparkSession.range(1, numPartitions=1).select()
    groups = (
        runs.filter(_SUCCESS_CONDITION)
        .unionByName(placeholder, allowMissingColumns=True)
        .cube("ticker", "horizon")
    )
    counts = groups.agg(
        expr("array('model', 'ticker', 'horizon', 'all')[int(grouping_id())] AS grain"),
        expr("count(DISTINCT ticker, horizon) AS model_count"),
        expr("count(DISTINCT ticker) AS ticker_count"),
        expr("count(DISTINCT horizon) AS horizon_count"),
        expr("max(time) AS last_trained"),
    )
    catalog = counts.filter("model_count > 0 OR grain = 'all'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )
    return catalog.fillna({"ticker": "*", "horizon": 0})


def scoring_diagnostics(
    tickers: DataFrame, bars: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Report scoring readiness per ticker and horizon, with missing and extra features relative to the latest model."""
    bar_counts = bars.filter(at_or_before(as_of)).groupBy("ticker").count()
    models = last_per_key(
        runs.filter(at_or_before(as_of)).filter(_SUCCESS_CONDITION),
        ["ticker", "horizon"],
        ["time", "run_id"],
    )
    status_sql = f"""CASE WHEN bar_count < {MIN_SCORING_BARS} THEN 'insufficient_rows'
                      WHEN run_id IS NULL THEN 'no_model' ELSE 'ok' END"""
    actual = f"array{BAR_FEATURES}"
    expected = "coalesce(features, array())"
    return (
        tickers.join(bar_counts, "ticker", "left")
        .selectExpr(
            "ticker",
            f"explode(array{HORIZONS}) AS horizon",
            f"int(least(coalesce(count, 0), {DIAGNOSTIC_BAR_COUNT})) AS bar_count",
        )
        .join(
            models.selectExpr("ticker", "horizon", "run_id", "features"),
            ["ticker", "horizon"],
            "left",
        )
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "* EXCEPT (features)",
            *(
                f"if(status = 'ok', array_join(sort_array(array_except({left}, {right})), ','), NULL) AS {name}"
                for name, left, right in (
                    ("missing_features", expected, actual),
                    ("extra_features", actual, expected),
                )
            ),
        )
    )
