"""Forecast each customer's spend and backtest the model on recent data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tellerlens.models import spend_forecast
from tellerlens.plans import silver
from tellerlens.sources.warehouse import Warehouse

FORECAST_TABLE = "gold_spend_forecast"
BACKTEST_TABLE = "report_spend_backtest"
ERRORS_TABLE = "report_spend_forecast_errors"


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write forecasts as of `run_date`; return backtest errors for the latest complete horizon."""
    transactions, accounts = silver.read_transactions_and_accounts(warehouse)
    horizon = timedelta(days=spend_forecast.HORIZON_DAYS)
    cutoff_date = run_date - horizon
    backtest(warehouse, transactions, accounts, cutoff_date - horizon, cutoff_date)
    forecasts = spend_forecast.forecast(transactions, accounts, cutoff_date, run_date)
    warehouse.replace(FORECAST_TABLE, forecasts.drop("actual_spend"))
    return warehouse.read(ERRORS_TABLE)


def backtest(
    warehouse: Warehouse,
    transactions: DataFrame,
    accounts: DataFrame,
    train_date: date,
    score_date: date,
) -> DataFrame:
    """Train as of one past date and score as of a later one; write forecasts, actuals and errors."""
    warehouse.replace(
        BACKTEST_TABLE,
        spend_forecast.forecast(transactions, accounts, train_date, score_date),
    )
    scored = warehouse.read(BACKTEST_TABLE)
    warehouse.replace(ERRORS_TABLE, spend_forecast.evaluate_forecast(scored))
    return scored
