"""Score each customer's lapse risk and backtest the model on recent history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tellerlens.models import lapse
from tellerlens.plans import silver
from tellerlens.sources.warehouse import Warehouse

RISK_TABLE = "gold_lapse_risk"
BACKTEST_TABLE = "report_lapse_backtest"
QUALITY_TABLE = "report_lapse_quality"


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write risk scores as of `run_date` and return backtest metrics for the last labeled date."""
    transactions, accounts = silver.read_transactions_and_accounts(warehouse)
    horizon = timedelta(days=lapse.HORIZON_DAYS)
    last_labeled_date = run_date - horizon
    backtest(
        warehouse,
        transactions,
        accounts,
        last_labeled_date - horizon,
        last_labeled_date,
    )
    risk_scores = lapse.predict_lapse_risk(
        transactions, accounts, last_labeled_date, run_date
    )
    warehouse.replace(RISK_TABLE, risk_scores.drop("lapsed"))
    return warehouse.read(QUALITY_TABLE)


def backtest(
    warehouse: Warehouse,
    transactions: DataFrame,
    accounts: DataFrame,
    train_date: date,
    score_date: date,
) -> DataFrame:
    """Train on a past date and score a later one; write predictions, outcomes and metrics."""
    warehouse.replace(
        BACKTEST_TABLE,
        lapse.predict_lapse_risk(transactions, accounts, train_date, score_date),
    )
    predictions = warehouse.read(BACKTEST_TABLE)
    warehouse.replace(QUALITY_TABLE, lapse.quality(predictions))
    return predictions
