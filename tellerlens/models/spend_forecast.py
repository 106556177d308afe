"""Forecast each customer's spend over the coming months.

A customer's baseline is their recent transaction rate (`pace`) times their mean amount. Customers
are bucketed by rate and inactivity, and each group learns a correction factor from the ratio of
next-period spend to baseline. The factor is a weighted median, which minimizes absolute error.
It is multiplicative, so the forecast scales from small savers to settlement accounts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    datediff,
    explode,
    expr,
    least,
    lit,
)

from tellerlens.functions.dates import utc_date
from tellerlens.functions.money import exact_sum
from tellerlens.operators import activity
from tellerlens.operators.activity import TOTAL
from tellerlens.operators.enrichment import owned
from tellerlens.operators.rows import filter_not_null
from tellerlens.runtime import materialize

HORIZON_DAYS = 90

# Weights of the last four periods in the transaction rate, most recent first.
_PACE_WEIGHTS = (0.4, 0.3, 0.2, 0.1)

# To bound model size, factors are discretized from 0 to this cap and groups form an 8x8 grid.
_MAX_FACTOR = 2
_GROUP_EXPRESSION = "struct(INT(least(log2(1 + pace), 7)) AS busy, INT(least(log2(1 + missed), 7)) AS silent)"


def forecast(
    transactions: DataFrame, accounts: DataFrame, train_date: date, score_date: date
) -> DataFrame:
    """Train on the period after `train_date` and return `predicted_spend` as of `score_date`.

    Only customers with an earlier transaction are scored, and later data is not used to predict.
    `previous_spend` and `actual_spend` sum the finite amounts in the periods before and starting
    on `score_date`. `actual_spend` is only meaningful if the transactions cover that period.
    """
    if train_date + timedelta(days=HORIZON_DAYS) > score_date:
        raise ValueError("The training outcome must be known by the day of scoring.")
    examples = materialize(
        _build_examples(transactions, accounts, [train_date, score_date])
    )
    factors = _fit_group_factors(examples.filter(col("cut_off") == train_date))
    prediction_sql = "round(baseline * coalesce(factor, 1D), 2)"
    return (
        examples.filter(col("cut_off") == score_date)
        .join(broadcast(factors), "group", "left")
        .selectExpr(
            "customerId",
            "previous_spend",
            "actual_spend",
            f"IF(abs({prediction_sql}) < double('Infinity'), {prediction_sql}, 0D) AS predicted_spend",
        )
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of two naive forecasts."""
    return predictions.selectExpr(
        "count(*) AS customers",
        "avg(abs(actual_spend - predicted_spend)) AS forecast_error",
        "avg(abs(actual_spend - previous_spend)) AS previous_spend_error",
        "avg(abs(actual_spend)) AS zero_error",
    )


def _build_examples(
    transactions: DataFrame, accounts: DataFrame, cutoff_dates: list[date]
) -> DataFrame:
    """Build one row per `cut_off` and customer seen before it, in one pass over the transactions.

    Period 0 follows the cutoff, period 1 precedes it, and so on back in time.
    """
    cleaned_txns = transactions.withColumn(
        "amount", expr("IF(abs(amount) < double('Infinity'), amount, NULL)")
    )
    period = ceil(datediff("cut_off", utc_date("txn_time")) / HORIZON_DAYS)
    period_totals = activity.aggregate_by_account(
        filter_not_null(cleaned_txns, "txn_time")
        .withColumn("cut_off", explode(lit(cutoff_dates)))
        .withColumn("period", least(period, lit(len(_PACE_WEIGHTS) + 1)))
        .filter("period >= 0"),
        "cut_off",
        "period",
    )

    def sum_spend(condition: str) -> str:
        return f"coalesce({TOTAL.times(f'INT({condition})').summed().value()}, 0D)"

    weights = list(enumerate(_PACE_WEIGHTS, start=1))
    weighted_count = " + ".join(
        f"{w}D * sum(IF(period = {n}, transactions, 0))" for n, w in weights
    )
    # Exclude periods before a customer's first transaction so they do not lower the rate.
    total_weight = " + ".join(f"{w}D * INT(max(period) >= {n})" for n, w in weights)
    last_txn_date = utc_date(expr("max(IF(period > 0, last_txn_time, NULL))"))
    return (
        activity.join_accounts(period_totals, owned(accounts))
        .groupBy("cut_off", "customerId")
        .agg(
            expr(f"{sum_spend('period = 1')} AS previous_spend"),
            expr(f"{sum_spend('period = 0')} AS actual_spend"),
            expr(
                f"{sum_spend('period > 0')} / greatest(sum(amounts * INT(period > 0)), 1) AS mean"
            ),
            expr(f"try_divide({weighted_count}, {total_weight}) AS pace"),
            datediff("cut_off", last_txn_date).alias("recency_days"),
        )
        .filter("recency_days IS NOT NULL")
        .withColumn("missed", expr(f"pace * recency_days / {HORIZON_DAYS}"))
        .withColumns(
            {
                "baseline": expr("round(pace * mean, 2)"),
                "group": expr(_GROUP_EXPRESSION),
            }
        )
    )


def _fit_group_factors(examples: DataFrame) -> DataFrame:
    """Compute the median actual-to-baseline ratio per `group`, weighted by absolute baseline."""
    ratio_sql = f"round(greatest(least(actual_spend / baseline, {_MAX_FACTOR}), 0), 2) AS factor"
    group_window = Window.partitionBy("group")
    return (
        examples.filter("baseline != 0")
        .groupBy("group", expr(ratio_sql))
        .agg(exact_sum("abs(baseline)").alias("weight"))
        .withColumn("below", F.sum("weight").over(group_window.orderBy("factor")))
        .withColumn("half", F.max("below").over(group_window) / 2)
        .filter("below >= half")
        .groupBy("group")
        .agg(F.min("factor").alias("factor"))
    )
