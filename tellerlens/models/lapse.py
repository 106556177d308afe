"""Lapse (churn) risk: the probability that a customer makes no transaction in the coming months."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    every,
    expr,
    isnotnull,
    lit,
    when,
)

from tellerlens.functions.dates import utc_date
from tellerlens.functions.quoting import double_literal
from tellerlens.models.features import (
    HAS_FINITE_SPEND,
    repartition_for_training,
    with_feature_vector,
)
from tellerlens.operators.activity import (
    MEASURES,
    merge_aggregates,
    per_transaction,
    roll_up,
)
from tellerlens.operators.enrichment import owned
from tellerlens.operators.kpis import RFM_MEASURES, rfm_columns
from tellerlens.operators.rows import filter_not_null
from tellerlens.runtime import materialize

HORIZON_DAYS = 90

# Features as SQL expressions over the customer measures. Log transforms limit the influence of
# outliers such as a very large account or a misdated transaction.
_FEATURE_EXPRESSIONS = {
    "log_recency": "log1p(recency_days)",
    "log_long_silence": "greatest(log(recency_days / 30), 0D)",
    "log_frequency": "log(frequency)",
    "log_monetary": f"IF({HAS_FINITE_SPEND}, signum(monetary) * log1p(abs(monetary)), 0D)",
    "no_monetary": f"IF({HAS_FINITE_SPEND}, 0D, 1D)",
}
_REGULARIZATION = 0.001


def predict_lapse_risk(
    transactions: DataFrame,
    accounts: DataFrame,
    train_date: date,
    score_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train on lapses after `train_date` and predict each customer's `risk` as of `score_date`.

    Predictions use only data from before `score_date`. `lapsed` is the observed outcome, and is
    valid only if the transactions cover `horizon_days` beyond that date.
    """
    horizon = timedelta(days=horizon_days)
    if train_date + horizon > score_date:
        raise ValueError("The training outcome must be known by the day of scoring.")
    period_ends = [train_date, train_date + horizon, score_date, score_date + horizon]
    periods = materialize(
        _aggregate_customer_periods(transactions, accounts, period_ends)
    )
    risk = _fit_risk_model(_build_examples(periods, train_date, horizon))
    return _build_examples(periods, score_date, horizon).withColumn("risk", risk)


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating `risk` against `lapsed`, with a recency baseline."""
    label_range = predictions.agg(F.min("lapsed"), F.max("lapsed")).first()

    def compute_roc_auc(score_col: str) -> Column:
        if label_range[0] == label_range[1]:
            return lit(None).cast("double")
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="lapsed"
        )
        scores_df = predictions.selectExpr(f"DOUBLE({score_col}) AS score", "lapsed")
        return lit(evaluator.setNumBins(0).evaluate(scores_df))

    return predictions.agg(
        count("*").alias("customers"),
        avg("lapsed").alias("lapse_rate"),
        avg("risk").alias("mean_risk"),
        expr("avg(pow(risk - lapsed, 2))").alias("mean_squared_error"),
        compute_roc_auc("risk").alias("roc_auc"),
        compute_roc_auc("recency_days").alias("recency_roc_auc"),
    )


def _aggregate_customer_periods(
    transactions: DataFrame, accounts: DataFrame, period_ends: list[date]
) -> DataFrame:
    """Aggregate customer activity between consecutive `period_ends`, so history is scanned once."""
    activity = per_transaction(transactions, owned(accounts), "customerId")
    period_end = coalesce(*(when(col("day") < end, end) for end in period_ends))
    dated = activity.withColumn("day", utc_date("txn_time")).withColumn(
        "period_end", period_end
    )
    return roll_up(filter_not_null(dated, "period_end"), "customerId", "period_end")


def _build_examples(periods: DataFrame, cutoff: date, horizon: timedelta) -> DataFrame:
    """Return RFM measures as of `cutoff` and the `lapsed` label for customers seen before then."""
    is_before_cutoff = col("period_end") <= cutoff
    return (
        periods.filter(col("period_end") <= cutoff + horizon)
        .withColumns({name: when(is_before_cutoff, col(name)) for name in MEASURES})
        .groupBy("customerId")
        .agg(*merge_aggregates(), every(is_before_cutoff).cast("int").alias("lapsed"))
        .filter(isnotnull("transactions"))
        .select("customerId", *rfm_columns(cutoff), "lapsed")
        .select("customerId", *RFM_MEASURES, "lapsed")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the risk as an expression over the customer measures."""
    num_customers, num_lapsed = examples.selectExpr(
        "count(*)", "count_if(lapsed = 1)"
    ).first()
    if num_lapsed in (0, num_customers):
        # A single class cannot train a classifier. Laplace smoothing avoids predicting 0 or 1.
        return lit((num_lapsed + 1) / (num_customers + 2))
    features_df = examples.selectExpr(
        "customerId",
        "lapsed",
        *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()),
    )
    model = LogisticRegression(labelCol="lapsed", regParam=_REGULARIZATION).fit(
        with_feature_vector(
            repartition_for_training(features_df, num_customers),
            list(_FEATURE_EXPRESSIONS),
        )
    )
    terms = (
        f"{double_literal(weight)} * {sql}"
        for weight, sql in zip(
            model.coefficients.toArray(), _FEATURE_EXPRESSIONS.values()
        )
    )
    return expr(
        f"1 / (1 + exp(-({double_literal(model.intercept)} + {' + '.join(terms)})))"
    )
