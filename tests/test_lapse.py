from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy
import pytest
from pyspark.sql.functions import col

from tellerlens.models import lapse
from tellerlens.queries import modelling, records_sql
from tellerlens.queries.extract import Extract
from tests.support import assert_same_rows, run_sql

LAPSE_TRAIN_AT = date(2023, 10, 1)
LAPSE_SCORE_AT = date(2024, 1, 1)


def brute_force_examples(data_dir, cutoff_date):
    history = defaultdict(list)
    for customer_id, txn_time, amount in run_sql(
        records_sql.TRANSACTION_FEATURES, data_dir
    )[1]:
        history[customer_id].append(((txn_time.date() - cutoff_date).days, amount))
    for customer_id, rows in history.items():
        past_offsets = [day_offset for day_offset, _ in rows if day_offset < 0]
        amounts = [
            amount
            for day_offset, amount in rows
            if day_offset < 0 and amount is not None
        ]
        lapsed = not any(0 <= day_offset < 90 for day_offset, _ in rows)
        if past_offsets:
            yield customer_id, -max(past_offsets), len(past_offsets), (
                sum(amounts) if amounts else None
            ), int(lapsed)


def compute_roc_auc(rows, score_col):
    lapsed, retained = (
        numpy.array([row[score_col] for row in rows if row.lapsed == n]) for n in (1, 0)
    )
    return (numpy.sign(lapsed[:, None] - retained[None]).mean() + 1) / 2


@pytest.fixture(scope="module")
def scored(spark, sample_bank):
    return modelling.lapse_risk_model(spark, sample_bank).collect()


def test_features_and_labels_match_brute_force(spark, sample_bank, messy_bank, scored):
    messy_scored = modelling.lapse_risk_model(spark, messy_bank).collect()
    for data_dir, rows in [(sample_bank, scored), (messy_bank, messy_scored)]:
        examples = [row[:-1] for row in rows]
        assert_same_rows(examples, brute_force_examples(data_dir, LAPSE_SCORE_AT))
        assert all(0 <= row.risk <= 1 for row in rows)


def test_model_beats_baselines_on_holdout(sample_bank, scored):
    training_examples = brute_force_examples(sample_bank, LAPSE_TRAIN_AT)
    base_rate = numpy.mean([lapsed for *_, lapsed in training_examples])
    squared_error = sum((row.risk - row.lapsed) ** 2 for row in scored)
    assert squared_error < sum((base_rate - row.lapsed) ** 2 for row in scored)
    assert compute_roc_auc(scored, "risk") >= compute_roc_auc(scored, "recency_days")


def test_quality_report(spark, sample_bank, scored):
    risks, labels = numpy.array([(row.risk, row.lapsed) for row in scored]).T
    expected = (
        len(scored),
        labels.mean(),
        risks.mean(),
        ((risks - labels) ** 2).mean(),
        compute_roc_auc(scored, "risk"),
        compute_roc_auc(scored, "recency_days"),
    )
    report = modelling.lapse_model_quality(spark, sample_bank).first()
    assert tuple(report) == pytest.approx(expected)


def test_future_data_does_not_leak_into_predictions(spark, sample_bank, scored):
    data = Extract(spark, sample_bank)
    history_df = data.transactions.filter(col("txn_time") < datetime(2024, 1, 1))
    risk_df = lapse.predict_lapse_risk(
        history_df, data.accounts, LAPSE_TRAIN_AT, LAPSE_SCORE_AT
    )
    expected = {row.customerId: row.risk for row in scored}
    assert dict(risk_df.select("customerId", "risk").collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_risk_defaults_to_one_half_without_training_data(spark, small_bank):
    data = Extract(spark, small_bank)
    risk_df = lapse.predict_lapse_risk(
        data.transactions, data.accounts, date(2023, 1, 1), date(2024, 3, 1)
    )
    assert {row.risk for row in risk_df.collect()} == {0.5}


def test_rejects_overlapping_training_and_scoring_windows(spark, small_bank):
    data = Extract(spark, small_bank)
    train_cutoff = LAPSE_SCORE_AT - timedelta(days=89)
    with pytest.raises(ValueError, match="must be known"):
        lapse.predict_lapse_risk(
            data.transactions, data.accounts, train_cutoff, LAPSE_SCORE_AT
        )
