"""Tests that feature-based plans derive window parallelism from the history size rather than the session config."""

import pytest

from tillwatch import sizing
from tillwatch.operators import trailing
from tillwatch.plans import anomalies, charts, evaluation, inputs, risk, training

PLANS = [
    anomalies.cluster_profile,
    evaluation.anomaly_cutoff_comparison,
    charts.anomaly_score_density,
    charts.anomaly_score_histogram,
    anomalies.anomaly_view,
    training.choose_cluster_count,
    evaluation.fraud_auc_by_store_approx,
    charts.fraud_probability_density,
    training.train_anomaly_model,
    training.train_fraud_model,
    charts.fraud_probability_histogram,
    training.refine_anomaly_model,
    risk.risk_quadrant_counts,
]


@pytest.mark.parametrize("plan", PLANS)
def test_window_task_count_scales_with_row_count(spark, data_dir, monkeypatch, plan):
    window_inputs = []
    original_window_totals = trailing._window_totals
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(
        trailing,
        "_window_totals",
        lambda *args: window_inputs.append(args[0]) or original_window_totals(*args),
    )
    plan(spark, data_dir)
    assert window_inputs and all(
        300 * df.rdd.getNumPartitions() >= inputs.read_history(spark, data_dir).count()
        for df in window_inputs
    )
