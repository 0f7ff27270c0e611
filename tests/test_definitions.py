"""Check every plan with an exact result against its SQL definition. Streaming plans are tested separately."""

from importlib.resources import files

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_cases_concurrently,
    run_sql,
)
from tillwatch.cli import PLANS
from tillwatch.plans import live, sql

SQL_DEFINITION_NAMES = {
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
}
BATCH_PLANS = sorted(name for name in SQL_DEFINITION_NAMES if not hasattr(live, name))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_cases_concurrently(
        request, lambda name: PLANS[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def results_without_rows(request, spark, empty_dir):
    return run_cases_concurrently(
        request, lambda name: PLANS[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", BATCH_PLANS)
def test_plan_matches_sql_definition(results, data_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(sql.read_statement(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_sweep",
        "anomaly_cutoff_comparison",
        "anomaly_score_histogram",
        "cluster_profile",
        "evaluate_fraud_model",
        "mark_alerts_reviewed",
        "monitor_input_drift",
        "monitor_risk_job",
        "return_loss_report",
        "risk_quadrant_counts",
        "stream_defect_alerts",
        "stream_overdue_alerts",
        "validate_transactions",
    ],
)
def test_plan_matches_sql_definition_on_empty_input(
    results_without_rows, empty_dir, name
):
    assert_same_rows(
        results_without_rows[name].result(),
        run_sql(sql.read_statement(name), empty_dir),
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("store_risk", lambda row: (-row["avg_fraud_prob"], -row["avg_anomaly_score"])),
        ("suspicious_returns_by_product_store", lambda row: -row["suspicious_returns"]),
        (
            "defect_timeseries",
            lambda row: [
                (row[key] is not None, row[key]) for key in ("product_id", "date")
            ],
        ),
    ],
)
def test_ranked_views_are_sorted(spark, data_dir, name, key):
    rows = collect_dicts(PLANS[name](spark, data_dir))
    assert rows == sorted(rows, key=key)
