"""Boundary-condition tests for each plan, checked against hand-calculated results.

The test models are simple enough to score a row by inspection: the fraud log odds are 2 for a damaged return, 0
for toys and -2 otherwise, and the anomaly score equals the amount.
"""

import math
from datetime import date

import pytest

from tests.support import (
    at,
    append_table_file,
    make_data_dir,
    make_message,
    make_review,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch.plans import alerts, defects, evaluation, live, release, risk
from tillwatch.sources.tables import DataFolder

LOW = 1 / (1 + math.exp(2))
HIGH = 1 / (1 + math.exp(-2))
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def term(name: str, **parameters) -> dict:
    return {"term": name, "center": 0.0, "spread": 1.0, **parameters}


def make_centroids(*amounts: float) -> list[dict]:
    return [
        term("transaction_amount", centroid_id=centroid_id, coordinate=amount)
        for centroid_id, amount in enumerate(amounts, 1)
    ]


def make_sale(amount: float | None = 1.0, **overrides) -> dict:
    return make_transaction(transaction_amount=amount, **overrides)


def make_damaged_return(amount: float | None = 1.0, **overrides) -> dict:
    return make_sale(amount, return_reason="Damaged", **overrides)


def date_at_offset(days: int) -> date:
    return at(days=days).date()


def close(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def folder(tmp_path):
    def write_tables(transactions=(), **tables) -> str:
        weights = {
            "intercept": -2.0,
            "return_reason=Damaged": 4.0,
            "product_category=Toys": 2.0,
        }
        tables.setdefault(
            "deployed_fraud_model",
            [term(name, weight=weight) for name, weight in weights.items()],
        )
        tables.setdefault("deployed_anomaly_model", make_centroids(0.0))
        return make_data_dir(tmp_path, retail_transactions=list(transactions), **tables)

    return write_tables


def test_defect_timeseries_and_top_product_series(spark, folder):
    data_dir = folder(
        [
            make_damaged_return(3.0, timestamp=at(days=1, microseconds=-1)),
            make_sale(-1.0, return_reason="damaged"),
            *[make_damaged_return(None, timestamp=None)] * 2,
            *[
                make_damaged_return(product_id=2, timestamp=at(days=day))
                for day in (0, 1, 1)
            ],
            *[make_damaged_return(product_id=None)] * 3,
        ]
    )
    top_product_rows = [(1, date_at_offset(0), 1, 1.0, 2), (1, None, 2, None, 2)]
    other_rows = [
        (2, date_at_offset(0), 1, 1.0, 1),
        (2, date_at_offset(1), 2, 1.0, 2),
        (None, date_at_offset(0), 3, 1.0, 3),
    ]
    assert (
        collect_sorted_tuples(defects.defect_timeseries(spark, data_dir))
        == top_product_rows + other_rows
    )
    assert (
        collect_sorted_tuples(defects.top_defect_product_series(spark, data_dir))
        == top_product_rows
    )


def test_spikes_must_strictly_exceed_threshold(spark, folder):
    # Three of 40 days have 2 damaged returns, so the threshold is 0.15 + 3 * 0.53. A constant count equals its threshold.
    baseline_sales = [make_sale(10.0, timestamp=at(days=day)) for day in range(40)]
    spikes = [
        (31, 4.0, "North"),
        (31, 4.0, None),
        (32, 13.0, "South"),
        (32, 13.0, "North"),
        *[(34, 1.0, None)] * 2,
    ]
    spike_returns = [
        make_damaged_return(amount, timestamp=at(days=day), store_location=store)
        for day, amount, store in spikes
    ]
    steady_returns = [
        make_damaged_return(float(day), product_id=2, timestamp=at(days=day))
        for day in range(12)
    ] * 2
    data_dir = folder(
        [
            *baseline_sales,
            make_sale(40.0),
            make_sale(41.0, timestamp=at(days=1)),
            *spike_returns,
            *steady_returns,
        ]
    )

    threshold = 0.15 + 3 * math.sqrt((12 - 40 * 0.15**2) / 39)
    baseline_price = (35 * 10 + 25 + 25.5 + 6 + 12 + 4) / 40
    expected_flags = [
        (1, date_at_offset(31), 2, 6.0, threshold, baseline_price),
        (1, date_at_offset(34), 2, 4.0, threshold, baseline_price),
    ]
    assert collect_sorted_tuples(defects.defect_flags(spark, data_dir)) == close(
        expected_flags
    )
    expected_episodes = [
        (1, date_at_offset(31), date_at_offset(32), 6, 4, 2, 9.0),
        (1, date_at_offset(34), date_at_offset(34), 3, 2, 0, 4.0),
    ]
    assert (
        collect_sorted_tuples(defects.defect_episodes(spark, data_dir))
        == expected_episodes
    )
    # The 30-day window before the first peak includes the 41.00 sale on day 1 but not the 40.00 sale on day 0.
    expected_ranking = [
        (1, 1, date_at_offset(31), 2, 6.0, 11.0, 6 / 11),
        (2, 2, date_at_offset(0), 2, 0.0, None, None),
    ]
    assert collect_sorted_tuples(
        defects.defect_spike_ranking(spark, data_dir)
    ) == close(expected_ranking)


def test_latest_store_threshold_takes_precedence_starting_at_valid_from(spark, folder):
    def make_setting(
        setting_id: int, store: str | None, start_day: int, score_limit: float
    ) -> dict:
        limits = {"fraud_prob_limit": 0.5, "anomaly_score_limit": score_limit}
        return {
            "setting_id": setting_id,
            "store_location": store,
            "valid_from": at(days=start_day),
            **limits,
        }

    rows = [
        make_sale(
            5.0, transaction_id="before any", timestamp=at(days=1, microseconds=-1)
        ),
        make_sale(2.5, transaction_id="at the start", timestamp=at(days=1)),
        make_sale(2.0, transaction_id="at the limit", timestamp=at(days=3)),
        make_sale(
            2.0, transaction_id="no store", timestamp=at(days=3), store_location=None
        ),
        make_sale(
            0.0, transaction_id="even odds", timestamp=None, product_category="Toys"
        ),
    ]
    settings = [
        make_setting(1, "North", 1, 9.0),
        make_setting(2, "North", 1, 2.0),
        make_setting(3, None, 2, 1.0),
    ]
    data_dir = folder(rows, alert_thresholds=settings)
    actual = collect_sorted_tuples(
        alerts.alerts_by_thresholds(spark, data_dir),
        "transaction_id",
        "setting_id",
        "anomaly_score_limit",
    )
    assert actual == [
        ("at the start", 2, 2),
        ("before any", None, 4),
        ("even odds", None, 4),
        ("no store", 3, 1),
    ]


def test_explanations_break_ties_by_name(spark, folder):
    model = [*make_centroids(0.0), term("product_id", centroid_id=1, coordinate=-2.0)]
    rows = [
        make_damaged_return(4.0, transaction_id="A", product_category="Toys"),
        make_sale(3.0, transaction_id="B"),
        make_sale(2.0),
    ]
    result_df = alerts.explain_alerts(
        spark, folder(rows, deployed_anomaly_model=model)
    ).drop("fraud_prob")
    expected = [
        ("A", 5.0, "return_reason=Damaged", 4.0, "transaction_amount", 0.64),
        ("B", 18**0.5, None, None, "product_id", 0.5),
    ]
    assert collect_sorted_tuples(result_df) == close(expected)


def test_outcome_uses_last_review_and_latency_uses_first(spark, folder):
    rows = [
        make_damaged_return(transaction_id=transaction_id)
        for transaction_id in ("A", "B", "C", None)
    ]
    rows.append(make_damaged_return(5.0, transaction_id="A", timestamp=None))
    reviews = [
        make_review(1, "A", at(hours=-2), "not_fraud"),
        make_review(3, "A", at(hours=5), "fraud"),
    ]
    reviews += [make_review(2, "A", at(hours=5), "not_fraud")]
    reviews += [
        make_review(4, "B", at(hours=7), "fraud"),
        make_review(5, "B", at(hours=8)),
    ]
    assert collect_sorted_tuples(
        alerts.alert_review_outcomes(spark, folder(rows, alert_reviews=reviews))
    ) == [
        (JANUARY, "MEDIUM", 4, 2, 1, 0, 1.0, 2.5),
        (None, "HIGH", 1, 1, 1, 0, 1.0, None),
    ]


def test_threshold_sweep_and_calibration_boundaries(spark, folder):
    rows = [
        make_sale(3.0, fraud_flag=1),
        make_sale(product_category="Toys"),
        make_damaged_return(fraud_flag=None),
        make_damaged_return(fraud_flag=1),
    ]
    data_dir = folder(rows)
    sweep = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            evaluation.alert_threshold_sweep(spark, data_dir)
        )
    }
    assert [
        sweep[thresholds] for thresholds in [(50, 2), (50, 3), (60, 3), (90, 3)]
    ] == close(
        [
            (4, 2, 1, 2 / 3, 1.0),
            (3, 1, 1, 0.5, 0.5),
            (2, 1, 0, 1.0, 0.5),
            (0, 0, 0, None, 0.0),
        ]
    )
    bands = collect_sorted_tuples(
        evaluation.fraud_model_calibration(spark, data_dir),
        "band",
        "labeled",
        "frauds",
        "excess_sigmas",
    )
    assert bands == close([(1, 1, 1, math.e), (5, 1, 0, -1.0), (8, 1, 1, 1 / math.e)])


def test_anomaly_type_detection_deduplicates_audited_cases(spark, folder):
    rows = [
        make_damaged_return(transaction_id="both"),
        make_sale(3.5, transaction_id="both"),
        make_sale(3.0, transaction_id="missed"),
    ]
    cases = [
        ("both", "X"),
        ("both", "X"),
        ("missed", "X"),
        ("gone", "X"),
        (None, "X"),
        ("gone", None),
    ]
    audits = [
        make_transaction(transaction_id=transaction_id, anomaly_type=anomaly_type)
        for transaction_id, anomaly_type in cases
    ]
    actual = collect_sorted_tuples(
        evaluation.anomaly_type_detection(
            spark, folder(rows, labeled_transactions=audits)
        )
    )
    assert actual == [("X", 3, 1, 0, 0, 1, 1, 0.5), (None, 1, 0, 0, 0, 0, 1, None)]


def test_trends_use_calendar_intervals(spark, folder):
    rows = [
        make_sale(amount, timestamp=at(days=day))
        for day, amount in [(0, 1.0), (6, 2.0), (7, 4.0), (60, 1.0)]
    ]
    data_dir = folder(
        [
            *rows,
            make_damaged_return(4.5, timestamp=at(days=7), fraud_flag=1),
            make_sale(timestamp=None),
        ]
    )
    assert collect_sorted_tuples(risk.risk_trend(spark, data_dir)) == [
        (date_at_offset(0), "LOW", 1, 1.0, 1),
        (date_at_offset(6), "LOW", 1, 1.0, 2),
        (date_at_offset(7), "HIGH", 1, 0.5, 1),
        (date_at_offset(7), "LOW", 1, 0.5, 2),
        (date_at_offset(60), "LOW", 1, 1.0, 1),
    ]
    expected_monthly = [
        (JANUARY, "Home", 4, (3 * LOW + HIGH) / 4, 3.0, 0.25, None),
        (MARCH, "Home", 1, LOW, 1.0, 0.0, None),
    ]
    assert collect_sorted_tuples(
        risk.score_trend_by_category(spark, data_dir)
    ) == close(expected_monthly)


def test_return_losses_aggregate_at_every_grouping_level(spark, folder):
    null_keys = {"store_location": None, "timestamp": None}
    rows = [
        make_damaged_return(3.0, fraud_flag=1),
        make_sale(4.0, return_reason="Other", fraud_flag=1, **null_keys),
    ]
    rows += [
        make_damaged_return(0.0),
        make_damaged_return(-5.0),
        make_sale(9.0, fraud_flag=1),
        make_sale(9.0, return_reason=None),
    ]
    caught = (1, 3.0, 3 * HIGH, 3.0, 0.0)
    missed = (1, 4.0, 4 * LOW, 0.0, 4.0)
    assert collect_sorted_tuples(risk.return_loss_report(spark, folder(rows))) == close(
        [
            ("month", None, JANUARY, *caught),
            ("month", None, None, *missed),
            ("store", "North", None, *caught),
            ("store", None, None, *missed),
            ("store_month", "North", JANUARY, *caught),
            ("store_month", None, None, *missed),
            ("total", None, None, 2, 7.0, 3 * HIGH + 4 * LOW, 3.0, 4.0),
        ]
    )


def test_drift_bins_by_baseline_deciles(spark, folder):
    history = [
        make_sale(float(amount), transaction_id=f"T{amount}") for amount in range(1, 11)
    ]
    feed = [
        make_message(i, at(), transaction_amount=amount)
        for i, amount in enumerate([1.0, 1.0000004, 99.0, None])
    ]
    drift_df = release.monitor_input_drift(
        spark, folder(history, transaction_feed=feed)
    )
    actual = {row[0]: row[1:] for row in collect_sorted_tuples(drift_df)}
    bin_shares = [
        (baseline / 15.5, current / 9.5)
        for baseline, current in [(1.5, 2.5), *[(1.5, 0.5)] * 8, (1.5, 1.5), (0.5, 1.5)]
    ]
    expected_psi = sum(
        (current - baseline) * math.log(current / baseline)
        for baseline, current in bin_shares
    )
    assert actual["transaction_amount"] == (
        10,
        4,
        0,
        1,
        11,
        pytest.approx(expected_psi),
    )
    assert actual["store_location"] == (10, 4, 0, 0, 1, pytest.approx(0))


def test_compares_two_saved_anomaly_models(spark, folder, tmp_path):
    rows = [
        make_sale(amount, transaction_id=f"T{amount}")
        for amount in (0.0, 5.0, 12.0, 50.0)
    ]
    feed = [make_message(1, at(), transaction_id="T50.0", transaction_amount=20.0)]
    data_dir = folder(
        rows,
        transaction_feed=feed,
        deployed_anomaly_model=make_centroids(0.0, 20.0, 99.0),
    )
    append_table_file(
        tmp_path / "next", "deployed_anomaly_model", make_centroids(4.5, 4.5)
    )
    comparison_df = release.compare_anomaly_models(
        spark, data_dir, refined="next/deployed_anomaly_model"
    )
    expected = [
        ("deployed", 4, 89 / 4, 6.5 / 20, 2, 0, 0, 0),
        ("refined", 4, 317 / 4, None, 3, 2, 1, 2),
    ]
    assert collect_sorted_tuples(comparison_df) == close(expected)


@pytest.mark.parametrize(
    ("fraud_in_feed", "winner"),
    [("South", "candidate"), ("Toys", "deployed"), (None, "deployed")],
)
def test_promotes_better_classifier(spark, folder, warehouse, fraud_in_feed, winner):
    # The only South sale is labeled as fraud by its review, not by its fraud_flag.
    history = [
        make_sale(transaction_id="A"),
        make_sale(transaction_id="B", store_location="South"),
    ]
    segments = (
        {"South": {"store_location": "South"}, "Toys": {"product_category": "Toys"}}
        if fraud_in_feed
        else {}
    )
    feed = [
        make_message(
            i, at(), fraud_flag=int(segment == fraud_in_feed), **segments[segment]
        )
        for i, segment in enumerate(segments)
    ]
    data_dir = folder(
        history,
        transaction_feed=feed,
        alert_reviews=[make_review(1, "B", at(), "fraud")],
    )
    result_df = release.promote_fraud_model(spark, data_dir, warehouse)

    expected = [(name, len(feed), name == winner) for name in ("candidate", "deployed")]
    assert (
        collect_sorted_tuples(result_df, "model_name", "labeled_rows", "in_service")
        == expected
    )
    assert collect_sorted_tuples(
        warehouse.read("fraud_model_in_service")
    ) == collect_sorted_tuples(warehouse.read(f"{winner}_fraud_model"))
    candidate_folder = DataFolder(
        data_dir, fraud_model=warehouse.path("candidate_fraud_model")
    )
    assert collect_sorted_tuples(
        evaluation.evaluate_fraud_model(spark, candidate_folder), "accuracy"
    ) == [(0.5,)]


def test_daily_window_closes_exactly_48_hours_after_day_end(spark, folder):
    feed = [
        make_message(1, at(hours=72, microseconds=-1), return_reason="Damaged"),
        make_message(2, at(hours=72)),
    ]
    feed += [
        make_message(3, at(hours=72), transaction_id="M1"),
        make_message(4, at(days=9), product_id=None),
    ]
    feed += [make_message(5, at(), timestamp=None)]
    actual = collect_sorted_tuples(
        live.stream_defect_counts(spark, folder(transaction_feed=feed))
    )
    assert actual == [
        (1, date_at_offset(0), 1, 10.0, 1, 1),
        (None, date_at_offset(0), 0, None, 0, 1),
    ]


def test_late_return_merges_bursts_without_rewriting_older_partitions(
    spark, folder, warehouse, tmp_path
):
    def make_returns(*hours: float) -> list[dict]:
        return [
            make_message(
                int(hour), at(days=200), timestamp=at(hours=hour), return_reason="Other"
            )
            for hour in hours
        ]

    data_dir = folder(
        transaction_feed=make_returns(0, 1, 2, 3, 27.001, 2400, 2424, 2472, 2496)
    )
    assert (
        collect_sorted_tuples(live.stream_return_bursts(spark, data_dir, warehouse))
        == []
    )
    oldest_partition = min((tmp_path / "warehouse/return_bursts").glob("period*"))
    files_before = sorted(oldest_partition.iterdir())
    append_table_file(data_dir, "transaction_feed", make_returns(2448))
    actual = collect_sorted_tuples(
        live.stream_return_bursts(spark, data_dir, warehouse)
    )
    assert actual == [(1, "North", at(hours=2400), at(hours=2496), 5, 50.0)]
    assert sorted(oldest_partition.iterdir()) == files_before


def test_review_answers_alert_within_0_to_72_hours_inclusive(spark, folder):
    review_times = [
        at(microseconds=-1),
        at(),
        at(hours=72),
        at(hours=72, microseconds=1),
    ]
    feed = [make_message(i, at()) for i in range(4)] + [
        make_message(4, at(), transaction_amount=4.0)
    ]
    reviews = [
        make_review(i, f"M{i}", reviewed_at)
        for i, reviewed_at in enumerate(review_times)
    ]
    result_df = live.stream_overdue_alerts(
        spark, folder(transaction_feed=feed, alert_reviews=reviews)
    )
    expected = [
        ("M0", None, True),
        ("M1", review_times[1], False),
        ("M2", review_times[2], False),
        ("M3", None, True),
    ]
    assert (
        collect_sorted_tuples(result_df, "transaction_id", "answered_at", "overdue")
        == expected
    )


def test_products_with_equal_risk_share_rank(spark, folder):
    product_amounts = [(1, 3.0), (1, 3.5), (2, 9.0), (2, 1.0), (3, 1.0)]
    feed = [
        make_message(i, at(), product_id=product_id, transaction_amount=amount)
        for i, (product_id, amount) in enumerate(product_amounts)
    ]
    result_df = live.stream_product_risk(spark, folder(transaction_feed=feed))
    expected = [(1, 1, 3.5, 1), (2, 1, 9.0, 1), (3, 0, 1.0, 3)]
    assert (
        collect_sorted_tuples(
            result_df, "product_id", "flagged_txns", "max_anomaly_score", "risk_rank"
        )
        == expected
    )


def test_feed_health_reports_inactive_stores_with_zero_messages(spark, folder):
    arrivals = [("Busy", 0)] * 10 + [("Quiet", 0)] * 9 + [("New", 24)]
    feed = [
        make_message(i, at(hours=hour), store_location=store)
        for i, (store, hour) in enumerate(arrivals)
    ]
    health_df = live.stream_feed_health(spark, folder(transaction_feed=feed))
    actual = collect_sorted_tuples(
        health_df, "hour", "store_location", "messages", "usual_messages", "is_failing"
    )
    assert len(actual) == 25 + 25 + 1
    assert [row[1:] for row in actual[-3:]] == [
        ("Busy", 0, 10, True),
        ("New", 1, None, False),
        ("Quiet", 0, 9, False),
    ]
