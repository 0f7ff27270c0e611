"""Test streaming jobs over multiple micro-batches, with a simulated crash and restart after a batch is written."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    make_data_dir,
    make_message,
    run_cases_concurrently,
    run_sql,
    collect_sorted_tuples,
    write_csv_exports,
)
from tillwatch.jobs.upserts import FeatureTable
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.operators.scoring import RiskScorer
from tillwatch.plans import live
from tillwatch.plans.sql import read_statement, expand_subqueries
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.learning import Evidence, learn
from tillwatch.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_thirds(table: pa.Table, *sort_columns: str) -> list[pa.Table]:
    size = len(table) // 3 + 1
    return [
        table.sort_by([(column, "ascending") for column in sort_columns]).slice(
            size * i, size
        )
        for i in range(3)
    ]


def simulate_crash_before_commit(warehouse_dir: Path) -> None:
    """Delete the first batch's checkpoint commit to simulate a crash between the write and the commit."""
    (commits_dir,) = warehouse_dir.glob("_checkpoints/*/commits")
    for name in "0", ".0.crc":
        (commits_dir / name).unlink()


def run_with_crash_recovery(
    spark, job_name: str, base_dir: Path, tables: dict[str, pa.Table]
):
    """Run, crash and restart a job on three feed files in arrival order and three review files out of order."""
    namespace = f"test_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark, namespace, str(base_dir / "warehouse"), partition_days=30, key_buckets=2
    )
    feed_batches = split_into_thirds(
        tables["transaction_feed"], "received_at", "feed_id"
    )
    review_batches = split_into_thirds(tables["alert_reviews"], "reviewed_at")[::-1]
    landing_dir = make_data_dir(
        base_dir,
        **{
            **tables,
            "transaction_feed": feed_batches[0],
            "alert_reviews": review_batches[1],
        },
    )
    getattr(live, job_name)(spark, landing_dir, warehouse, ONE_FILE_PER_BATCH)
    simulate_crash_before_commit(base_dir / "warehouse")
    for messages, reviews in zip(feed_batches[1:], review_batches[::2]):
        append_table_file(landing_dir, "transaction_feed", messages)
        append_table_file(landing_dir, "alert_reviews", reviews)
    return (
        getattr(live, job_name)(spark, landing_dir, warehouse, ONE_FILE_PER_BATCH),
        warehouse,
    )


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("live")
    tables = awkward.build_tables()
    return run_cases_concurrently(
        request,
        lambda name: run_with_crash_recovery(spark, name, base_dir / name, tables),
    )


@pytest.mark.parametrize("name", ["stream_dedupe_feed"])
def test_deduplicates_transactions_and_retains_null_id_messages(runs, data_dir, name):
    result_df, warehouse = runs[name].result()
    assert_same_rows(result_df, run_sql(read_statement(name), data_dir))
    null_id_messages = run_sql(
        "FROM transaction_feed WHERE transaction_id IS NULL", data_dir
    )
    assert_same_rows(
        warehouse.read("messages_without_id").drop("batch_id"), null_id_messages
    )


@pytest.mark.parametrize("name", ["stream_defect_alerts"])
def test_defect_alerts_are_emitted_exactly_once(runs, data_dir, name):
    result_df, warehouse = runs[name].result()
    expected = run_sql(read_statement(name), data_dir)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        warehouse.read("defect_alerts").drop("batch_id"),
        expected.drop_columns("damaged_returns"),
    )
    assert collect_sorted_tuples(
        result_df.where("product_id = 4"), "damaged_limit", "feed_id", "damaged_returns"
    ) == [(4.0, -24, 6)]


def test_recovers_from_crash_between_table_writes_with_weekly_partitions(
    spark, data_dir, warehouse, monkeypatch
):
    def merge_and_fail(*args):
        original_merge(*args)
        raise OSError("the machine went away")

    original_merge = FeatureTable.merge
    weekly_warehouse = replace(warehouse, partition_days=7)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(FeatureTable, "merge", merge_and_fail)
        live.monitor_risk_job(spark, data_dir, weekly_warehouse)
    assert_same_rows(
        live.monitor_risk_job(spark, data_dir, weekly_warehouse),
        run_sql(read_statement("monitor_risk_job"), data_dir),
    )


def test_interval_trigger_keeps_running_and_processes_new_files(
    spark, warehouse, tmp_path
):
    def wait_for_commit(batch_id: int) -> None:
        commit_path = (
            tmp_path / f"warehouse/_checkpoints/first_messages/commits/{batch_id}"
        )
        deadline = time.time() + 120
        while not commit_path.exists():
            assert not job.done() and time.time() < deadline
            time.sleep(0.1)

    landing_dir = make_data_dir(
        tmp_path, transaction_feed=[make_message(1, at(hours=1))]
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            live.stream_dedupe_feed,
            spark,
            landing_dir,
            warehouse,
            Pace(interval="200 milliseconds"),
        )
        try:
            wait_for_commit(0)
            duplicate_and_new_messages = [
                make_message(2, at(days=400), transaction_id="M1"),
                make_message(3, at(days=400)),
            ]
            append_table_file(
                landing_dir, "transaction_feed", duplicate_and_new_messages
            )
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(job.result(), "feed_id") == [(1,), (3,)]


def test_landing_files_are_loaded_exactly_once(spark, data_dir, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    line_count = write_csv_exports(data_dir, landing_dir, "file_name >= 'f'")
    live.stream_load_csv(spark, str(landing_dir), warehouse)
    simulate_crash_before_commit(tmp_path / "warehouse")
    line_count += write_csv_exports(data_dir, landing_dir, "file_name < 'f'")
    loaded_df = live.stream_load_csv(spark, str(landing_dir), warehouse)

    expected = run_sql(
        expand_subqueries(
            "SELECT * EXCLUDE (line_no, is_good) FROM $parsed_lines WHERE is_good"
        ),
        data_dir,
    )
    assert_same_rows(loaded_df, expected)
    assert warehouse.read("rejected_lines").count() == line_count - expected.num_rows


def test_online_learning_adapts_to_new_fraud_pattern(spark, warehouse, tmp_path):
    tables = awkward.build_tables()
    feed = tables["transaction_feed"]
    labels = [
        int(category == "Toys") for category in feed["product_category"].to_pylist()
    ]
    tables["transaction_feed"] = feed.drop_columns("fraud_flag").append_column(
        "fraud_flag", pa.array(labels, "int32")
    )
    result_df, _ = run_with_crash_recovery(
        spark, "stream_model_refresh", tmp_path, tables
    )

    assert collect_sorted_tuples(
        result_df.select("model_version", "latest_version").distinct()
    ) == [(0, 3), (1, 3), (2, 3)]
    scores = result_df.toArrow().to_pandas().set_index("feed_id")
    baseline_sql = expand_subqueries(
        "WITH messages AS $first_messages FROM $scored_messages"
    )
    baseline_scores = (
        run_sql(baseline_sql, str(tmp_path)).to_pandas().set_index("feed_id")
    )
    assert sorted(scores.index) == sorted(baseline_scores.index)

    first_batch = scores.query("model_version == 0")
    last_batch = scores.query("model_version == 2")
    assert first_batch["fraud_prob"].tolist() == pytest.approx(
        baseline_scores["fraud_prob"][first_batch.index].tolist()
    )
    last_batch_baseline = baseline_scores.loc[last_batch.index]
    loss, baseline_loss = (
        brute_force.log_loss(last_batch["fraud_flag"], pdf["fraud_prob"])
        for pdf in (last_batch, last_batch_baseline)
    )
    assert loss < 0.9 * baseline_loss
    assert (last_batch["anomaly_score"] ** 2).sum() < (
        last_batch_baseline["anomaly_score"] ** 2
    ).sum()


def test_out_of_order_messages_are_reported_and_state_store_excludes_payloads(
    spark, warehouse, tmp_path, caplog
):
    landing_dir = make_data_dir(
        tmp_path,
        transaction_feed=[make_message(2, at(hours=2)), make_message(3, at(hours=3))],
    )
    late_batch = [
        make_message(1, at(hours=1), transaction_id="M2"),
        make_message(4, at(hours=4), transaction_id="M3"),
    ]
    append_table_file(landing_dir, "transaction_feed", late_batch)
    assert collect_sorted_tuples(
        live.stream_dedupe_feed(spark, landing_dir, warehouse, ONE_FILE_PER_BATCH),
        "feed_id",
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(
        warehouse.read("first_messages_out_of_order"), "feed_id"
    ) == [(1,)]
    assert "1 messages of batch 1 came out of order" in caplog.text
    state_df = spark.read.format("statestore").load(
        f"{warehouse.location}/_checkpoints/first_messages"
    )
    assert "string" not in state_df.schema["value"].simpleString()


def test_single_outlier_batch_does_not_override_prior_training(spark):
    def make_batch(amount: float, frauds_per_ten_rows: int):
        columns = (
            f"{amount}D AS transaction_amount",
            "'' AS return_reason",
            f"int(id % 10 < {frauds_per_ten_rows}) AS label",
        )
        return [spark.range(200_000).selectExpr(*columns)] * 2

    def get_fraud_rate_and_centroid(scorer: RiskScorer) -> tuple[float, float]:
        return (
            brute_force.sigmoid(scorer.fraud_model.weights[0]),
            scorer.anomaly_model.coordinates[0, 0],
        )

    fraud_model = FraudModel.from_records([("intercept", 0, 1, 0.0)])
    anomaly_model = AnomalyModel.from_records([(1, "transaction_amount", 0, 1, 0.0)])
    scorer, evidence = RiskScorer(fraud_model, anomaly_model), Evidence(as_of=0)
    for _ in range(9):
        scorer, evidence = learn(scorer, evidence, *make_batch(10, 1))
    assert get_fraud_rate_and_centroid(scorer) == pytest.approx((0.1, 10), rel=0.01)
    assert get_fraud_rate_and_centroid(
        learn(scorer, evidence, *make_batch(110, 5))[0]
    ) == pytest.approx((0.14, 20), rel=0.06)
    decayed_evidence = evidence.faded(300 * 86_400, half_life_days=30)
    assert get_fraud_rate_and_centroid(
        learn(scorer, decayed_evidence, *make_batch(110, 5))[0]
    ) == pytest.approx((0.5, 110), rel=0.02)
