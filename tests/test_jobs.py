import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    make_transaction,
    collect_sorted_tuples,
    write_csv_exports,
)
from tillwatch.functions.risk import probability_of_fraud
from tillwatch.jobs import risk
from tillwatch.jobs.alert_table import AlertTable
from tillwatch.jobs.steps import run_history
from tillwatch.jobs.upserts import FeatureTable, merge_into_transactions
from tillwatch.operators.risk_views import rank_stores, store_totals
from tillwatch.plans import inputs
from tillwatch.plans.ingest import load_transactions
from tillwatch.plans.scoring import (
    hybrid_detection,
    hybrid_rows_with_probability,
    run_risk_job,
)
from tillwatch.plans.sql import read_statement, expand_subqueries
from tillwatch.schemas import SCORES_SCHEMA, TRANSACTION_COLUMNS, WINDOW_FEATURES
from tillwatch.sources.tables import read_table

VALID_LINES_SQL = (
    "SELECT * EXCLUDE (file_name, line_no, is_good) FROM $parsed_lines WHERE is_good"
)


def test_second_load_is_noop_and_every_line_is_loaded_or_rejected(
    spark, data_dir, warehouse, tmp_path, caplog
):
    line_count = write_csv_exports(data_dir, tmp_path / "csv")
    load_transactions(spark, str(tmp_path / "csv"), warehouse)
    (tmp_path / "csv" / "later.csv").write_text(
        f"{awkward.HEADER}\n{awkward.VALID_LINES[0]}\n"
    )
    with caplog.at_level(logging.INFO, "tillwatch"):
        loaded_df = load_transactions(spark, str(tmp_path / "csv"), warehouse)

    expected = run_sql(expand_subqueries(VALID_LINES_SQL), data_dir)
    assert_same_rows(loaded_df, expected)
    assert warehouse.read("rejected_lines").count() == line_count - expected.num_rows
    assert f"{expected.num_rows} rows, 9 columns" in caplog.text


def test_schema_inference_accepts_other_column_orders_and_formats(
    spark, warehouse, tmp_path
):
    header = ",".join(["items", *reversed(TRANSACTION_COLUMNS)])
    (tmp_path / "export.csv").write_text(
        f"{header}\n3,0,2024-01-01T00:00:00,No Return,1e1,North,Home,Kettle,1,007\n"
    )
    loaded_df = load_transactions(
        spark, str(tmp_path / "export.csv"), warehouse, infer_schema=True
    )
    assert collect_dicts(loaded_df) == [make_transaction(transaction_id="007", items=3)]


def test_risk_job_stops_on_failure_and_completes_on_rerun(
    spark, data_dir, warehouse, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("the machine went away")

    write_csv_exports(data_dir, tmp_path / "csv")
    job_args = spark, str(tmp_path / "csv"), warehouse, str(tmp_path / "report")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(risk, "fit_anomaly_model", fail)
        run_risk_job(*job_args)
    assert not warehouse.exists("kmeans_scored")
    hybrid_df = run_risk_job(*job_args)

    features_sql = f"WITH transactions AS ({VALID_LINES_SQL}) SELECT * EXCLUDE second FROM $window_features"
    expected = run_sql(expand_subqueries(features_sql), data_dir)
    assert_same_rows(hybrid_df.select(*TRANSACTION_COLUMNS, *WINDOW_FEATURES), expected)

    run_history_df = run_history(warehouse)
    assert collect_sorted_tuples(run_history_df, "run_no", "step_no") == [
        (1, i) for i in range(1, 7)
    ] + [(2, i) for i in range(1, 10)]
    assert collect_sorted_tuples(
        run_history_df.where("status = 'FAILED'"), "run_no", "step_name"
    ) == [(1, "train_kmeans")]
    assert collect_sorted_tuples(
        run_history_df.where("reused"), "run_no", "step_name"
    ) == [(2, "dataset"), (2, "load")]
    assert (
        collect_sorted_tuples(run_history_df.dropna(), "table_rows")
        == [(expected.num_rows,)] * 6
    )

    hybrid_pdf = hybrid_df.toArrow().to_pandas()
    labeled_pdf = hybrid_pdf.query("fraud_flag in (0, 1)")
    labels = labeled_pdf["fraud_flag"]
    reference_loss = brute_force.log_loss(
        labels, brute_force.fit_reference_classifier(labeled_pdf, labels)(labeled_pdf)
    )
    assert brute_force.log_loss(labels, labeled_pdf["fraud_prob"]) == pytest.approx(
        reference_loss, abs=1e-4
    )
    assert warehouse.read("fraud_model_metrics").first().log_loss == pytest.approx(
        reference_loss, abs=1e-4
    )
    hybrid_pdf["is_return"] = (hybrid_pdf["return_reason"] != "No Return").astype(int)
    points = brute_force.encode(
        hybrid_pdf, hybrid_pdf, *brute_force.ANOMALY_INPUTS
    ).to_numpy()
    assert (
        hybrid_pdf["anomaly_score"] ** 2
    ).mean() <= 1.1 * brute_force.best_kmeans_cost(points, 5)
    assert len(list(Path(tmp_path / "report").iterdir())) == 8

    warehouse_df = hybrid_rows_with_probability(spark, warehouse.location)
    assert_same_rows(warehouse_df, hybrid_df.select(warehouse_df.columns))
    assert all("/hybrid_detection/" in file for file in warehouse_df.inputFiles())


def test_hybrid_detection_views_exclude_unscored_rows_from_averages(
    spark, data_dir, warehouse
):
    hybrid_df = hybrid_detection(spark, data_dir, warehouse).withColumn(
        "fraud_prob", probability_of_fraud()
    )
    averages_sql = (
        "SELECT store_location, product_category, avg(predicted_fraud_flag_probs[2].prob) AS avg_fraud_prob, "
        f"avg(anomaly_score) AS avg_anomaly_score FROM ({read_statement('hybrid_detection')}) GROUP BY ALL"
    )
    expected = run_sql(averages_sql, data_dir)
    assert_same_rows(
        rank_stores(store_totals(hybrid_df)).select(expected.schema.names), expected
    )


def split_feed_out_of_order(spark, data_dir):
    """Split the feed into two batches and return the later one first."""
    feed_df = read_table(spark, data_dir, "transaction_feed")
    is_early = F.col("received_at") < F.lit("2024-07-08T00:00:00Z").cast("timestamp")
    return feed_df.where(~is_early), feed_df.where(is_early)


def test_feed_merge_is_idempotent_and_order_independent(spark, data_dir, warehouse):
    late_df, early_df = split_feed_out_of_order(spark, data_dir)
    for batch_df in late_df, early_df, late_df:
        merged_df = merge_into_transactions(
            warehouse, inputs.read_history(spark, data_dir), batch_df
        )
    expected = run_sql(read_statement("merge_transaction_feed"), data_dir)
    assert_same_rows(
        merged_df.select(*TRANSACTION_COLUMNS), expected.drop_columns("origin")
    )
    null_id_messages = run_sql(
        "FROM transaction_feed WHERE transaction_id IS NULL", data_dir
    )
    assert_same_rows(warehouse.read("unmerged_messages"), null_id_messages)


def test_incremental_risk_table_refresh_matches_full_rebuild(
    spark, data_dir, warehouse
):
    table = FeatureTable(
        warehouse,
        "scored",
        inputs.read_history(spark, data_dir),
        inputs.load_scorer(spark, data_dir),
    )
    for batch_id, batch_df in enumerate(split_feed_out_of_order(spark, data_dir)):
        table.merge(f"delivery-{batch_id}", batch_df)
    rebuild_sql = expand_subqueries(
        "WITH transactions AS $merged_transactions, features AS $window_features FROM $model_scores"
    )
    columns = [*TRANSACTION_COLUMNS, *WINDOW_FEATURES, *SCORES_SCHEMA.names]
    assert_same_rows(
        table.read().select(columns), run_sql(rebuild_sql, data_dir).select(columns)
    )


def test_alert_and_review_merges_are_idempotent_and_order_independent(
    spark, data_dir, warehouse
):
    alerts_df = inputs.load_alerts(spark, data_dir)
    reviews_df = inputs.read_reviews(spark, data_dir)
    AlertTable(warehouse, alerts_df.where("fraud_prob > 0.6")).merge_reviews(
        reviews_df.where("review_id % 3 <> 0")
    )
    table = AlertTable(warehouse, alerts_df)
    table.merge_reviews(reviews_df.where("review_id % 3 <> 1"))
    assert_same_rows(
        table.read(), run_sql(read_statement("mark_alerts_reviewed"), data_dir)
    )
