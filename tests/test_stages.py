"""Stored stages are used while they are current and never after, and updates cost what they change."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    make_df,
    make_data_dir,
    make_message,
    collect_dicts,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch import schemas
from tillwatch.functions.risk import RiskRules
from tillwatch.jobs.upserts import FeatureTable
from tillwatch.operators.scoring import join_scores_by_id
from tillwatch.plans import alerts, dashboard, ingest, live, risk, scoring
from tillwatch.sources.id_lookup import sort_by_id, filter_by_ids
from tillwatch.sources.partitioned import UpdatableTable
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import DataFolder, read_table


def write_csv_export(path: Path, first: int, count: int) -> None:
    path.parent.mkdir(exist_ok=True)
    numbers = range(first, first + count)
    lines = [
        f"T{n},{n % 7},Kettle,Home,North,{n}.5,No Return,2024-01-02 03:04:05,{n % 2}"
        for n in numbers
    ]
    path.write_text("\n".join([awkward.HEADER, *lines, "a bad line"]) + "\n")


def test_a_warehouse_serves_stored_scores_until_a_stream_adds_to_its_transactions(
    spark, warehouse, tmp_path, capsys
):
    landing = tmp_path / "landing"
    write_csv_export(landing / "a.csv", 0, 100)
    write_csv_export(landing / "_b.csv", 500, 10)
    scoring.run_risk_job(spark, str(landing), warehouse)
    alerts.suspicious_transactions(spark, warehouse.location).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [Or(GreaterThanOrEqual(fraud_prob,0.5),GreaterThan(anomaly_score,4.0))]"
        in plan
    )
    under_other_rules = alerts.suspicious_transactions(
        spark, warehouse.location, RiskRules(fraud_prob_limit=0.0)
    )
    assert under_other_rules.filter("predicted_fraud_flag = 1").count() == 100

    write_csv_export(landing / "c.csv", 100, 100)
    assert live.stream_load_csv(spark, str(landing), warehouse).count() == 200
    assert collect_sorted_tuples(
        risk.store_risk(spark, warehouse.location), "transactions"
    ) == [(200,)]
    rejected = collect_sorted_tuples(
        warehouse.read("rejected_lines"), "file_name", "fault"
    )
    assert rejected == [
        ("_b.csv", "hidden_file"),
        ("a.csv", "bad_shape"),
        ("c.csv", "bad_shape"),
    ]


def test_the_id_matched_table_rebuilds_stale_stages(spark, warehouse, tmp_path):
    data = make_data_dir(tmp_path, retail_transactions=[make_transaction()])
    scoring.hybrid_detection(spark, data, warehouse)
    append_table_file(
        data, "retail_transactions", [make_transaction(transaction_id="T2")]
    )
    scoring.score_risk_job(spark, data, warehouse)
    assert (
        scoring.hybrid_detection(spark, data, warehouse)
        .filter("anomaly_score IS NOT NULL")
        .count()
        == 2
    )


def test_the_dashboard_rescores_only_after_the_source_or_a_model_has_changed(
    spark, warehouse, tmp_path
):
    def stage_files(table: str) -> list[Path]:
        return sorted((tmp_path / "warehouse" / table).glob("*.parquet"))

    def run(folder) -> tuple[bool, int]:
        views = {
            row["view_name"]: row
            for row in collect_dicts(
                dashboard.refresh_dashboard(spark, folder, warehouse)
            )
        }
        assert len(views) == 9
        return views["anomaly_view"]["rescored"], views["anomaly_view"]["view_rows"]

    data = make_data_dir(
        tmp_path,
        retail_transactions=[make_transaction(), make_transaction(transaction_id=None)],
    )
    assert run(data) == (True, 2)
    scores = stage_files("hybrid_detection")
    assert run(data) == (False, 2) and stage_files("hybrid_detection") == scores

    append_table_file(
        data, "retail_transactions", [make_transaction(transaction_amount=1e6)]
    )
    assert run(data) == (True, 3)
    for view in dashboard.VIEWS:
        assert_same_rows(
            warehouse.read(f"dashboard_{view.__name__}"), view(spark, data)
        )

    features = stage_files("features")
    warehouse.replace(
        "other_model",
        read_table(spark, data, "deployed_fraud_model").withColumn(
            "weight", F.lit(1.0)
        ),
    )
    assert run(DataFolder(data, fraud_model=warehouse.path("other_model"))) == (True, 3)
    assert stage_files("features") == features


def test_a_small_delivery_reads_and_rewrites_a_small_part_of_the_table(
    spark, warehouse, monkeypatch
):
    rng, days, per_day = random.Random(0), 300, 100
    history = [
        make_transaction(
            transaction_id=f"T{n}",
            product_id=rng.randrange(3000),
            timestamp=at(days=n // per_day),
        )
        for n in range(days * per_day)
    ]
    messages = [
        make_message(
            n, at(days=days), product_id=rng.randrange(3000), timestamp=at(days=days)
        )
        for n in range(299)
    ]
    messages.append(
        make_message(
            299, at(days=days), **{**history[10_000], "transaction_amount": 99.0}
        )
    )
    table = FeatureTable(
        replace(warehouse, partition_days=1, key_buckets=0),
        "table",
        make_df(spark, history),
    )

    asked_for, read = [], UpdatableTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            UpdatableTable,
            "read",
            lambda self, parts=None: asked_for.append(parts) or read(self, parts),
        )
        rewritten = table.merge(
            "delivery", make_df(spark, messages, schemas.FEED_MESSAGE_SCHEMA)
        )
    # The new sales look 30 days back, and the correction 30 days either way.
    assert (
        None not in asked_for
        and table.read(sum(asked_for, [])).count() == (30 + 61) * per_day + 299
    )
    revised = table.read().filter("revised_by = 'delivery'")
    assert len(rewritten) == revised.select("timestamp").distinct().count() <= 5


def test_looking_up_a_few_ids_reaches_the_scan_and_looking_up_none_scans_nothing(
    spark, capsys
):
    ids = spark.range(5000).selectExpr("string(id) AS transaction_id")
    table = materialize(sort_by_id(ids))
    for count, wanted in (
        (0, "LocalTableScan"),
        (3, "PushedFilters: [In(transaction_id"),
        (2000, "LeftSemi"),
    ):
        found = filter_by_ids(table, ids.limit(count))
        found.explain("formatted")
        assert wanted in capsys.readouterr().out and found.count() == count


def test_the_combinations_of_a_repeated_id_are_spread_over_all_tasks(spark):
    featured = schemas.build_schema(
        schemas.AUDITED_TRANSACTION_SCHEMA, schemas.FEATURES_SCHEMA
    )
    rows = make_df(
        spark,
        [make_transaction(transaction_amount=float(n)) for n in range(200)],
        featured,
    )
    amount = F.col("transaction_amount")
    scored = rows.withColumns({"fraud_prob": amount / 200, "anomaly_score": amount})
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            join_scores_by_id(rows, scored, scored)
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(sizes) == 8_000_000
    assert max(sizes) == pytest.approx(
        8_000_000 / int(spark.conf.get("spark.sql.shuffle.partitions")), rel=0.1
    )


def test_types_are_detected_from_nine_in_ten_values(spark, warehouse, tmp_path):
    header = "line,whole,mostly words,price.net,seen,empty"
    lines = [f'"a,{n}",{n},{n},{n % 2}.5,2024-01-0{n + 1} 00:00:00,' for n in range(8)]
    lines += [",007,x,99999999999999999999,,", "b,n/a,y,1,,", "cut,short", ""]
    (tmp_path / "one.csv").write_text("\n".join([header, *lines]) + "\n")
    (tmp_path / "two.csv").write_text(
        ",".join(f'"{name}"' for name in header.split(",")) + "\n"
    )
    described = ingest.load_with_detected_schema(spark, f"{tmp_path}/*.csv", warehouse)
    assert collect_sorted_tuples(described) == [
        (1, "line", "STRING", 9, 3, 1, 8, None, None, None, None),
        (2, "whole", "BIGINT", 9, 3, 0, 8, 0.0, 7.0, None, None),
        (3, "mostly words", "STRING", 9, 3, 0, 9, None, None, None, None),
        (4, "price.net", "DOUBLE", 9, 3, 0, 3, 0.5, 1e20, None, None),
        (5, "seen", "TIMESTAMP", 9, 3, 1, 8, None, None, at(), at(days=7)),
        (6, "empty", "STRING", 9, 3, 9, 0, None, None, None, None),
    ]
    (tmp_path / "three.csv").write_text(f"{header}\n{lines[0]}\n")
    assert collect_sorted_tuples(
        ingest.load_with_detected_schema(spark, f"{tmp_path}/*.csv", warehouse)
    ) == collect_sorted_tuples(described)
