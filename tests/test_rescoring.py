"""Tests that an incremental batch shuffles and rescores only the affected rows."""

from dataclasses import replace

from tests.support import (
    at,
    make_data_dir,
    make_message,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch.plans import scoring
from tillwatch.sources.partitioned import UpdatableTable


def test_unaffected_rows_keep_scores_and_scores_are_not_shuffled(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = replace(warehouse, spark=session, key_buckets=1)
    original_write = UpdatableTable._write
    monkeypatch.setattr(
        UpdatableTable,
        "_write",
        lambda *args: args[1].explain("formatted") or original_write(*args),
    )

    history = [
        make_transaction(
            transaction_id=f"T{i}", product_id=i % 2, timestamp=at(hours=i)
        )
        for i in range(6)
    ]
    correction = make_message(
        1, at(days=9), **{**history[2], "transaction_amount": 99.0}
    )
    for weight, feed in (0.0, []), (1.0, [correction]):
        model = [{"term": "intercept", "center": 0.0, "spread": 1.0, "weight": weight}]
        tables = {
            "retail_transactions": history,
            "transaction_feed": feed,
            "deployed_fraud_model": model,
        }
        rescored_df = scoring.refresh_risk_table(
            session, make_data_dir(tmp_path / str(weight), **tables), warehouse
        )

    assert collect_sorted_tuples(rescored_df, "transaction_id", "avg_price_30d") == [
        ("T2", 109 / 2),
        ("T4", 119 / 3),
    ]
    unchanged_df = warehouse.read("scored_transactions").filter("fraud_prob = 0.5")
    assert collect_sorted_tuples(unchanged_df, "transaction_id") == [
        ("T0",),
        ("T1",),
        ("T3",),
        ("T5",),
    ]
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert shuffles and not any("fraud_prob" in node for node in shuffles)
