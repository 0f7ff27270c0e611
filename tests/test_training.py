import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.brute_force import (
    ANOMALY_INPUTS,
    FRAUD_INPUTS,
    fit_reference_classifier,
    encode,
    log_loss,
)
from tests.support import (
    make_df,
    make_data_dir,
    collect_dicts,
    run_sql,
    make_transaction,
    collect_sorted_tuples,
)
from tillwatch import schemas
from tillwatch.models import logistic
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.models.kmeans import fit_anomaly_model
from tillwatch.operators.scoring import with_anomaly_score
from tillwatch.plans import anomalies, training
from tillwatch.plans.inputs import load_features
from tillwatch.plans.sql import expand_subqueries
from tillwatch.sources.scratch import materialize

FEATURE_TABLE_SCHEMA = schemas.build_schema(
    schemas.TRANSACTION_SCHEMA, schemas.FEATURES_SCHEMA
)


@pytest.fixture(scope="module")
def history(data_dir):
    return brute_force.load_scored_history(data_dir)


@pytest.fixture(scope="module")
def labeled(history):
    def is_held_out(transaction_id: str | None) -> bool:
        return (
            transaction_id is not None
            and int(hashlib.md5(transaction_id.encode()).hexdigest()[:8], 16) % 5 == 0
        )

    return history.assign(held_out=history["transaction_id"].map(is_held_out)).query(
        "fraud_flag in (0, 1)"
    )


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_clustering_quality(points: np.ndarray, centroids: np.ndarray):
    cost = brute_force.cost(points, centroids)
    assert cost <= 1.1 * brute_force.best_kmeans_cost(points, len(centroids))
    assert (
        brute_force.cost(points, brute_force.update_centroids(points, centroids))
        > 0.99 * cost
    )
    assert len(
        set(brute_force.squared_distances(points, centroids).argmin(axis=1))
    ) == len(centroids)


def test_classifier_minimizes_log_loss_and_can_be_loaded(
    spark, data_dir, warehouse, labeled
):
    model_pdf = as_pandas(
        training.train_fraud_model(spark, data_dir, warehouse)
    ).set_index("term")
    features = encode(labeled, labeled, *FRAUD_INPUTS).assign(intercept=1.0)
    numeric_cols = FRAUD_INPUTS[0]
    assert sorted(model_pdf.index) == sorted(features.columns)
    assert model_pdf.loc[numeric_cols, "center"].tolist() == pytest.approx(
        labeled[numeric_cols].mean().tolist()
    )
    assert model_pdf.loc[numeric_cols, "spread"].tolist() == pytest.approx(
        labeled[numeric_cols].std().tolist()
    )

    labels = labeled["fraud_flag"]
    min_loss = log_loss(labels, fit_reference_classifier(labeled, labels)(labeled))
    assert log_loss(
        labels, brute_force.sigmoid(features @ model_pdf["weight"])
    ) == pytest.approx(min_loss, abs=1e-4)
    assert sorted(
        FraudModel.from_table(warehouse.read("fraud_model")).weights
    ) == sorted(model_pdf["weight"])


def test_fit_and_update_minimize_log_loss_with_high_cardinality_features(spark):
    rng, num_rows = np.random.default_rng(0), 12_000
    numeric_cols, categorical_cols = FRAUD_INPUTS
    codes = {name: rng.integers(0, 720, num_rows) for name in categorical_cols}
    train_pdf = pd.DataFrame(
        {name: rng.normal(size=num_rows) for name in numeric_cols} | codes
    ).astype(dict.fromkeys(codes, str))
    true_probs = brute_force.sigmoid(
        train_pdf[numeric_cols[0]]
        + sum(np.sin(code) for code in codes.values()) / 2
        - 0.5
    )
    labels = train_pdf["fraud_flag"] = (rng.random(num_rows) < true_probs).astype(int)
    train_df = materialize(spark.createDataFrame(pa.Table.from_pandas(train_pdf)))

    model = logistic.fit_fraud_model(train_df)
    features = (
        encode(train_pdf, train_pdf, numeric_cols, categorical_cols)
        .assign(intercept=1.0)[model.encoding.terms]
        .to_numpy(float)
    )
    optimal_weights = model.weights.copy()
    for _ in range(4):
        probs = brute_force.sigmoid(features @ optimal_weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(
            len(optimal_weights)
        )
        optimal_weights -= np.linalg.solve(hessian, features.T @ (probs - labels))
    min_loss = log_loss(labels, brute_force.sigmoid(features @ optimal_weights))
    assert len(model.weights) > 2_000
    assert log_loss(
        labels, brute_force.sigmoid(features @ model.weights)
    ) == pytest.approx(min_loss, abs=1e-4)

    untrained_model = FraudModel(model.encoding, np.zeros(len(optimal_weights)))
    updated_model, _ = logistic.update_fraud_model(
        train_df, untrained_model, "fraud_flag", np.full(len(optimal_weights), 1e-4)
    )
    assert log_loss(
        labels, brute_force.sigmoid(features @ updated_model.weights)
    ) == pytest.approx(min_loss, abs=1e-4)


@pytest.mark.parametrize("labels", [[None, 2], [1, 1], [0, 0], [0, 1]])
def test_weights_are_finite_for_unlabeled_single_class_and_separable_data(
    spark, labels
):
    sales = [
        make_transaction(fraud_flag=label, transaction_amount=amount)
        for amount, label in enumerate(labels)
    ]
    df = make_df(spark, sales, FEATURE_TABLE_SCHEMA)
    model = logistic.fit_fraud_model(df)
    assert np.isfinite(model.weights).all()
    for label, probability in collect_sorted_tuples(
        model.score(df), "fraud_flag", "fraud_prob"
    ):
        assert probability == pytest.approx(label if label in (0, 1) else 0.5, abs=1e-3)


def test_update_reduces_log_loss_after_extreme_feature_drift(spark):
    model = FraudModel.from_records(
        [("intercept", 0, 1, -3.0), ("txn_30d", 5, 10, 0.05)]
    )
    df = spark.range(1000).selectExpr(
        "if(id < 500, 60000, id % 9) AS txn_30d", "int(id % 25 = 0) AS label"
    )
    updated_model, _ = logistic.update_fraud_model(df, model, "label", np.ones(2))
    before = as_pandas(model.score(df))
    after = as_pandas(updated_model.score(df))
    assert (
        log_loss(after["label"], after["fraud_prob"])
        < 0.25
        < 10
        < log_loss(before["label"], before["fraud_prob"])
    )


def test_holdout_rows_are_scored_and_evaluated_but_excluded_from_training(
    spark, data_dir, warehouse, labeled
):
    actual = as_pandas(training.holdout_fraud_model(spark, data_dir, warehouse))
    assert sorted(actual.query("held_out")["transaction_id"]) == sorted(
        labeled.query("held_out")["transaction_id"]
    )
    actual_train = actual.query("not held_out")
    expected_train = labeled.query("not held_out")
    min_loss = log_loss(
        expected_train["fraud_flag"],
        fit_reference_classifier(expected_train, expected_train["fraud_flag"])(
            expected_train
        ),
    )
    assert log_loss(
        actual_train["fraud_flag"], actual_train["fraud_prob"]
    ) == pytest.approx(min_loss, abs=1e-4)

    holdout_pdf, (metrics,) = actual.query("held_out"), collect_dicts(
        warehouse.read("holdout_metrics")
    )
    assert metrics["roc_auc"] == pytest.approx(
        brute_force.auc(holdout_pdf["fraud_flag"], holdout_pdf["fraud_prob"])
    )
    assert metrics["accuracy"] == pytest.approx(
        (holdout_pdf["fraud_flag"] == holdout_pdf["predicted_fraud_flag"]).mean()
    )
    assert metrics["roc_auc"] > 0.7


def test_tuning_reports_each_candidate_and_saves_best_model(
    spark, data_dir, warehouse, labeled
):
    train_pdf = labeled.query("not held_out")
    holdout_pdf = labeled.query("held_out")
    candidates = collect_dicts(training.tune_fraud_model(spark, data_dir, warehouse))
    assert [(row["candidate"], row["strength"]) for row in candidates] == [
        (1, 0.1),
        (2, 0.01),
        (3, 0.001),
        (4, 0.0001),
    ]
    for row in candidates:
        predict = fit_reference_classifier(
            train_pdf, train_pdf["fraud_flag"], row["strength"]
        )
        assert (row["train_rows"], row["holdout_rows"]) == (
            len(train_pdf),
            len(holdout_pdf),
        )
        assert row["train_log_loss"] == pytest.approx(
            log_loss(train_pdf["fraud_flag"], predict(train_pdf)), rel=0.005
        )
        assert row["holdout_log_loss"] == pytest.approx(
            log_loss(holdout_pdf["fraud_flag"], predict(holdout_pdf)), rel=0.005
        )
    (best_candidate,) = [row for row in candidates if row["chosen"]]
    assert best_candidate == min(candidates, key=lambda row: row["holdout_log_loss"])
    weights = as_pandas(warehouse.read("fraud_model")).set_index("term")["weight"]
    saved_model_probs = brute_force.sigmoid(
        encode(holdout_pdf, train_pdf, *FRAUD_INPUTS).assign(intercept=1.0) @ weights
    )
    assert log_loss(holdout_pdf["fraud_flag"], saved_model_probs) == pytest.approx(
        best_candidate["holdout_log_loss"]
    )


def test_backtest_trains_on_earlier_months_only(spark, data_dir, labeled):
    dated_pdf = labeled.dropna(subset="timestamp")
    months = dated_pdf["date"].map(lambda day: day.replace(day=1))
    actual = collect_sorted_tuples(training.backtest_fraud_model(spark, data_dir))
    eligible_months = [
        month
        for month in set(months)
        if dated_pdf["fraud_flag"][months < month].nunique() == 2
    ]
    assert [row[0] for row in actual] == sorted(eligible_months)
    for month, train_rows, test_rows, test_frauds, loss, roc_auc in actual:
        train_pdf = dated_pdf[months < month]
        test_pdf = dated_pdf[months == month]
        probs = fit_reference_classifier(train_pdf, train_pdf["fraud_flag"], 0.001)(
            test_pdf
        )
        assert (train_rows, test_rows, test_frauds) == (
            len(train_pdf),
            len(test_pdf),
            test_pdf["fraud_flag"].sum(),
        )
        assert loss == pytest.approx(log_loss(test_pdf["fraud_flag"], probs), rel=0.005)
        assert roc_auc == pytest.approx(
            brute_force.auc(test_pdf["fraud_flag"], probs), abs=0.003
        )


def test_review_verdicts_override_labels_in_retraining(spark, data_dir, history):
    verdicts = (
        run_sql(expand_subqueries("$review_summary"), data_dir)
        .to_pandas()
        .set_index("transaction_id")["verdict"]
    )
    review_labels = (
        history["transaction_id"].map(verdicts).map({"fraud": 1, "not_fraud": 0})
    )
    labels = review_labels.fillna(
        history["fraud_flag"].where(history["fraud_flag"].isin([0, 1]))
    ).dropna()
    expected_train = history.loc[labels.index]

    actual = as_pandas(training.retrain_with_reviews(spark, data_dir))
    assert sorted(actual["deployed_prob"]) == pytest.approx(
        sorted(history["fraud_prob"])
    )
    assert actual["from_review"].sum() == review_labels.count()
    assert actual["label"].value_counts().to_dict() == labels.value_counts().to_dict()
    assert actual["retrained_prob"].notna().all()
    actual_train = actual.dropna(subset="label")
    min_loss = log_loss(
        labels, fit_reference_classifier(expected_train, labels)(expected_train)
    )
    assert log_loss(
        actual_train["label"], actual_train["retrained_prob"]
    ) == pytest.approx(min_loss, abs=1e-4)


def test_centroids_converge_near_optimum_and_can_be_loaded(
    spark, data_dir, warehouse, history
):
    training.train_anomaly_model(spark, data_dir, warehouse, num_clusters=4)
    model = AnomalyModel.from_table(warehouse.read("anomaly_model"))
    points = encode(history, history, *ANOMALY_INPUTS)
    assert model.centroid_ids == (1, 2, 3, 4)
    assert sorted(model.encoding.terms) == sorted(points.columns)
    assert_clustering_quality(
        points[model.encoding.terms].to_numpy(), model.coordinates
    )


@pytest.mark.parametrize(
    ("value", "clusters"), [("if(id < 4, id + 1, 0)", 5), ("id % 2", 2), ("NULL", 1)]
)
def test_each_distinct_point_gets_own_cluster_regardless_of_frequency(
    spark, value, clusters
):
    points_df = spark.range(50_000).selectExpr("1.0D AS x", f"string({value}) AS kind")
    scored_df = fit_anomaly_model(points_df, 5, ["x"], ["kind"]).score(points_df)
    assert collect_sorted_tuples(
        scored_df.selectExpr("count(DISTINCT centroid_id)", "max(anomaly_score) < 1e-6")
    ) == [(clusters, True)]


def test_small_cluster_between_large_clusters_gets_own_centroid(spark, tmp_path):
    rng = np.random.default_rng(0)
    centers = np.array([(0.1, 20), (0.1, 200), (0.9, 20), (0.9, 200), (0.5, 110)])
    cluster_ids = np.append(rng.integers(0, 4, 300_000), [4] * 20)
    rates, amounts = (
        centers[cluster_ids] + rng.normal(0, [0.001, 0.2], (len(cluster_ids), 2))
    ).T
    days = np.full(len(cluster_ids), 7, np.int32)
    profiles = pa.table(
        [cluster_ids, rates, amounts, days], schemas.RETURN_PROFILE_SCHEMA.names
    )
    actual = as_pandas(
        anomalies.detect_profile_anomalies(
            spark, make_data_dir(tmp_path, return_profiles=profiles)
        )
    )

    points = encode(actual, actual, ["return_rate", "avg_transaction_amount"], [])
    optimal_cost = (
        ((points - points.groupby(actual["product_id"]).transform("mean")) ** 2)
        .sum(axis=1)
        .mean()
    )
    assert (actual["anomaly_score"] ** 2).mean() == pytest.approx(
        optimal_cost, rel=0.01
    )


def test_rare_transactions_and_products_get_own_centroid(spark, tmp_path):
    def write_dataset(name: str, product_id_expr: str, is_returned_expr: str) -> str:
        df = spark.range(300_020).selectExpr(
            f"{product_id_expr} AS product_id",
            "if(id < 20, 110, if(id & 2 = 0, 20, 200)) + round(randn(1) / 5, 2) AS transaction_amount",
            f"if({is_returned_expr}, 'Other', 'No Return') AS return_reason",
        )
        return make_data_dir(tmp_path / name, retail_transactions=df.toArrow())

    # With five centroids, the only residual is the noise (stddev 0.2), standardized by the amount stddev (90).
    optimal_cost = (0.2 / 90) ** 2
    sales_dir = write_dataset("sales", "1L", "id >= 20 AND id & 4 = 0")
    model = AnomalyModel.from_table(training.train_anomaly_model(spark, sales_dir))
    scored_df = with_anomaly_score(load_features(spark, sales_dir), model)
    assert (as_pandas(scored_df)["anomaly_score"] ** 2).mean() < 1.05 * optimal_cost
    assert (
        training.choose_cluster_count(spark, sales_dir)
        .where("num_clusters = 5")
        .first()[3]
        < 1.05 * optimal_cost
    )
    products_df = anomalies.unusual_products(
        spark, write_dataset("products", "id div 2", "id & if(id < 20, 1, 4) = 0")
    )
    assert (
        as_pandas(products_df)["anomaly_score"] ** 2
    ).mean() < 1.05 * optimal_cost / 2


def test_elbow_table_reports_metrics_for_each_cluster_count(spark, data_dir, history):
    points = encode(history, history, *ANOMALY_INPUTS).to_numpy()
    actual = collect_dicts(training.choose_cluster_count(spark, data_dir))
    assert [row["num_clusters"] for row in actual] == list(range(2, 9))
    for row in actual:
        assert row["total_rows"] == len(points)
        assert row["total_variance"] == pytest.approx(points.var(axis=0).sum())
        assert row["mean_squared_distance"] == pytest.approx(
            brute_force.best_kmeans_cost(points, row["num_clusters"]), 0.1
        )
        assert row["explained_share"] == pytest.approx(
            1 - row["mean_squared_distance"] / row["total_variance"]
        )
        assert (
            1
            <= row["smallest_cluster"]
            <= len(points) / row["num_clusters"]
            <= row["largest_cluster"]
        )


def test_refinement_matches_ten_lloyd_iterations_from_deployed_centroids(
    spark, data_dir, history
):
    deployed_pdf = run_sql(
        "FROM deployed_anomaly_model ORDER BY term", data_dir
    ).to_pandas()
    features = []
    for term, center, scale in (
        deployed_pdf[["term", "center", "spread"]].drop_duplicates().to_numpy()
    ):
        column, is_indicator, category = term.partition("=")
        features.append(
            history[column] == category
            if is_indicator
            else ((history[column] - center) / scale).fillna(0)
        )
    points = np.column_stack(features).astype(float)
    centroids = deployed_pdf.pivot(
        index="centroid_id", columns="term", values="coordinate"
    ).to_numpy()
    for _ in range(10):
        cluster_sizes = np.bincount(
            brute_force.squared_distances(points, centroids).argmin(axis=1), minlength=5
        )
        centroids = brute_force.update_centroids(points, centroids)

    actual = as_pandas(training.refine_anomaly_model(spark, data_dir))
    assert actual.pivot(
        index="centroid_id", columns="term", values="coordinate"
    ).to_numpy() == pytest.approx(centroids)
    assert (
        actual.groupby("centroid_id")["members"].max().tolist()
        == cluster_sizes.tolist()
    )


def test_unusual_products_are_flagged_above_three_sigma(spark, data_dir, history):
    actual = (
        as_pandas(anomalies.unusual_products(spark, data_dir))
        .set_index("product_id")
        .sort_index()
    )
    reasons = history["return_reason"]
    transactions_pdf = history.assign(
        returned=~reasons.isin([None, "No Return"]), damaged=reasons == "Damaged"
    )
    feature_cols = ["return_rate", "damaged_rate", "avg_amount"]
    expected = transactions_pdf.groupby("product_id")[
        ["returned", "damaged", "transaction_amount"]
    ].mean()
    assert actual[feature_cols].to_numpy() == pytest.approx(expected.to_numpy())

    points = encode(actual, actual, feature_cols, [])
    scores = actual["anomaly_score"]
    centroids = points.groupby(actual["centroid_id"]).mean().to_numpy()
    assert_clustering_quality(points.to_numpy(), centroids)
    assert (scores**2).mean() == pytest.approx(
        brute_force.cost(points.to_numpy(), centroids), rel=0.01
    )
    assert actual["is_anomaly"].equals(scores > scores.mean() + 3 * scores.std())


def test_probe_rows_are_excluded_from_training_and_detected_as_anomalies(
    spark, data_dir
):
    actual = as_pandas(anomalies.detect_profile_anomalies(spark, data_dir))
    train_pdf = actual.query("not is_probe")
    points = encode(
        train_pdf,
        train_pdf,
        ["return_rate", "avg_transaction_amount", "days_since_purchase"],
        [],
    )
    assert_clustering_quality(
        points.to_numpy(), points.groupby(train_pdf["centroid_id"]).mean().to_numpy()
    )

    radii = (train_pdf["anomaly_score"] ** 2).groupby(
        train_pdf["centroid_id"]
    ).mean() ** 0.5
    distances = actual["anomaly_score"] / actual["centroid_id"].map(
        radii.where(radii > 0)
    )
    assert actual["normalized_distance"].tolist() == pytest.approx(
        distances.tolist(), nan_ok=True
    )
    assert actual["is_anomaly"].equals(
        distances > distances[train_pdf.index].quantile(0.977)
    )
    assert actual.query("is_probe")["is_anomaly"].any()
