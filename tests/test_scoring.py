import numpy as np
import pytest

from tests import brute_force
from tests.support import make_df, make_transaction, collect_sorted_tuples
from tillwatch.functions.risk import DEFAULT_RULES, RiskRules, probability_of_fraud
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.encoding import MAX_SEARCHED_LEVELS
from tillwatch.models.fraud import FraudModel
from tillwatch.operators.anomalies import flag_by_contamination, flag_by_sigmas
from tillwatch.operators.evaluation import approximate_auc
from tillwatch.operators.risk_views import score_quantiles
from tillwatch.operators.scoring import with_risk
from tillwatch.plans import alerts, anomalies, evaluation, risk
from tillwatch.sources.scratch import materialize

SCORES_SCHEMA = "fraud_prob double, anomaly_score double"


def make_cluster_scores(spark, scores):
    rows = [{"centroid_id": 1, "anomaly_score": score} for score in scores]
    return make_df(spark, rows, "centroid_id long, anomaly_score double")


def test_risk_labels_buckets_and_alerts_at_threshold_boundaries(spark):
    expected = [
        (0.49, 3.0, "Normal", "LOW", False),
        (0.49, 4.0, "Anomalous (Unsupervised)", "LOW", False),
        (0.49, 4.5, "Anomalous (Unsupervised)", "MEDIUM", True),
        (0.5, 4.0, "Likely Fraud (Supervised)", "MEDIUM", True),
        (0.5, 4.5, "Likely Fraud (Supervised)", "HIGH", True),
        (0.5, None, "Likely Fraud (Supervised)", "MEDIUM", True),
        (None, 3.5, "Anomalous (Unsupervised)", "LOW", None),
        (None, None, "Normal", "LOW", None),
    ]
    scores_df = make_df(
        spark,
        [{"fraud_prob": prob, "anomaly_score": score} for prob, score, *_ in expected],
        SCORES_SCHEMA,
    )
    risk_df = with_risk(scores_df).withColumn("is_alert", DEFAULT_RULES.is_alert())
    assert (
        collect_sorted_tuples(
            risk_df,
            "fraud_prob",
            "anomaly_score",
            "hybrid_risk_label",
            "risk_bucket",
            "is_alert",
        )
        == expected
    )


def test_fraud_probability_is_selected_by_label_not_position(spark):
    class_probs = [
        [{"label": 1, "prob": 0.9}, {"label": 0, "prob": 0.1}],
        [{"label": 0, "prob": 1.0}],
        [],
        None,
    ]
    df = make_df(
        spark,
        [{"classes": classes} for classes in class_probs],
        "classes array<struct<label: int, prob: double>>",
    )
    assert collect_sorted_tuples(df.select(probability_of_fraud("classes"))) == [
        (0.9,),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("stores", [3, MAX_SEARCHED_LEVELS + 1])
def test_unseen_categories_nulls_and_constant_features_do_not_affect_logit(
    spark, stores
):
    terms = [
        ("intercept", 0, 1, -1.0),
        ("transaction_amount", 10, 5, 2.0),
        ("product_id", 7, 0, 9.0),
    ]
    model = FraudModel.from_records(
        terms + [(f"store_location=s={i}", 0, 1, i / 2) for i in range(stores)]
    )
    cases = [
        ("s=2", 10.0, 0.0),
        ("S=2", 15.0, 1.0),
        (None, None, -1.0),
        ("s=1", 1e9, np.inf),
        ("", -1e9, -np.inf),
    ]
    df = make_df(
        spark,
        [
            make_transaction(store_location=store, transaction_amount=amount)
            for store, amount, _ in cases
        ],
    )
    expected = sorted(brute_force.sigmoid(logit) for *_, logit in cases)
    assert [
        prob for (prob,) in collect_sorted_tuples(model.score(df), "fraud_prob")
    ] == pytest.approx(expected)


def test_distance_ties_resolve_to_lowest_centroid_id(spark):
    coordinates = {9: 1.0, 2**40: 5.0, 4: -1.0}
    model = AnomalyModel.from_records(
        [
            (id_, "transaction_amount", 10, 2, coord)
            for id_, coord in coordinates.items()
        ]
    )
    row = model.score(
        make_df(spark, [make_transaction(transaction_amount=10.0)]), all_distances=True
    ).first()
    assert (row.centroid_id, row.anomaly_score) == (4, 1.0)
    assert [tuple(entry) for entry in row.nearest_centroids_distance] == [
        (4, 1.0),
        (9, 1.0),
        (2**40, 5.0),
    ]


def test_rejects_malformed_models():
    with pytest.raises(ValueError, match="at least one term"):
        FraudModel.from_records([])
    with pytest.raises(ValueError, match="doesn't name a column"):
        FraudModel.from_records([("1; drop", 0, 1, 1)])
    with pytest.raises(ValueError, match="same terms"):
        AnomalyModel.from_records(
            [(1, "txn_30d", 0, 1, 0), (2, "returns_30d", 0, 1, 0)]
        )


@pytest.mark.parametrize("scores", [[7.0], [0.1] * 30])
def test_single_or_constant_scores_have_no_outliers(spark, scores):
    assert (
        flag_by_sigmas(make_cluster_scores(spark, scores)).where("is_anomaly").isEmpty()
    )


@pytest.mark.parametrize(
    ("scores", "flagged"),
    [([1, 2, 3, 4, 5], [4, 5]), ([1, 3, 3, 3, 5], [5]), ([0, 0], [])],
)
def test_flags_only_rows_strictly_above_contamination_threshold(spark, scores, flagged):
    anomalies_df = flag_by_contamination(
        make_cluster_scores(spark, scores), contamination=0.5
    ).where("is_anomaly")
    assert [
        score for (score,) in collect_sorted_tuples(anomalies_df, "anomaly_score")
    ] == flagged


def test_alert_thresholds_are_configurable(spark, data_dir):
    actual = (
        alerts.open_alerts(spark, data_dir, RiskRules(0.2, 20.0)).toArrow().to_pandas()
    )
    assert ((actual["fraud_prob"] >= 0.2) | (actual["anomaly_score"] > 20)).all()
    assert ((actual["fraud_prob"] < 0.5) & (actual["anomaly_score"] < 4)).any()


def assert_is_near_quantile(value: float, values, quantile: float):
    assert (values < value - 1e-12).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= value + 1e-12).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_threshold_is_within_rank_tolerance(spark, data_dir):
    exact_distances = brute_force.load_scored_history(data_dir)["normalized_distance"]
    actual = anomalies.detect_anomalies_approx(spark, data_dir).toArrow().to_pandas()
    (threshold,) = set(actual["threshold"])
    assert_is_near_quantile(threshold, exact_distances, 0.977)
    assert sorted(actual["normalized_distance"]) == pytest.approx(
        sorted(exact_distances)
    )
    assert actual["is_anomaly"].equals(actual["normalized_distance"] > threshold)


def test_approx_store_quantiles_are_within_rank_tolerance(spark, data_dir):
    history_pdf = brute_force.load_scored_history(data_dir)
    actual = collect_sorted_tuples(risk.score_quantiles_by_store(spark, data_dir))
    assert len(actual) == 4 * history_pdf["store_location"].nunique(dropna=False)
    for store, percentile, transaction_count, fraud_prob, anomaly_score in actual:
        store_pdf = history_pdf[history_pdf["store_location"].isin([store])]
        assert transaction_count == len(store_pdf)
        assert_is_near_quantile(fraud_prob, store_pdf["fraud_prob"], percentile / 100)
        assert_is_near_quantile(
            anomaly_score, store_pdf["anomaly_score"], percentile / 100
        )


def test_approx_auc_by_store_is_within_tolerance(spark, data_dir):
    labeled_pdf = brute_force.load_scored_history(data_dir).query(
        "fraud_flag in (0, 1)"
    )
    actual = collect_sorted_tuples(
        evaluation.fraud_auc_by_store_approx(spark, data_dir)
    )
    assert len(actual) == labeled_pdf["store_location"].nunique(dropna=False)
    for store, fraud_count, non_fraud_count, roc_auc in actual:
        store_pdf = labeled_pdf[labeled_pdf["store_location"].isin([store])]
        assert (fraud_count, fraud_count + non_fraud_count) == (
            store_pdf["fraud_flag"].sum(),
            len(store_pdf),
        )
        exact_auc = brute_force.auc(store_pdf["fraud_flag"], store_pdf["fraud_prob"])
        assert roc_auc == (
            None if np.isnan(exact_auc) else pytest.approx(exact_auc, abs=0.001)
        )


def test_error_bounds_hold_when_input_far_exceeds_sketch_size(spark):
    scored_df = materialize(
        spark.range(300_000, numPartitions=6).selectExpr(
            "if(id % 5 = 0, NULL, 'North') AS store_location",
            "id % 3 AS centroid_id",
            "pow(rand(1), 3) AS fraud_prob",
            "exp(randn(2)) AS anomaly_score",
            "int(rand(30) < fraud_prob) AS fraud_flag",
        )
    )
    scored_pdf = (
        flag_by_contamination(scored_df, 0.023, approximate=True).toArrow().to_pandas()
    )
    assert_is_near_quantile(
        scored_pdf["threshold"][0], scored_pdf["normalized_distance"], 0.977
    )
    rows_by_store = {
        store: scored_pdf[scored_pdf["store_location"].isin([store])]
        for store in ("North", None)
    }
    for store, percentile, _, fraud_prob, anomaly_score in collect_sorted_tuples(
        score_quantiles(scored_df)
    ):
        assert_is_near_quantile(
            fraud_prob, rows_by_store[store]["fraud_prob"], percentile / 100
        )
        assert_is_near_quantile(
            anomaly_score, rows_by_store[store]["anomaly_score"], percentile / 100
        )
    for store, _, _, roc_auc in collect_sorted_tuples(
        approximate_auc(scored_df, "store_location")
    ):
        is_fraud = rows_by_store[store]["fraud_flag"] == 1
        ranks = rows_by_store[store]["fraud_prob"].rank()
        exact_auc = (ranks[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
            ~is_fraud
        ).sum()
        assert roc_auc == pytest.approx(exact_auc, abs=0.001)
