"""Materialized stages of the scoring pipeline and their lineage.

Each stage records its origin, a fingerprint of its inputs, so jobs can detect stale tables without reading any rows.
"""

from pyspark.sql import DataFrame

from tillwatch.models.anomaly import AnomalyModel
from tillwatch.operators.features import feature_table
from tillwatch.operators.scoring import RiskScorer
from tillwatch.sources.warehouse import (
    FEATURES,
    HYBRID_DETECTION,
    Warehouse,
    compute_digest,
    get_source_version,
)


def anomaly_origin(source_version: str, model: AnomalyModel) -> str:
    """Fingerprint the inputs to anomaly scoring: the transactions version and the model."""
    return compute_digest(
        source_version, model.encoding, model.centroid_ids, model.coordinates.tobytes()
    )


def scores_origin(source_version: str, scorer: RiskScorer) -> str:
    """Fingerprint the inputs to `RiskScorer.score`: the transactions version, both models and the thresholds."""
    fraud_model = scorer.fraud_model
    thresholds = [float(threshold) for threshold in vars(scorer.rules).values()]
    return compute_digest(
        anomaly_origin(source_version, scorer.anomaly_model),
        fraud_model.encoding,
        fraud_model.weights.tobytes(),
        thresholds,
    )


def refresh_scores(
    warehouse: Warehouse, transactions: DataFrame, scorer: RiskScorer
) -> bool:
    """Rebuild the feature and score tables if missing or stale. Return whether the scores were recomputed."""
    source_version = get_source_version(transactions)
    warehouse.renew(FEATURES, source_version, lambda: feature_table(transactions))
    origin = scores_origin(source_version, scorer)
    return warehouse.renew(
        HYBRID_DETECTION, origin, lambda: scorer.score(warehouse.read(FEATURES))
    )
