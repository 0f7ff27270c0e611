"""Online learning for the fraud and anomaly models while they score the feed.

Each batch is scored with the current models before it is used for training, so the stored scores are an
out-of-sample evaluation. Every batch saves a new version of both models, which simplifies restarts and rollbacks.

Each version also records the accumulated evidence: curvature per weight and member count per centroid. A batch's
update is weighted by its share of that evidence, so the models reflect the whole feed rather than only the latest
batch. Evidence decays exponentially over time.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from tillwatch import schemas
from tillwatch.functions.dates import SECONDS_PER_DAY
from tillwatch.functions.outcomes import has_id
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.models.kmeans import measure_clusters
from tillwatch.models.logistic import update_fraud_model
from tillwatch.operators.alerts import with_reviewed_label
from tillwatch.operators.features import with_features
from tillwatch.operators.scoring import RiskScorer, with_model_inputs
from tillwatch.sizing import small_tasks
from tillwatch.sources.id_lookup import (
    ID_BLOOM_FILTER_OPTIONS,
    sort_by_id,
    filter_by_ids,
)
from tillwatch.sources.partitioned import BatchLog
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.warehouse import Warehouse, get_source_version
from tillwatch.streaming.history import ScoringHistory
from tillwatch.streaming.reviews import run_message_and_review_stream
from tillwatch.streaming.runner import AVAILABLE_NOW, Pace

# Half-life of a batch's contribution to the models, in days of feed arrival time.
HALF_LIFE_DAYS = 30.0

# Non-decaying priors, and the only evidence the deployed models start with: the curvature of the summed log
# loss per weight, and the member count per centroid.
MIN_CURVATURE = 25.0
MIN_CLUSTER_MEMBERS = 1_000

_EXAMPLE_COLUMNS = [*schemas.TRANSACTION_COLUMNS, *schemas.WINDOW_FEATURES]
_SCORED_MESSAGE_SCHEMA = schemas.build_schema(
    schemas.FEED_MESSAGE_SCHEMA,
    schemas.FEATURES_SCHEMA,
    schemas.SCORES_SCHEMA,
    model_version=IntegerType(),
)
_TRAINING_STATE_SCHEMA = schemas.build_schema(
    curvature=ArrayType(DoubleType()), members=ArrayType(DoubleType()), as_of=LongType()
)


@dataclass(frozen=True)
class Evidence:
    """Accumulated curvature per weight and member count per centroid, as of an arrival time in Unix seconds."""

    curvature: np.ndarray | float = 0.0
    members: np.ndarray | float = 0.0
    as_of: int | None = None

    def faded(self, now: int | None, half_life_days: float) -> "Evidence":
        """Return the evidence exponentially decayed to `now`. No decay applies if the batch has no later message."""
        if self.as_of is None:
            return replace(self, as_of=now)
        if now is None or now <= self.as_of:
            return self
        decay_factor = 0.5 ** ((now - self.as_of) / (half_life_days * SECONDS_PER_DAY))
        return Evidence(self.curvature * decay_factor, self.members * decay_factor, now)


class VersionedModelStore:
    """Stores versions of both models in a warehouse. Version 0 is the deployed pair; batch n saves version n + 1."""

    def __init__(self, warehouse: Warehouse, deployed: RiskScorer):
        self._spark = warehouse.spark
        self._deployed = deployed
        self._evidence = BatchLog(
            warehouse, "live_model_evidence", _TRAINING_STATE_SCHEMA
        )
        self._fraud = BatchLog(
            warehouse, "live_fraud_models", schemas.FRAUD_MODEL_SCHEMA
        )
        self._anomaly = BatchLog(
            warehouse, "live_anomaly_models", schemas.ANOMALY_MODEL_SCHEMA
        )

    def latest_version(self) -> int:
        return self._anomaly.last_batch_id() or 0

    def load(self, version: int) -> RiskScorer:
        if version == 0:
            return self._deployed
        fraud_model = FraudModel.from_table(self._fraud.read(version))
        return RiskScorer(
            fraud_model,
            AnomalyModel.from_table(self._anomaly.read(version)),
            self._deployed.rules,
        )

    def evidence(self, version: int) -> Evidence:
        if version == 0:
            return Evidence()
        curvature, members, as_of = self._evidence.read(version).first()
        return Evidence(np.array(curvature), np.array(members), as_of)

    def save(self, version: int, scorer: RiskScorer, evidence: Evidence) -> None:
        record = evidence.curvature, evidence.members, evidence.as_of
        self._evidence.append(
            version,
            create_small_dataframe(self._spark, [record], _TRAINING_STATE_SCHEMA),
        )
        self._fraud.append(version, scorer.fraud_model.to_table(self._spark))
        self._anomaly.append(version, scorer.anomaly_model.to_table(self._spark))


def learn(
    scorer: RiskScorer, evidence: Evidence, examples: DataFrame, points: DataFrame
) -> tuple[RiskScorer, Evidence]:
    """Update the classifier from `examples`, which must have a `label` column, and the centroids from `points`."""
    prior_curvature = evidence.curvature + np.full(
        len(scorer.fraud_model.weights), MIN_CURVATURE
    )
    fraud_model, batch_curvature = update_fraud_model(
        with_model_inputs(examples), scorer.fraud_model, "label", prior_curvature
    )

    (clustering,) = measure_clusters(with_model_inputs(points), [scorer.anomaly_model])
    members = evidence.members + clustering.members
    old_centroids = scorer.anomaly_model.coordinates
    step_size = clustering.members / (members + MIN_CLUSTER_MEMBERS)
    anomaly_model = replace(
        scorer.anomaly_model,
        coordinates=old_centroids
        + step_size[:, None] * (clustering.means - old_centroids),
    )
    updated_evidence = Evidence(
        evidence.curvature + batch_curvature, members, evidence.as_of
    )
    return RiskScorer(fraud_model, anomaly_model, scorer.rules), updated_evidence


def score_and_learn(
    feed: DataFrame,
    reviews: DataFrame,
    history: DataFrame,
    model_store: VersionedModelStore,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Append each transaction's scores to `learning_scores`, then train on its label and on new review verdicts.

    The centroids are updated from all new transactions. The classifier is trained on the labeled ones, and
    again on any feed or historical transaction when an analyst gives a verdict on it. The earlier
    transactions and reviews that a batch needs are looked up by id.
    """
    with scratch_scope(warehouse.spark), small_tasks(warehouse.spark):
        # Sorting by product within partitions improves shuffle compression.
        version = get_source_version(history)
        sorted_history = history.sortWithinPartitions("product_id")
        warehouse.renew(
            "history_features",
            version,
            lambda: with_features(sorted_history).filter(has_id()),
            **ID_BLOOM_FILTER_OPTIONS,
        )
    scores = BatchLog(warehouse, "learning_scores", _SCORED_MESSAGE_SCHEMA)
    all_reviews = BatchLog(warehouse, "learning_reviews", schemas.REVIEW_SCHEMA)
    scoring_history = ScoringHistory(warehouse, "learning_scores", history)

    def build_training_examples(
        new_messages: DataFrame, new_reviews: DataFrame, batch_id: int
    ) -> DataFrame:
        earlier_messages = (
            scores.read()
            .filter(F.col("model_version") < batch_id)
            .select(_EXAMPLE_COLUMNS)
        )
        newly_reviewed = filter_by_ids(
            warehouse.read("history_features").unionByName(earlier_messages),
            new_reviews,
        )
        candidates = new_messages.select(
            *_EXAMPLE_COLUMNS, F.lit(True).alias("_is_new")
        )
        candidates = materialize(
            candidates.unionByName(newly_reviewed.withColumn("_is_new", F.lit(False)))
        )
        labeled = with_reviewed_label(
            candidates, filter_by_ids(all_reviews.read(), candidates)
        )
        return materialize(
            labeled.filter("label IS NOT NULL AND (_is_new OR from_review)")
        )

    def process_batch(
        messages: DataFrame, new_reviews: DataFrame, batch_id: int
    ) -> None:
        scorer = model_store.load(batch_id)
        scored = materialize(
            scorer.score(scoring_history.with_features(messages)).withColumn(
                "model_version", F.lit(batch_id)
            )
        )
        scores.append(batch_id, sort_by_id(scored))
        all_reviews.append(batch_id, sort_by_id(new_reviews))
        (latest_arrival,) = messages.agg(F.max(F.unix_seconds("received_at"))).first()
        evidence = model_store.evidence(batch_id).faded(latest_arrival, half_life_days)
        model_store.save(
            batch_id + 1,
            *learn(
                scorer,
                evidence,
                build_training_examples(scored, new_reviews, batch_id),
                scored,
            ),
        )

    run_message_and_review_stream(
        feed, reviews, warehouse, "learning_scores", process_batch, trigger
    )
    return scores.read()


def compare_with_latest_scores(
    scores: DataFrame, model_store: VersionedModelStore
) -> DataFrame:
    """Return the scores that `score_and_learn` assigned on arrival alongside scores from the latest models."""
    latest_version = model_store.latest_version()
    arrival_scores = F.struct(
        "model_version", "fraud_prob", "anomaly_score", "risk_bucket"
    )
    rescored = model_store.load(latest_version).score(
        scores.withColumn("_on_arrival", arrival_scores)
    )
    return rescored.select(
        "feed_id",
        "transaction_id",
        "fraud_flag",
        "_on_arrival.*",
        F.lit(latest_version).alias("latest_version"),
        F.col("fraud_prob").alias("latest_fraud_prob"),
        F.col("anomaly_score").alias("latest_anomaly_score"),
    )
