"""Batch jobs that build the hybrid risk table, either by training models or by using pretrained ones."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.jobs.load import load_if_missing
from tillwatch.jobs.report import write_report
from tillwatch.jobs.stages import anomaly_origin, scores_origin
from tillwatch.jobs.steps import StepOutcome, run_steps
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.models.fraud import FraudModel
from tillwatch.models.kmeans import NUM_CLUSTERS, fit_anomaly_model
from tillwatch.models.logistic import fit_fraud_model
from tillwatch.operators.evaluation import classifier_metrics
from tillwatch.operators.features import feature_table
from tillwatch.operators.scoring import (
    RiskScorer,
    anomaly_table,
    with_fraud_prob,
    with_model_inputs,
    with_risk,
)
from tillwatch.schemas import FEATURE_TABLE_COLUMNS
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.warehouse import (
    ANOMALY_MODEL,
    FEATURES,
    FRAUD_MODEL,
    FRAUD_MODEL_METRICS,
    HYBRID_DETECTION,
    KMEANS_SCORED,
    TRANSACTIONS,
    Warehouse,
    get_source_version,
)

logger = logging.getLogger(__name__)


def saved_model_metrics(
    warehouse: Warehouse,
    model_table: str,
    eval_table: str,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate a saved classifier on a warehouse table containing features and labels."""
    scored_df = with_fraud_prob(
        warehouse.read(eval_table), FraudModel.from_table(warehouse.read(model_table))
    )
    return classifier_metrics(scored_df, rules=rules)


def _write_table(
    warehouse: Warehouse, table_name: str, df: DataFrame, origin: str
) -> StepOutcome:
    return StepOutcome(table_rows=warehouse.replace(table_name, df, origin).count())


def _write_features(warehouse: Warehouse, transactions: DataFrame) -> StepOutcome:
    return _write_table(
        warehouse,
        FEATURES,
        feature_table(transactions),
        get_source_version(transactions),
    )


@dataclass
class ScoringJob:
    """Batch job that builds the hybrid risk table from transactions and two pretrained model tables."""

    warehouse: Warehouse
    transactions: DataFrame
    fraud_model: DataFrame
    anomaly_model: DataFrame
    rules: RiskRules = DEFAULT_RULES
    _scorer: RiskScorer | None = field(default=None, init=False)

    def run(self) -> DataFrame:
        """Run all steps and return the hybrid table. An invalid model fails the job before any table is overwritten."""
        steps = {
            "models": self._read_models,
            "features": self._build_features,
            "hybrid": self._label_risk,
        }
        with scratch_scope(self.warehouse.spark):
            run_steps(self.warehouse, "scoring", steps)
        return self.warehouse.read(HYBRID_DETECTION)

    def _read_models(self) -> None:
        models = FraudModel.from_table(self.fraud_model), AnomalyModel.from_table(
            self.anomaly_model
        )
        self._scorer = RiskScorer(*models, self.rules)

    def _build_features(self) -> StepOutcome:
        return _write_features(self.warehouse, self.transactions)

    def _label_risk(self) -> StepOutcome:
        origin = scores_origin(self.warehouse.origin(FEATURES), self._scorer)
        return _write_table(
            self.warehouse,
            HYBRID_DETECTION,
            self._scorer.score(self.warehouse.read(FEATURES)),
            origin,
        )


@dataclass(frozen=True)
class RiskJob:
    """End-to-end job that loads a CSV export, trains both models, and writes the hybrid table and report.

    Steps share data only through the warehouse, so each can be run separately. To recover from a
    failure, rerun the job: the loaded transactions are reused and all other outputs are overwritten.
    """

    warehouse: Warehouse
    csv_path: str
    report_folder: str
    num_clusters: int = NUM_CLUSTERS
    rules: RiskRules = DEFAULT_RULES

    def run(self) -> DataFrame:
        """Run all steps and return the hybrid table."""
        steps = {
            "dataset": self.create_namespace,
            "load": self.load,
            "features": self.build_features,
            "train_logreg": self.train_fraud_model,
            "evaluate_logreg": self.evaluate_fraud_model,
            "train_kmeans": self.train_anomaly_model,
            "score_anomalies": self.score_anomalies,
            "hybrid": self.label_risk,
            "charts": self.write_report,
        }
        with scratch_scope(self.warehouse.spark):
            run_steps(self.warehouse, "risk", steps)
        return self.warehouse.read(HYBRID_DETECTION)

    def create_namespace(self) -> StepOutcome:
        return StepOutcome(reused=not self.warehouse.create_namespace())

    def load(self) -> StepOutcome:
        return load_if_missing(self.warehouse, self.csv_path)

    def build_features(self) -> StepOutcome:
        return _write_features(self.warehouse, self.warehouse.read(TRANSACTIONS))

    def train_fraud_model(self) -> None:
        self.warehouse.replace(
            FRAUD_MODEL,
            fit_fraud_model(self._features()).to_table(self.warehouse.spark),
        )

    def evaluate_fraud_model(self) -> None:
        """Evaluate the classifier on its training data and save the metrics."""
        metrics = saved_model_metrics(self.warehouse, FRAUD_MODEL, FEATURES, self.rules)
        logger.info(
            "fraud model: %s",
            self.warehouse.replace(FRAUD_MODEL_METRICS, metrics).first().asDict(),
        )

    def train_anomaly_model(self) -> None:
        model = fit_anomaly_model(
            with_model_inputs(self._features()), self.num_clusters
        )
        self.warehouse.replace(ANOMALY_MODEL, model.to_table(self.warehouse.spark))

    def score_anomalies(self) -> StepOutcome:
        model = self._anomaly_model()
        origin = anomaly_origin(self.warehouse.origin(FEATURES), model)
        return _write_table(
            self.warehouse,
            KMEANS_SCORED,
            anomaly_table(self._features(), model),
            origin,
        )

    def label_risk(self) -> StepOutcome:
        """Add fraud predictions and risk labels to the anomaly-scored rows, refreshing stale anomaly scores first."""
        scorer = RiskScorer(self._fraud_model(), self._anomaly_model(), self.rules)
        source_version = self.warehouse.origin(FEATURES)
        if self.warehouse.origin(KMEANS_SCORED) != anomaly_origin(
            source_version, scorer.anomaly_model
        ):
            self.score_anomalies()
        clustered_df = self.warehouse.read(KMEANS_SCORED).withColumn(
            "anomaly_type", F.lit(None).cast("string")
        )
        input_df = clustered_df.select(
            *FEATURE_TABLE_COLUMNS, "is_return", "centroid_id", "anomaly_score"
        )
        labelled_df = with_risk(
            with_fraud_prob(input_df, scorer.fraud_model), self.rules
        )
        return _write_table(
            self.warehouse,
            HYBRID_DETECTION,
            labelled_df,
            scores_origin(source_version, scorer),
        )

    def write_report(self) -> None:
        write_report(
            self.warehouse.read(HYBRID_DETECTION),
            self.warehouse.read(TRANSACTIONS),
            self.report_folder,
        )

    def _features(self) -> DataFrame:
        return self.warehouse.read(FEATURES)

    def _fraud_model(self) -> FraudModel:
        return FraudModel.from_table(self.warehouse.read(FRAUD_MODEL))

    def _anomaly_model(self) -> AnomalyModel:
        return AnomalyModel.from_table(self.warehouse.read(ANOMALY_MODEL))
