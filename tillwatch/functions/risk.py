"""Rules for deriving predictions, labels and alerts from `fraud_prob` and `anomaly_score`."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.literals import double_sql

# Possible values of hybrid_risk_label.
LIKELY_FRAUD = "Likely Fraud (Supervised)"
ANOMALOUS = "Anomalous (Unsupervised)"
NORMAL = "Normal"


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for fraud probability and anomaly score. A null score never meets a threshold.

    Fraud is predicted at or above `fraud_prob_limit`. A row is anomalous above `anomalous_score`,
    but raises an anomaly alert only above the stricter `anomaly_score_limit`.
    """

    fraud_prob_limit: float = 0.5
    anomaly_score_limit: float = 4.0
    anomalous_score: float = 3.0

    @property
    def _fraud(self) -> str:
        return f"fraud_prob >= {double_sql(self.fraud_prob_limit)}"

    @property
    def _anomalous(self) -> str:
        return f"anomaly_score > {double_sql(self.anomalous_score)}"

    @property
    def _severe(self) -> str:
        return f"anomaly_score > {double_sql(self.anomaly_score_limit)}"

    def predicts_fraud(self) -> Column:
        return F.expr(f"({self._fraud}) IS TRUE")

    def is_anomalous(self) -> Column:
        return F.expr(f"({self._anomalous}) IS TRUE")

    def is_flagged(self) -> Column:
        """Return true for rows that are not labelled normal."""
        return F.expr(f"({self._fraud} OR {self._anomalous}) IS TRUE")

    def is_alert(self) -> Column:
        """Return a filter for the medium and high risk buckets, kept simple to allow predicate pushdown."""
        return F.expr(f"{self._fraud} OR {self._severe}")

    def label(self) -> Column:
        return F.expr(
            f"if({self._fraud}, '{LIKELY_FRAUD}', if({self._anomalous}, '{ANOMALOUS}', '{NORMAL}'))"
        )

    def bucket(self) -> Column:
        """Return the risk bucket (LOW, MEDIUM or HIGH) based on how many models raise an alert."""
        return F.expr(
            f"array('LOW', 'MEDIUM', 'HIGH')[if({self._fraud}, 1, 0) + if({self._severe}, 1, 0)]"
        )


DEFAULT_RULES = RiskRules()


def class_probabilities() -> Column:
    """Return an array of (label, prob) structs for both classes, or null if `fraud_prob` is null."""
    probabilities_sql = (
        "array((0 AS label, 1 - fraud_prob AS prob), (1 AS label, fraud_prob AS prob))"
    )
    return F.expr(f"if(fraud_prob IS NULL, NULL, {probabilities_sql})")


def probability_of_fraud(
    probabilities: Column | str = "predicted_fraud_flag_probs",
) -> Column:
    """Extract the class 1 probability from an unordered array of (label, prob) structs, or null if absent."""
    return F.get(F.filter(probabilities, lambda entry: entry["label"] == 1), 0)["prob"]
