"""The monitoring views, served from stored scores."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from tillwatch.concurrency import map_concurrently
from tillwatch.jobs.stages import refresh_scores
from tillwatch.plans import alerts, anomalies, defects, inputs, risk, scoring
from tillwatch.schemas import build_schema
from tillwatch.sizing import small_tasks, estimate_task_count
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.small_tables import create_small_dataframe
from tillwatch.sources.tables import DataDir, DataFolder
from tillwatch.sources.warehouse import Warehouse

# Each view, with the column whose total shows at a glance whether it has changed.
VIEWS = {
    alerts.suspicious_transactions: "anomaly_score",
    anomalies.sigma_outliers: "anomaly_score",
    anomalies.anomaly_view: "anomaly_score",
    scoring.hybrid_rows_with_probability: "fraud_prob",
    risk.store_risk: "avg_fraud_prob",
    risk.product_risk: "avg_fraud_prob",
    anomalies.cluster_profile: "avg_anomaly_score",
    risk.risk_trend: "transactions_7d",
    defects.defect_flags: "damaged_returns",
}

_SUMMARY_SCHEMA = build_schema(
    view_name=StringType(),
    view_rows=LongType(),
    total=DoubleType(),
    rescored=BooleanType(),
)


def refresh_dashboard(
    spark: SparkSession, data_dir: DataDir, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the nine `dashboard_<view>` tables from stored scores, and list each with its rows and a control total.

    The warehouse's features and scores are renewed first, but only if the transactions or a model have changed
    since they were built. `rescored` tells whether they had.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    folder = data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
    folder = replace(folder, stages=warehouse.location)

    def serve(view) -> tuple[str, int, float, bool]:
        table = warehouse.replace(f"dashboard_{view.__name__}", view(spark, folder))
        rows, total = table.agg(F.count("*"), F.sum(VIEWS[view])).first()
        return view.__name__, rows, float(total or 0), rescored

    history = inputs.read_history(spark, folder)
    with scratch_scope(spark), small_tasks(spark, estimate_task_count(history)):
        rescored = refresh_scores(warehouse, history, inputs.load_scorer(spark, folder))
        return create_small_dataframe(
            spark, map_concurrently(spark, serve, VIEWS), _SUMMARY_SCHEMA
        )
