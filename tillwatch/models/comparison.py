"""Comparison of anomaly models on the same dataset."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.models.anomaly import AnomalyModel
from tillwatch.schemas import build_schema
from tillwatch.sources.small_tables import create_small_dataframe

_CHANGES_SCHEMA = build_schema(
    alerts=LongType(),
    new_alerts=LongType(),
    dropped_alerts=LongType(),
    moved_rows=LongType(),
)
_QUALITY_SCHEMA = build_schema(
    total_rows=LongType(),
    mean_squared_distance=DoubleType(),
    davies_bouldin_index=DoubleType(),
)
_COMPARISON_SCHEMA = build_schema(
    build_schema(model_name=StringType()), _QUALITY_SCHEMA, _CHANGES_SCHEMA
)


def compare_clusterings(
    df: DataFrame, models: Mapping[str, AnomalyModel], rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each model's cluster cohesion, separation and changes from the baseline in a single pass.

    The first model is the baseline. Changes are counted per row: new alerts, dropped alerts and cluster reassignments.
    """
    for index, model in enumerate(models.values()):
        prediction = F.struct("centroid_id", "anomaly_score")
        df = model.score(df).withColumn(f"_verdict_{index}", prediction)
    predictions = F.posexplode(
        F.array(*[f"_verdict_{index}" for index in range(len(models))])
    ).alias("model", "own")
    is_alert, is_baseline_alert = (
        F.col(f"{name}.anomaly_score") > rules.anomaly_score_limit
        for name in ("own", "_verdict_0")
    )
    # Safe to collect: there is at most one row per centroid.
    cluster_stats = sorted(
        df.select("_verdict_0", predictions)
        .groupBy("model", F.col("own.centroid_id").alias("centroid_id"))
        .agg(
            F.count("*").alias("members"),
            F.avg("own.anomaly_score").alias("scatter"),
            F.sum(F.col("own.anomaly_score") ** 2).alias("squares"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & ~is_baseline_alert).alias("new_alerts"),
            F.count_if(~is_alert & is_baseline_alert).alias("dropped_alerts"),
            F.count_if(
                F.col("own.centroid_id") != F.col("_verdict_0.centroid_id")
            ).alias("moved_rows"),
        )
        .collect()
    )
    records = []
    for index, (name, model) in enumerate(models.items()):
        clusters = [cluster for cluster in cluster_stats if cluster.model == index]
        row_count, cost, *changes = (
            sum(row[field] for row in clusters)
            for field in ("members", "squares", *_CHANGES_SCHEMA.names)
        )
        centroids = model.coordinates[
            [model.centroid_ids.index(cluster.centroid_id) for cluster in clusters]
        ]
        davies_bouldin = davies_bouldin_index(
            centroids, np.array([cluster.scatter for cluster in clusters])
        )
        records.append(
            (
                name,
                row_count,
                cost / row_count if row_count else None,
                davies_bouldin,
                *changes,
            )
        )
    return create_small_dataframe(df.sparkSession, records, _COMPARISON_SCHEMA)


def davies_bouldin_index(centroids: np.ndarray, scatters: np.ndarray) -> float | None:
    """Return the mean of each cluster's maximum ratio of summed scatter to centroid distance. Lower is better.

    Pairs with identical centroids are skipped, so the result is None with fewer than two distinct centroids.
    """
    max_ratios = []
    for centroid, scatter in zip(centroids, scatters):
        distances = np.linalg.norm(centroids - centroid, axis=1)
        if distances.any():
            max_ratios.append(
                ((scatters + scatter)[distances > 0] / distances[distances > 0]).max()
            )
    return float(np.mean(max_ratios)) if max_ratios else None
