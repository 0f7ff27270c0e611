"""Brute-force NumPy reference implementations of the library's Spark computations."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillwatch.plans.sql import expand_subqueries

FRAUD_INPUTS = (
    ["txn_30d", "returns_30d", "avg_price_30d", "transaction_amount"],
    ["product_category", "store_location", "return_reason"],
)
ANOMALY_INPUTS = (
    [
        "transaction_amount",
        "product_id",
        "is_return",
        "txn_30d",
        "returns_30d",
        "avg_price_30d",
    ],
    ["store_location"],
)


def load_scored_history(data_dir: str) -> pd.DataFrame:
    return run_sql(expand_subqueries("FROM $normalized_history"), data_dir).to_pandas()


def encode(
    df: pd.DataFrame, train_df: pd.DataFrame, numbers: list[str], categories: list[str]
) -> pd.DataFrame:
    """Standardise numeric columns and one-hot encode categorical columns, fitting both on `train_df`."""
    features = {
        name: (df[name] - train_df[name].mean()) / (train_df[name].std() or np.nan)
        for name in numbers
    }
    for name in categories:
        features |= {
            f"{name}={value}": df[name] == value
            for value in train_df[name].dropna().unique()
        }
    return pd.DataFrame(features).astype(float).fillna(0)


def log_loss(labels, probabilities) -> float:
    return -np.log(
        np.where(labels == 1, probabilities, 1 - probabilities).clip(1e-15)
    ).mean()


def auc(labels, scores) -> float:
    score_diffs = np.subtract.outer(
        np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
    )
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def fit_reference_classifier(
    train_df: pd.DataFrame, labels: pd.Series, reg_param: float = 0.0
):
    """Fit an L2-regularised logistic regression and return a function that predicts probabilities."""

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), encode(df, train_df, *FRAUD_INPUTS)])

    x = build_design_matrix(train_df)
    y = labels.to_numpy(float)
    penalty = np.append(0, np.full(x.shape[1] - 1, reg_param))
    weights = np.zeros(x.shape[1])
    for _ in range(150):
        p = sigmoid(x @ weights)
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(penalty + 1e-9)
        weights -= 0.3 * np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + penalty * weights
        )
    return lambda df: sigmoid(build_design_matrix(df) @ weights)


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def cost(points: np.ndarray, centroids: np.ndarray) -> float:
    return squared_distances(points, centroids).min(axis=1).mean()


def update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[assignments == i].mean(axis=0) if i in assignments else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def best_kmeans_cost(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest mean squared distance across several k-means++ restarts on the full dataset."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(8):
        centroids = rng.choice(points, 1)
        while len(centroids) < n_clusters:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(12):
            centroids = update_centroids(points, centroids)
        costs.append(cost(points, centroids))
    return min(costs)


def kernel_density(values: np.ndarray, grid: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the bandwidth (Scott's rule) and the Gaussian kernel density estimate at each grid point."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-((np.subtract.outer(grid, values) / bandwidth) ** 2) / 2)
    return bandwidth, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
