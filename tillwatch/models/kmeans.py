"""K-means training for the anomaly model.

A single k-means run, such as MLlib's, can converge to a poor local optimum. Here, k-means|| (Bahmani et al., 2012)
first samples candidate centroids from the full dataset, each pass favouring rows far from the existing candidates,
and assigns every row to its nearest candidate. The resulting Voronoi cells are clustered with multiple restarts.
The top few results are evaluated on the full dataset, and the best is refined on it with one aggregation per iteration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tillwatch.functions.literals import explode_parameter_sets
from tillwatch.models.anomaly import (
    ANOMALY_CATEGORICAL_INPUTS,
    ANOMALY_NUMERIC_INPUTS,
    AnomalyModel,
    with_nearest_centroid,
)
from tillwatch.models.encoding import MAX_PARAMETERS, Encoding
from tillwatch.schemas import build_schema
from tillwatch.sources.small_tables import collect_at_most

NUM_CLUSTERS = 5

# Training stops when another iteration would reduce the total squared distance by less than this fraction.
MIN_GAIN = 0.002

_SEEDING_PASSES = 4
_DRAWS_PER_CLUSTER = 5
_RESTARTS = 20
_NUM_BEST_STARTS = 3


@dataclass(frozen=True, eq=False)
class Clustering:
    """A model's clustering summary for a dataset: each cluster's size and mean, and the total squared distance."""

    model: AnomalyModel
    members: np.ndarray
    means: np.ndarray
    cost: float

    def moved(self) -> AnomalyModel:
        """Return the model with each centroid updated to its cluster mean. Empty clusters keep their centroid."""
        return replace(self.model, coordinates=self.means)

    @property
    def cost_of_one_cluster(self) -> float:
        """The total squared distance of the points to their overall mean."""
        if not self.members.any():
            return 0.0
        overall_mean = np.average(self.means, axis=0, weights=self.members)
        within_cluster_cost = self.cost - self.members @ (
            (self.means - self.model.coordinates) ** 2
        ).sum(axis=1)
        return float(
            within_cluster_cost
            + self.members @ ((self.means - overall_mean) ** 2).sum(axis=1)
        )


def measure_clusters(df: DataFrame, models: Sequence[AnomalyModel]) -> list[Clustering]:
    """Compute each model's clustering summary in a single pass. The models must share an encoding."""
    encoding = models[0].encoding
    # Pad smaller models with copies of their own centroids. Ties always resolve to the originals.
    max_centroids = max(len(model.centroid_ids) for model in models)
    parameter_sets = [
        np.resize(model.parameters, max_centroids * encoding.slot_count)
        for model in models
    ]
    encoded_df = encoding.encode(df).select(
        *encoding.columns, explode_parameter_sets(parameter_sets)
    )
    return _aggregate_clusterings(
        with_nearest_centroid(encoded_df, encoding, max_centroids), models
    )


def _aggregate_clusterings(
    assigned_df: DataFrame, models: Sequence[AnomalyModel]
) -> list[Clustering]:
    """Aggregate encoded rows with `model` (an index), `_nearest` and `_least_square` into one summary per model."""
    encoding = models[0].encoding
    level_columns = [category.encoded for category in encoding.categories]
    value_columns = [term.encoded for term in encoding.numbers]
    stats_df = assigned_df.groupBy(
        "model", F.col("_nearest").alias("cluster"), *level_columns
    ).agg(
        F.count("*").alias("members"),
        F.sum("_least_square").alias("cost"),
        *[F.sum(column).alias(column) for column in value_columns],
    )

    cluster_sizes = [
        np.zeros(len(model.centroid_ids), dtype=np.int64) for model in models
    ]
    sums = [np.zeros_like(model.coordinates) for model in models]
    costs = [0.0] * len(models)
    for group in sorted(
        collect_at_most(
            stats_df, 2 * MAX_PARAMETERS, "pairs of cluster and category level"
        )
    ):
        cluster_sizes[group.model][group.cluster] += group.members
        costs[group.model] += group.cost
        numeric_sums, categorical_sums = encoding.split(
            sums[group.model][group.cluster]
        )
        numeric_sums += [group[column] for column in value_columns]
        for level_column, level_counts in zip(level_columns, categorical_sums):
            if group[level_column]:
                level_counts[group[level_column] - 1] += group.members

    means = [
        np.divide(
            total,
            sizes[:, None],
            out=model.coordinates.copy(),
            where=sizes[:, None] > 0,
        )
        for model, sizes, total in zip(models, cluster_sizes, sums)
    ]
    return [Clustering(*fields) for fields in zip(models, cluster_sizes, means, costs)]


def refine_centroids(
    df: DataFrame, model: AnomalyModel, iterations: int
) -> tuple[AnomalyModel, np.ndarray]:
    """Run k-means iterations from a model's centroids. Return the new model and the last iteration's cluster sizes."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    for _ in range(iterations):
        (clustering,) = measure_clusters(df, [model])
        if np.array_equal(clustering.means, model.coordinates):
            break
        model = clustering.moved()
    return model, clustering.members


def fit_clusterings(
    df: DataFrame, encoding: Encoding, cluster_counts: Sequence[int], seed: int = 42
) -> list[Clustering]:
    """Fit one model per cluster count, sharing each pass across models. The input is scanned multiple times.

    As in MLlib, a seed reproduces the same centroids only if the input has the same partitioning.
    """
    if min(cluster_counts) < 1:
        raise ValueError("the number of clusters must be at least 1")
    cells = _cluster_by_seed_candidates(
        df, encoding, _DRAWS_PER_CLUSTER * max(cluster_counts), seed
    )
    rng = np.random.default_rng(seed)
    initial_models = [
        _build_model(encoding, centroids)
        for k in cluster_counts
        for centroids in _select_initial_centroids(cells, k, rng)
    ]
    initial_fits = measure_clusters(df, initial_models)
    best_initial_fits = [
        min(
            (fit for fit in initial_fits if len(fit.members) == k),
            key=lambda fit: fit.cost,
        )
        for k in cluster_counts
    ]

    fits = [_fill_empty_clusters(df, fit) for fit in best_initial_fits]
    unconverged_indices = list(range(len(fits)))
    while unconverged_indices:
        updated_fits = zip(
            unconverged_indices,
            measure_clusters(df, [fits[i].moved() for i in unconverged_indices]),
        )
        improved_fits = {
            i: fit
            for i, fit in updated_fits
            if fit.cost < (1 - MIN_GAIN) * fits[i].cost
        }
        for i, fit in improved_fits.items():
            fits[i] = _fill_empty_clusters(df, fit)
        unconverged_indices = list(improved_fits)
    return fits


def fit_anomaly_model(
    df: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    numeric_columns: Sequence[str] = ANOMALY_NUMERIC_INPUTS,
    categories: Sequence[str] = ANOMALY_CATEGORICAL_INPUTS,
) -> AnomalyModel:
    """Fit centroids, numbered from 1, to standardised features. Materialise `df` first, as it is scanned repeatedly."""
    (fit,) = fit_clusterings(
        df, Encoding.fit(df, numeric_columns, categories), [num_clusters]
    )
    return fit.model


def _build_model(encoding: Encoding, coordinates: np.ndarray) -> AnomalyModel:
    return AnomalyModel(encoding, tuple(range(1, len(coordinates) + 1)), coordinates)


def _cluster_by_seed_candidates(
    df: DataFrame, encoding: Encoding, samples_per_pass: int, seed: int
) -> Clustering:
    """Sample candidates weighted by squared distance to the existing ones, then assign each row to its nearest."""
    encoded_df = encoding.encode(df).select(*encoding.columns)
    # Start at the origin, which is the mean of the standardised numeric features.
    candidates = _build_model(encoding, np.zeros((1, len(encoding.terms))))
    for pass_index in range(_SEEDING_PASSES):
        # Taking the smallest exponentially distributed keys gives a weighted sample without needing the total weight.
        sampling_key = F.try_divide(
            -F.log1p(-F.rand(seed + 1_000_003 * pass_index)), "_least_square"
        )
        keyed_df = _with_nearest_candidate(encoded_df, candidates).withColumn(
            "_wait", sampling_key
        )
        if sampled_rows := keyed_df.orderBy(F.asc_nulls_last("_wait")).take(
            samples_per_pass
        ):
            coordinates = np.vstack(
                [candidates.coordinates, encoding.to_points(sampled_rows)]
            )
            candidates = _build_model(encoding, np.unique(coordinates, axis=0))
    (cells,) = _aggregate_clusterings(
        _with_nearest_candidate(encoded_df, candidates).withColumn("model", F.lit(0)),
        [candidates],
    )
    return cells


def _with_nearest_candidate(
    encoded_df: DataFrame, candidates: AnomalyModel
) -> DataFrame:
    """Arrow version of `with_nearest_centroid` for around 100 centroids, where generated code is too large to compile."""
    value_columns = [term.encoded for term in candidates.encoding.numbers]
    category_slot_counts = [
        (category.encoded, len(category.levels) + 1)
        for category in candidates.encoding.categories
    ]
    parameters_by_slot = candidates.parameters.reshape(
        len(candidates.centroid_ids), -1
    ).T.copy()

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinates = parameters_by_slot[: len(value_columns)]
        for batch in batches:
            values = np.column_stack([batch[name].to_numpy() for name in value_columns])
            partial_sq_distances = np.einsum("ij,jk->ik", values, -2 * coordinates)
            offset = len(value_columns)
            partial_sq_distances += (coordinates**2).sum(axis=0)
            for name, slot_count in category_slot_counts:
                partial_sq_distances += parameters_by_slot[
                    offset + batch[name].to_numpy()
                ]
                offset += slot_count
            nearest = partial_sq_distances.argmin(axis=1)
            min_sq_distances = np.maximum(
                partial_sq_distances[np.arange(len(batch)), nearest]
                + (values**2).sum(axis=1),
                0,
            )
            yield batch.append_column("_nearest", pa.array(nearest)).append_column(
                "_least_square", pa.array(min_sq_distances)
            )

    return encoded_df.mapInArrow(
        assign_nearest,
        build_schema(
            encoded_df.schema, _nearest=LongType(), _least_square=DoubleType()
        ),
    )


def _select_initial_centroids(
    cells: Clustering, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the lowest-cost centroid sets from k-means++ restarts on the cells, each ordered by descending cluster size.

    A cell's cost for a centroid is its within-cell cost plus its size times the squared mean-to-centroid distance.
    """
    cell_means = cells.means
    weights = cells.members if cells.members.any() else np.ones(1)
    sq_norms = (cell_means**2).sum(axis=1)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms
            - 2 * centroids @ cell_means.T
            + (centroids**2).sum(axis=1, keepdims=True),
            0,
        )

    def run_kmeans() -> tuple[float, np.ndarray]:
        centroids = np.empty((0, cell_means.shape[1]))
        sampling_weights = weights
        for _ in range(num_clusters):
            sampling_weights = sampling_weights if sampling_weights.any() else weights
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_sq_distances(centroids).min(axis=0)
        cost = np.inf
        while True:
            sq_distances = compute_sq_distances(centroids)
            cost, previous_cost = sq_distances.min(axis=0) @ weights, cost
            membership = weights * (
                sq_distances.argmin(axis=0) == np.arange(num_clusters)[:, None]
            )
            sizes = membership.sum(axis=1)
            if cost >= (1 - MIN_GAIN) * previous_cost:
                return cost, centroids[np.argsort(-sizes, kind="stable")]
            np.divide(
                membership @ cell_means,
                sizes[:, None],
                out=centroids,
                where=sizes[:, None] > 0,
            )

    centroids_by_cost = {
        float(f"{cost:.9g}"): centroids
        for cost, centroids in (run_kmeans() for _ in range(_RESTARTS))
    }
    return [
        centroids_by_cost[cost] for cost in sorted(centroids_by_cost)[:_NUM_BEST_STARTS]
    ]


def _fill_empty_clusters(df: DataFrame, fit: Clustering) -> Clustering:
    """Relocate the centroids of empty clusters to the farthest points, as long as the cost decreases."""
    encoding = fit.model.encoding
    while fit.cost > 0 and not fit.members.all():
        farthest_df = fit.model.score(df).orderBy(F.desc("anomaly_score")).limit(1)
        coordinates = fit.model.coordinates.copy()
        coordinates[fit.members.argmin()] = encoding.to_points(
            encoding.encode(farthest_df).collect()
        )[0]
        (updated_fit,) = measure_clusters(
            df, [replace(fit.model, coordinates=coordinates)]
        )
        if updated_fit.cost >= fit.cost:
            break
        fit = updated_fit
    return fit
