"""Unsupervised anomaly detection with k-means. A row's anomaly score is its distance to the nearest centroid."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.literals import constant_array
from tillwatch.models.encoding import (
    MAX_PARAMETERS,
    CategoricalTerms,
    Encoding,
    evaluate_once,
)
from tillwatch.sources.small_tables import collect_at_most, create_small_dataframe

# Input features used to cluster transactions.
ANOMALY_NUMERIC_INPUTS = (
    "transaction_amount",
    "product_id",
    "is_return",
    "txn_30d",
    "returns_30d",
    "avg_price_30d",
)
ANOMALY_CATEGORICAL_INPUTS = ("store_location",)
ANOMALY_INPUTS = (*ANOMALY_NUMERIC_INPUTS, *ANOMALY_CATEGORICAL_INPUTS)


@dataclass(frozen=True, eq=False)
class AnomalyModel:
    """A k-means model. `coordinates` has one row per centroid, by ascending `centroid_ids`, and one column per term."""

    encoding: Encoding
    centroid_ids: tuple[int, ...]
    coordinates: np.ndarray

    @classmethod
    def from_records(
        cls, records: list[tuple[int, str, float, float, float]]
    ) -> "AnomalyModel":
        """Build a model from (centroid_id, term, center, spread, coordinate) records in any order."""
        encoding = Encoding.from_terms(tuple(record[1:4]) for record in records)
        coordinate_map = {
            (centroid_id, term): coordinate
            for centroid_id, term, _, _, coordinate in records
        }
        centroid_ids = tuple(sorted({centroid_id for centroid_id, _ in coordinate_map}))
        terms = encoding.terms
        if not coordinate_map or len(coordinate_map) != len(centroid_ids) * len(terms):
            raise ValueError(
                "an anomaly model needs at least one centroid, and the same terms for all centroids"
            )
        coordinates = [
            [coordinate_map[centroid_id, term] for term in terms]
            for centroid_id in centroid_ids
        ]
        return cls(encoding, centroid_ids, np.array(coordinates, dtype=float))

    @classmethod
    def from_table(cls, table: DataFrame) -> "AnomalyModel":
        parameters = table.select(schemas.ANOMALY_MODEL_SCHEMA.names)
        return cls.from_records(
            collect_at_most(parameters, MAX_PARAMETERS, "model parameters")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (centroid_id, *term, coordinate)
            for centroid_id, centroid in zip(self.centroid_ids, self.coordinates)
            for term, coordinate in zip(self.encoding.scaled_terms, centroid)
        ]
        return create_small_dataframe(
            spark, records, schemas.ANOMALY_MODEL_SCHEMA
        ).coalesce(1)

    @property
    def parameters(self) -> np.ndarray:
        """Slot values, concatenated by centroid: coordinates for numeric inputs, squared distances for category levels."""
        parts = []
        for centroid in self.coordinates:
            numeric_coords, categorical_coords = self.encoding.split(centroid)
            parts += [
                numeric_coords,
                *map(_squared_distances_by_level, categorical_coords),
            ]
        return np.concatenate(parts)

    def score(self, df: DataFrame, all_distances: bool = False) -> DataFrame:
        """Add `centroid_id`, the nearest centroid (the smallest id on a tie), and `anomaly_score`, its distance.

        With `all_distances`, `nearest_centroids_distance` lists every centroid with its distance, nearest first.
        """
        encoded = self.encoding.encode(
            df, _parameters=constant_array(self.parameters, "double")
        )
        with_distances = with_nearest_centroid(
            encoded, self.encoding, len(self.centroid_ids)
        )
        scores = {
            "centroid_id": constant_array(self.centroid_ids, "long")[F.col("_nearest")],
            "anomaly_score": F.sqrt("_least_square"),
        }
        if all_distances:
            pairs = [
                f"(sqrt(_square_{i}) AS distance, {id_}L AS id)"
                for i, id_ in enumerate(self.centroid_ids)
            ]
            entries = [
                f"(_near[{i}].id AS centroid_id, _near[{i}].distance AS distance)"
                for i in range(len(pairs))
            ]
            with_distances = with_distances.withColumn(
                "_near", F.expr(f"sort_array(array({', '.join(pairs)}))")
            )
            scores["nearest_centroids_distance"] = F.expr(
                f"array({', '.join(entries)})"
            )
        return with_distances.select(
            *[column for column in df.columns if column not in scores],
            evaluate_once(**scores),
        )

    def explain(self, scored: DataFrame) -> DataFrame:
        """Add `anomaly_term`, the term on which a scored row differs most from its centroid, and `anomaly_share`.

        `anomaly_share` is that term's fraction of the squared distance. Ties go to the first term in code point order.
        """
        slots = []
        for centroid in self.coordinates:
            numeric_coords, categorical_coords = self.encoding.split(centroid)
            slots += [
                (coord, feature.column)
                for feature, coord in zip(self.encoding.numbers, numeric_coords)
            ]
            for category, level_coords in zip(
                self.encoding.categories, categorical_coords
            ):
                slots += _max_squared_diff_by_level(category, level_coords)
        centroid_index = (
            F.array_position(
                constant_array(self.centroid_ids, "long"), F.col("centroid_id")
            )
            - 1
        )
        helper_columns = {
            "_parameters": constant_array(
                [float(parameter) for parameter, _ in slots], "double"
            ),
            "_first": centroid_index.cast("int") * self.encoding.slot_count,
        }

        numeric_slots, categorical_slots = self.encoding.slots_sql()
        squared_diffs = [
            f"pow({feature.encoded} - _parameters[_first + {slot}], 2)"
            for feature, slot in zip(self.encoding.numbers, numeric_slots)
        ]
        squared_diffs += [f"_parameters[_first + {slot}]" for slot in categorical_slots]
        return self.encoding.with_greatest(
            self.encoding.encode(scored, **helper_columns), squared_diffs, "_first"
        ).select(
            *scored.columns,
            constant_array([term for _, term in slots], "string")[F.col("_slot")].alias(
                "anomaly_term"
            ),
            F.try_divide("_greatest", F.col("anomaly_score") ** 2).alias(
                "anomaly_share"
            ),
        )


def with_nearest_centroid(
    encoded: DataFrame, encoding: Encoding, n_centroids: int
) -> DataFrame:
    """Find the nearest centroid for each encoded row, using the model's `_parameters` column.

    Adds each centroid's squared distance as `_square_<index>`, their minimum as `_least_square`,
    and the index of the first centroid at that minimum as `_nearest`.
    """
    squared_distances = {}
    for index in range(n_centroids):
        numeric_slots, categorical_slots = encoding.slots_sql(
            index * encoding.slot_count
        )
        diffs = [
            f"({feature.encoded} - _parameters[{slot}])"
            for feature, slot in zip(encoding.numbers, numeric_slots)
        ]
        parts = [f"{diff} * {diff}" for diff in diffs] + [
            f"_parameters[{slot}]" for slot in categorical_slots
        ]
        squared_distances[f"_square_{index}"] = " + ".join(parts)
    cases = [
        f"WHEN {name} THEN {index}" for index, name in enumerate(squared_distances)
    ]
    return encoded.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in squared_distances.items()]
    ).selectExpr(
        "*",
        f"least({', '.join(squared_distances)}, double('inf')) AS _least_square",
        f"CASE _least_square {' '.join(cases)} END AS _nearest",
    )


def _squared_distances_by_level(coordinates: np.ndarray) -> np.ndarray:
    """Return the squared distance over a category's one-hot terms, for an unknown value and then for each level."""
    squares = coordinates**2
    total = squares.sum()
    return np.append(total, total - squares + (1 - coordinates) ** 2)


def _max_squared_diff_by_level(
    category: CategoricalTerms, coordinates: np.ndarray
) -> list[tuple[float, str]]:
    """Return a category's largest squared difference and its term, for an unknown value and then for each level."""
    top_inactive_diffs = sorted(
        (-(coord**2), term) for coord, term in zip(coordinates, category.terms)
    )[:2]
    max_diffs = [top_inactive_diffs[0]] + [
        min(
            [
                (-((1 - coord) ** 2), term),
                *(other for other in top_inactive_diffs if other[1] != term),
            ]
        )
        for coord, term in zip(coordinates, category.terms)
    ]
    return [(-negated, term) for negated, term in max_diffs]
