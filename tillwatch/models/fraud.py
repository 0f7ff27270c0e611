"""Supervised logistic regression model that predicts the probability that a transaction is fraudulent."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.literals import constant_array
from tillwatch.models.encoding import MAX_PARAMETERS, Encoding, evaluate_once
from tillwatch.sources.small_tables import collect_at_most, create_small_dataframe

# The classifier's input features.
FRAUD_NUMERIC_INPUTS = ("txn_30d", "returns_30d", "avg_price_30d", "transaction_amount")
FRAUD_CATEGORICAL_INPUTS = ("product_category", "store_location", "return_reason")
FRAUD_INPUTS = (*FRAUD_NUMERIC_INPUTS, *FRAUD_CATEGORICAL_INPUTS)


@dataclass(frozen=True, eq=False)
class FraudModel:
    """A logistic regression model with one weight per term of the encoding."""

    encoding: Encoding
    weights: np.ndarray

    @classmethod
    def from_records(
        cls, records: list[tuple[str, float, float, float]]
    ) -> "FraudModel":
        """Build a model from (term, center, spread, weight) records in any order."""
        if not records:
            raise ValueError("a fraud model needs at least one term")
        encoding = Encoding.from_terms(tuple(record[:3]) for record in records)
        weights_by_term = {term: weight for term, _, _, weight in records}
        return cls(
            encoding,
            np.array([weights_by_term[term] for term in encoding.terms], dtype=float),
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "FraudModel":
        parameters_df = model_df.select(schemas.FRAUD_MODEL_SCHEMA.names)
        return cls.from_records(
            collect_at_most(parameters_df, MAX_PARAMETERS, "model parameters")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (*term, weight)
            for term, weight in zip(self.encoding.scaled_terms, self.weights)
        ]
        return create_small_dataframe(
            spark, records, schemas.FRAUD_MODEL_SCHEMA
        ).coalesce(1)

    @property
    def parameters(self) -> np.ndarray:
        """The weight for each of the encoding's slots. Unknown levels have weight 0."""
        numeric_weights, categorical_weights = self.encoding.split(self.weights)
        return np.concatenate(
            [
                numeric_weights,
                *(np.append(0.0, weights) for weights in categorical_weights),
            ]
        )

    def score(self, df: DataFrame, output_column: str = "fraud_prob") -> DataFrame:
        """Add a fraud probability column, which is never null."""
        probability = F.expr(f"1 / (1 + exp(-({logit_sql(self.encoding)})))")
        scored_df = self._encode(df.drop(output_column)).select(
            "*", evaluate_once(**{output_column: probability})
        )
        return scored_df.drop("_parameters", *self.encoding.columns)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add each row's largest positive logit contribution as `fraud_contribution` and its term as `fraud_term`.

        Both are null if no feature increases the logit. Ties go to the term that sorts first by code point.
        """
        terms = [term.column for term in self.encoding.numbers]
        terms += [
            term
            for category in self.encoding.categories
            for term in (None, *category.terms)
        ]
        is_positive = F.col("_greatest") > 0
        return self.encoding.with_greatest(
            self._encode(df), _contributions_sql(self.encoding)
        ).select(
            *df.columns,
            F.when(is_positive, constant_array(terms, "string")[F.col("_slot")]).alias(
                "fraud_term"
            ),
            F.when(is_positive, F.col("_greatest")).alias("fraud_contribution"),
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        return self.encoding.encode(
            df, _parameters=constant_array(self.parameters, "double")
        )


def logit_sql(encoding: Encoding) -> str:
    """Return a SQL expression for the log odds of fraud. Requires encoded rows with a `_parameters` column."""
    return " + ".join(_contributions_sql(encoding))


def _contributions_sql(encoding: Encoding) -> list[str]:
    """Return a SQL expression for weight times value for each numeric term, then for each categorical column."""
    numeric_slots, categorical_slots = encoding.slots_sql()
    numeric_exprs = [
        f"_parameters[{slot}] * {term.encoded}"
        for term, slot in zip(encoding.numbers, numeric_slots)
    ]
    return numeric_exprs + [f"_parameters[{slot}]" for slot in categorical_slots]
