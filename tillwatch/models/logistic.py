"""Logistic regression training for the fraud model.

Newton's method converges in a few passes over the data, whereas MLlib's L-BFGS takes seventy to
several hundred on these inputs. Each pass is a single aggregation that returns the gradient and the
Hessian entries for co-occurring terms. The resulting sparse system is solved by conjugate gradients,
so the same method handles small models and those with thousands of levels caused by misspellings.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.literals import explode_parameter_sets
from tillwatch.models.encoding import INTERCEPT, Encoding
from tillwatch.models.fraud import (
    FRAUD_CATEGORICAL_INPUTS,
    FRAUD_INPUTS,
    FRAUD_NUMERIC_INPUTS,
    FraudModel,
    logit_sql,
)

# Maximum number of aggregates collected per pass. Exceeding it raises an error rather than truncating.
MAX_HESSIAN_ENTRIES = 20_000_000

# Training stops when the objective is estimated to be within this tolerance of its minimum.
TOLERANCE = 1e-5

_MAX_PASSES = 200
# A categorical column's one-hot terms sum to the intercept, so the Hessian is singular without damping.
_DAMPING = 1e-10
# Sentinel row indices, unused by any term, for the aggregates returned alongside the Hessian.
_GRADIENT, _LOSS, _COUNT = -1, -2, -3


def fit_fraud_model(
    df: DataFrame, label_column: str = "fraud_flag", strength: float = 0.0
) -> FraudModel:
    """Fit the classifier to rows labelled 0 or 1. Materialise `df` first, as it is scanned repeatedly.

    The objective is the mean log loss plus an L2 penalty of `strength / 2` times the sum of squared weights,
    excluding the intercept. If there are no labelled rows, all weights are 0.
    """
    return fit_fraud_models(df, [strength], label_column)[0]


def fit_fraud_models(
    df: DataFrame, strengths: Sequence[float], label_column: str = "fraud_flag"
) -> list[FraudModel]:
    """Fit one model per regularisation strength, sharing each pass across models. See `fit_fraud_model`."""
    if min(strengths) < 0:
        raise ValueError("the regularisation strength can't be negative")
    labeled_df = _filter_labeled_rows(
        df.select(label_column, *FRAUD_INPUTS), label_column
    )
    feature_encoding = Encoding.fit(
        labeled_df, FRAUD_NUMERIC_INPUTS, FRAUD_CATEGORICAL_INPUTS
    )
    encoding = Encoding.from_terms(
        [(INTERCEPT, 0.0, 1.0), *feature_encoding.scaled_terms]
    )
    encoded_df = _encode_examples(labeled_df, encoding)
    zero_model = FraudModel(encoding, np.zeros(len(encoding.terms)))
    (loss_at_zero,) = _compute_losses(encoded_df, [zero_model])
    if not loss_at_zero.rows:
        return [zero_model] * len(strengths)
    is_penalised = np.array(encoding.terms) != INTERCEPT
    optimisers = []
    for strength in strengths:
        # Regularisation makes the optimum unique, and scaling the tolerance by its strength brings each weight close to it.
        tolerance = TOLERANCE * min(strength or 1, 1)
        optimisers.append(
            _Optimiser(
                _initialize_model(zero_model, loss_at_zero, strength),
                0.0,
                strength * is_penalised,
                tolerance,
            )
        )
    _run_optimisers(optimisers, encoded_df)
    return [optimiser.model for optimiser in optimisers]


def update_fraud_model(
    df: DataFrame, model: FraudModel, label_column: str, prior_precision: np.ndarray
) -> tuple[FraudModel, np.ndarray]:
    """Minimise the total log loss plus, for each weight, half its `prior_precision` times its squared change.

    Return the updated model and the Hessian diagonal of the total log loss: the precision to add for future updates.
    """
    encoded_df = _encode_examples(
        _filter_labeled_rows(df, label_column), model.encoding
    )
    row_count = encoded_df.count()
    if not row_count:
        return model, np.zeros(len(model.weights))
    optimiser = _Optimiser(model, model.weights, prior_precision / row_count, TOLERANCE)
    _run_optimisers([optimiser], encoded_df)
    return optimiser.model, optimiser.loss.curvature * row_count


def _filter_labeled_rows(df: DataFrame, label_column: str) -> DataFrame:
    return df.filter(F.col(label_column).isin(0, 1)).withColumn(
        "_label", F.col(label_column).cast("double")
    )


def _encode_examples(labeled_df: DataFrame, encoding: Encoding) -> DataFrame:
    return encoding.encode(labeled_df).select("_label", *encoding.columns)


@dataclass(frozen=True)
class _Loss:
    """Mean log loss and its derivatives. The Hessian has diagonal `curvature` and off-diagonal `coupling` at `pairs`."""

    rows: float
    mean: float
    gradient: np.ndarray
    curvature: np.ndarray
    pairs: np.ndarray
    coupling: np.ndarray

    def newton_step(self, gradient: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """Solve (Hessian + penalty) @ step = -gradient by conjugate gradients with a diagonal preconditioner."""
        diagonal, (row_indices, column_indices), num_terms = (
            self.curvature + penalty + _DAMPING,
            self.pairs,
            len(gradient),
        )
        step, residual = np.zeros(num_terms), -gradient
        direction = residual / diagonal
        residual_sq = initial_residual_sq = residual @ direction
        # Exact arithmetic needs at most `num_terms` iterations. Any iterate is a descent direction, checked by the next pass.
        for _ in range(10 * num_terms):
            if residual_sq <= 1e-14 * initial_residual_sq:
                break
            hessian_product = diagonal * direction + np.bincount(
                row_indices, self.coupling * direction[column_indices], num_terms
            )
            hessian_product += np.bincount(
                column_indices, self.coupling * direction[row_indices], num_terms
            )
            step_size = residual_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            residual_sq, previous_residual_sq = (
                residual @ (residual / diagonal),
                residual_sq,
            )
            direction = (
                residual / diagonal + residual_sq / previous_residual_sq * direction
            )
        return step


@dataclass
class _Optimiser:
    """Newton optimiser state for one model: the best model so far and the next step to try.

    The objective is the mean log loss plus, for each weight, half its `penalty` times its squared distance from `anchor`.
    """

    model: FraudModel
    anchor: np.ndarray | float
    penalty: np.ndarray
    tolerance: float
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    gradient: np.ndarray | None = None
    loss: _Loss | None = None
    is_done: bool = False

    @property
    def trial(self) -> FraudModel:
        return replace(self.model, weights=self.model.weights + self.step)

    def observe(self, loss: _Loss) -> None:
        """Given the trial model's loss, accept the step if it lowers the objective and backtrack otherwise."""
        delta = self.trial.weights - self.anchor
        objective = loss.mean + self.penalty @ delta**2 / 2
        gradient = loss.gradient + self.penalty * delta
        if objective < self.objective:
            self.model, self.objective, self.gradient, self.loss = (
                self.trial,
                objective,
                gradient,
                loss,
            )
            self.step = loss.newton_step(gradient, self.penalty)
            # Floor the tolerance, as much smaller improvements would be lost to rounding error in the sums.
            self.is_done = -gradient @ self.step / 2 < max(self.tolerance, 1e-11)
        else:
            # The step overshot. Backtrack to where the tangents at its endpoints intersect.
            start_slope = self.gradient @ self.step
            end_slope = gradient @ self.step
            step_fraction = (self.objective - objective + end_slope) / (
                end_slope - start_slope
            )
            self.step = self.step * np.clip(step_fraction, 0.001, 0.5)


def _run_optimisers(optimisers: list[_Optimiser], encoded_df: DataFrame) -> None:
    """Run the optimisers until all have converged, sharing one pass over the data per iteration."""
    for _ in range(_MAX_PASSES):
        for optimiser, loss in zip(
            optimisers,
            _compute_losses(encoded_df, [optimiser.trial for optimiser in optimisers]),
        ):
            optimiser.observe(loss)
        optimisers = [optimiser for optimiser in optimisers if not optimiser.is_done]
        if not optimisers:
            return
    raise ArithmeticError(f"the fraud model did not converge in {_MAX_PASSES} passes")


def _initialize_model(
    zero_model: FraudModel, loss_at_zero: _Loss, strength: float
) -> FraudModel:
    """Initialise each level's weight from its empirical log odds, which saves about half the passes.

    With zero weights every probability is 1/2, so an indicator's curvature and gradient give its row and fraud counts.
    """
    terms = zero_model.encoding.terms
    intercept_index = terms.index(INTERCEPT)
    level_slice = slice(len(zero_model.encoding.numbers), None)
    row_counts = 4 * loss_at_zero.curvature * loss_at_zero.rows
    fraud_counts = row_counts / 2 - loss_at_zero.gradient * loss_at_zero.rows
    base_rate = (fraud_counts[intercept_index] + 0.5) / (
        row_counts[intercept_index] + 1
    )
    rates = (fraud_counts[level_slice] + base_rate) / (row_counts[level_slice] + 1)
    curvature = row_counts[level_slice] / loss_at_zero.rows * rates * (1 - rates)

    weights = np.zeros(len(terms))
    weights[intercept_index] = np.log(base_rate / (1 - base_rate))
    weights[level_slice] = (
        (np.log(rates / (1 - rates)) - weights[intercept_index])
        * curvature
        / (curvature + strength)
    )
    return replace(zero_model, weights=weights)


def _compute_losses(encoded_df: DataFrame, models: Sequence[FraudModel]) -> list[_Loss]:
    """Compute each model's loss in a single pass. The models must share an encoding."""
    encoding = models[0].encoding
    aggregates = _sums(encoded_df, models).limit(MAX_HESSIAN_ENTRIES + 1).toArrow()
    if len(aggregates) > MAX_HESSIAN_ENTRIES:
        raise ValueError(
            f"found more than {MAX_HESSIAN_ENTRIES} pairs of terms that occur together"
        )
    aggregates = aggregates.sort_by(
        [(name, "ascending") for name in ("model", "row", "column")]
    )
    model_indices, *entry_arrays = (column.to_numpy() for column in aggregates.columns)
    num_terms = len(encoding.terms)
    # Slots for unknown levels have no term and map to -1.
    slot_to_term = (
        FraudModel(encoding, np.arange(1, num_terms + 1)).parameters.astype(int) - 1
    )

    def build_loss(row: np.ndarray, column: np.ndarray, total: np.ndarray) -> _Loss:
        count = total[row == _COUNT].sum()
        mean = total / max(count, 1)
        row_term = slot_to_term[np.maximum(row, 0)]
        column_term = slot_to_term[column]
        gradient, curvature = (
            np.bincount(
                column_term[mask & (column_term >= 0)],
                mean[mask & (column_term >= 0)],
                num_terms,
            )
            for mask in (row == _GRADIENT, row == column)
        )
        is_off_diagonal = (
            (row >= 0) & (row != column) & (row_term >= 0) & (column_term >= 0)
        )
        pairs = np.stack([row_term[is_off_diagonal], column_term[is_off_diagonal]])
        return _Loss(
            count,
            mean[row == _LOSS].sum(),
            gradient,
            curvature,
            pairs,
            mean[is_off_diagonal],
        )

    return [
        build_loss(*(array[model_indices == index] for array in entry_arrays))
        for index in range(len(models))
    ]


def _sums(encoded_df: DataFrame, models: Sequence[FraudModel]) -> DataFrame:
    """Aggregate the Hessian's upper triangle (by slot), gradient, loss and count into (model, row, column, total) rows.

    Rows with the same categorical levels differ only in a few numeric values, so they are pre-aggregated. Factor 0 is
    the constant 1, the value of their active indicators; the other factors are the numeric terms.
    """
    encoding = models[0].encoding
    group_keys = ["model", *(category.encoded for category in encoding.categories)]
    factors = ["1", *(term.encoded for term in encoding.numbers)]
    numeric_slots, categorical_slots = encoding.slots_sql()
    factor_slots = [
        *enumerate(numeric_slots, 1),
        *((0, slot) for slot in categorical_slots),
    ]
    entries = [
        (_COUNT, 0, "double(count(*))"),
        (_LOSS, 0, "sum(ln(1 + _odds) + greatest(_logit, 0) - _label * _logit)"),
        *((_GRADIENT, slot, f"sum(_error * {factors[i]})") for i, slot in factor_slots),
        *(
            (
                row,
                column,
                f"sum(_curvature * {factors[min(i, j)]} * {factors[max(i, j)]})",
            )
            for (i, row), (j, column) in combinations_with_replacement(factor_slots, 2)
        ),
    ]
    rows_sql, columns_sql, totals_sql = (
        f"array({', '.join(map(str, exprs))})" for exprs in zip(*entries)
    )
    # Use the odds of the less likely class, which can't overflow even for extreme logits.
    return (
        encoded_df.select(
            "*", explode_parameter_sets([model.parameters for model in models])
        )
        .selectExpr(
            "*",
            f"{logit_sql(encoding)} AS _logit",
            "exp(-abs(_logit)) AS _odds",
            "if(_logit > 0, 1, _odds) / (1 + _odds) - _label AS _error",
            "_odds / ((1 + _odds) * (1 + _odds)) AS _curvature",
        )
        .groupBy(*group_keys)
        .agg(F.expr(f"{totals_sql} AS totals"))
        .selectExpr(
            "model",
            f"inline(arrays_zip({rows_sql}, {columns_sql}, totals)) AS (row, column, total)",
        )
        .groupBy("model", "row", "column")
        .agg(F.sum("total").alias("total"))
    )
