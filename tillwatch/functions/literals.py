"""Helpers for embedding thresholds and model parameters in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return a SQL expression for the exact double value. Spark would parse a bare `0.3` as a decimal."""
    return f"double('{float(value)!r}')"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array column from JSON-serializable values.

    `F.lit(list)` makes one JVM call per element. A JSON literal takes one call, and the optimiser parses it once.
    """
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(
        F.lit(json.dumps(elements, allow_nan=False)), f"array<{element_type}>"
    )


def explode_parameter_sets(parameter_sets: Sequence[np.ndarray]) -> Column:
    """Explode the parameter sets into one row each, with columns `model` and `_parameters`.

    This lets several models share a single pass over the data. Generator output is also not inlined
    into Spark's generated code, so all passes of a training run reuse the same compiled code.
    """
    parameter_arrays = constant_array(
        [parameters.tolist() for parameters in parameter_sets], "array<double>"
    )
    return F.posexplode(parameter_arrays).alias("model", "_parameters")
