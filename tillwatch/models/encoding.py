"""Feature encoding: standardisation of numeric columns and one-hot encoding of categorical columns.

A model's inputs are called terms. `intercept` is always 1. `column=level` is 1 if the column equals the level
and 0 otherwise. Any other term names a numeric column, which is standardised; null is encoded as 0.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tillwatch.functions.literals import constant_array, double_sql
from tillwatch.sources.small_tables import collect_at_most, create_small_dataframe

INTERCEPT = "intercept"

# Model parameters are embedded in the query plan, so their count is checked when a model is loaded or trained.
MAX_PARAMETERS = 1_000_000

# Up to this many levels, a linear array search is faster than a hash join.
MAX_SEARCHED_LEVELS = 128


@dataclass(frozen=True)
class NumericTerm:
    """A numeric term, standardised as (column - center) / spread."""

    column: str
    center: float = 0.0
    spread: float = 1.0

    @property
    def encoded(self) -> str:
        """The name of the column that holds the standardised value."""
        return f"_value_{self.column}"

    @property
    def value_sql(self) -> str:
        if self.column == INTERCEPT:
            return "1D"
        if self.spread == 0:
            return "0D"
        return f"coalesce((`{self.column}` - {double_sql(self.center)}) / {double_sql(self.spread)}, 0D)"


@dataclass(frozen=True)
class CategoricalTerms:
    """The one-hot terms of a categorical column. At most one is 1, so each row stores only its level index."""

    column: str
    levels: tuple[str, ...]

    @property
    def encoded(self) -> str:
        """The name of the column that holds the 1-based level index, or 0 for null or unknown levels."""
        return f"_level_{self.column}"

    @property
    def terms(self) -> list[str]:
        return [f"{self.column}={level}" for level in self.levels]

    def locate(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the DataFrame, joined to a lookup table if there are many levels, and the level index expression."""
        if len(self.levels) <= MAX_SEARCHED_LEVELS:
            level_index = F.array_position(
                constant_array(self.levels, "string"), self._text
            ).cast("int")
            return df, F.zeroifnull(level_index)
        schema = (
            StructType().add(self.encoded, IntegerType()).add("_text", StringType())
        )
        lookup_df = create_small_dataframe(
            df.sparkSession, enumerate(self.levels, 1), schema
        )
        joined_df = df.join(
            F.broadcast(lookup_df), self._text == F.col("_text"), "left"
        ).drop("_text")
        return joined_df, F.zeroifnull(self.encoded)

    @property
    def _text(self) -> Column:
        return F.expr(f"string(`{self.column}`)")


@dataclass(frozen=True)
class Encoding:
    """All terms of a model in a fixed order: numeric terms, then the levels of each categorical column."""

    numbers: tuple[NumericTerm, ...]
    categories: tuple[CategoricalTerms, ...]

    @classmethod
    def from_terms(cls, terms: Iterable[tuple[str, float, float]]) -> "Encoding":
        """Build an encoding from (term, center, spread) tuples in any order."""
        numeric_terms = []
        levels_by_column = defaultdict(list)
        for term, center, spread in sorted(set(terms)):
            column, is_indicator, level = term.partition("=")
            if not column.isidentifier():
                raise ValueError(f"term {term!r} doesn't name a column")
            if is_indicator:
                levels_by_column[column].append(level)
            else:
                numeric_terms.append(NumericTerm(term, center, spread))
        encoding = cls(
            tuple(numeric_terms),
            tuple(
                CategoricalTerms(column, tuple(levels))
                for column, levels in levels_by_column.items()
            ),
        )
        if len(set(encoding.terms)) < len(encoding.terms):
            raise ValueError("a term is listed with two different centers or spreads")
        return encoding

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str] = (),
    ) -> "Encoding":
        """Fit the mean and sample standard deviation of numeric columns and the levels of categorical columns."""
        return cls.from_terms(
            [*_fit_scaling(df, numeric_columns), *_fit_levels(df, categorical_columns)]
        )

    @property
    def scaled_terms(self) -> list[tuple[str, float, float]]:
        """The (term, center, spread) tuples accepted by `from_terms`."""
        indicators = [
            (term, 0.0, 1.0) for category in self.categories for term in category.terms
        ]
        return [
            (term.column, term.center, term.spread) for term in self.numbers
        ] + indicators

    @property
    def terms(self) -> list[str]:
        return [term for term, _, _ in self.scaled_terms]

    @property
    def inputs(self) -> list[str]:
        """The columns that `encode` reads."""
        return sorted(
            {feature.column for feature in (*self.numbers, *self.categories)}
            - {INTERCEPT}
        )

    @property
    def columns(self) -> list[str]:
        """The columns that `encode` adds."""
        return [feature.encoded for feature in (*self.numbers, *self.categories)]

    def split(self, term_values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Split an array along its last axis into a numeric block and one block per categorical column."""
        end_offsets = np.cumsum(
            [len(self.numbers), *(len(category.levels) for category in self.categories)]
        )
        numeric_block, *categorical_blocks = np.split(
            term_values, end_offsets[:-1], axis=-1
        )
        return numeric_block, categorical_blocks

    @property
    def slot_count(self) -> int:
        return len(self.numbers) + sum(
            len(category.levels) + 1 for category in self.categories
        )

    def slots_sql(self, offset: int = 0) -> tuple[list[str], list[str]]:
        """Return SQL expressions for an encoded row's numeric and categorical slots (parameter array indices).

        Starting at `offset`, the array has one slot per numeric term. Each categorical column then has one slot
        for unknown levels and one per known level, so the per-row cost doesn't grow with the number of levels.
        """
        numeric_slots = [str(offset + slot) for slot in range(len(self.numbers))]
        categorical_slots = []
        start = offset + len(self.numbers)
        for category in self.categories:
            categorical_slots.append(f"{start} + {category.encoded}")
            start += len(category.levels) + 1
        return numeric_slots, categorical_slots

    def encode(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Add the standardised value of each numeric term and the level index of each categorical column."""
        columns = {term.encoded: F.expr(term.value_sql) for term in self.numbers}
        for category in self.categories:
            df, columns[category.encoded] = category.locate(df)
        return df.withColumns(columns | extra_columns)

    def with_greatest(
        self, encoded_df: DataFrame, value_exprs: Sequence[str], offset_sql: str = "0"
    ) -> DataFrame:
        """Add `_greatest`, the maximum of `value_exprs` (one SQL expression per feature), and its `_slot`.

        Ties go to the term that sorts first by code point. The intercept is excluded.
        """
        names = [term.column for term in self.numbers] + [
            f"{category.column}=" for category in self.categories
        ]
        sorted_entries = sorted(
            entry
            for entry in zip(names, value_exprs, chain(*self.slots_sql()))
            if entry[0] != INTERCEPT
        )
        return encoded_df.selectExpr(
            "*",
            f"cast(array({', '.join(expr for _, expr, _ in sorted_entries)}) AS array<double>) AS _amounts",
            f"cast(array({', '.join(slot for _, _, slot in sorted_entries)}) AS array<int>) AS _slots",
            "array_max(_amounts) AS _greatest",
            f"{offset_sql} + _slots[int(array_position(_amounts, _greatest)) - 1] AS _slot",
        )

    def to_points(self, encoded_rows: Sequence[Row]) -> np.ndarray:
        """Convert a small number of encoded rows to a dense matrix with one column per term."""
        blocks = [
            np.array(
                [[row[term.encoded] for term in self.numbers] for row in encoded_rows]
            )
        ]
        for category in self.categories:
            level_indices = np.array([[row[category.encoded]] for row in encoded_rows])
            blocks.append(level_indices == np.arange(1, len(category.levels) + 1))
        return np.hstack(blocks)


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns in a single-row generator so the optimiser can't inline them into downstream filters.

    A filter containing several copies of a model expression compiles to a method too large for the JVM to optimise.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def _fit_scaling(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, float, float]]:
    # Merging partial aggregates can give a constant column a standard deviation just above 0, hence the range check.
    agg_exprs = [
        F.struct(
            F.avg(column), F.when(F.min(column) < F.max(column), F.stddev_samp(column))
        )
        for column in columns
    ]
    stats = df.agg(*agg_exprs).first()
    return [
        (column, mean or 0.0, stddev or 0.0)
        for column, (mean, stddev) in zip(columns, stats)
    ]


def _fit_levels(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, float, float]]:
    if not columns:
        return []
    row_terms = F.array(*[F.concat(F.lit(f"{column}="), column) for column in columns])
    terms_df = df.select(F.explode(row_terms).alias("term")).dropna().distinct()
    return [
        (row.term, 0.0, 1.0)
        for row in collect_at_most(terms_df, MAX_PARAMETERS, "category levels")
    ]
