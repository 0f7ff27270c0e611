"""Monetary arithmetic that is independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_col: str = "transaction_amount", unit: int = 1) -> Column:
    """Convert an amount to a double in units of `unit` cents.

    Doubles add and subtract integers exactly up to 2^53 and are much cheaper than decimals.
    A power-of-two `unit` delays overflow without losing precision. Fractional cents are preserved.
    """
    rounded_cents = f"rint({amount_col} * 100)"
    return F.expr(
        f"if({rounded_cents} / 100 = {amount_col}, {rounded_cents} / {unit}, {amount_col} / {unit} * 100)"
    )


def mean_from_cents(total_cents: Column, count: Column) -> Column:
    """Compute the mean amount from a total in cents, or null if `count` is zero."""
    return F.try_divide(total_cents, count * 100)


def mean_amount(amount_col: str = "transaction_amount") -> Column:
    """Return the mean of a group's non-null amounts, or null if there are none."""
    return mean_from_cents(F.sum(to_cents(amount_col)), F.count(amount_col))
