"""Column expressions for transaction outcomes: return status, return reason and fraud label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special values of return_reason, matched exactly.
NO_RETURN = "No Return"
DAMAGED = "Damaged"

# Analyst verdicts that confirm or dismiss an alert.
CONFIRMED = "fraud"
DISMISSED = "not_fraud"


def has_id() -> Column:
    return F.isnotnull("transaction_id")


def was_returned() -> Column:
    """Return true if return_reason indicates a return. A null reason counts as not returned."""
    return F.expr(f"return_reason IS NOT NULL AND return_reason != '{NO_RETURN}'")


def return_indicator() -> Column:
    """Compute the `is_return` model feature. Unlike `was_returned`, it treats a null reason as a return (1)."""
    return F.expr(f"int(return_reason IS DISTINCT FROM '{NO_RETURN}')")


def was_damaged() -> Column:
    return F.expr(f"return_reason <=> '{DAMAGED}'")


def is_fraud() -> Column:
    return F.expr("fraud_flag <=> 1")


def is_legitimate() -> Column:
    return F.expr("fraud_flag <=> 0")


def is_labeled() -> Column:
    """Return true if fraud_flag is 0 or 1. Any other value counts as unlabelled."""
    return F.expr("fraud_flag <=> 0 OR fraud_flag <=> 1")


def fraud_rate() -> Column:
    """Return the fraud rate among a group's labelled rows, or null if there are none."""
    return F.try_divide(F.count_if(is_fraud()), F.count_if(is_labeled()))


def verdict_label() -> Column:
    """Map an analyst's verdict to a training label, or null if it is undecided."""
    return F.expr(
        f"CASE verdict WHEN '{CONFIRMED}' THEN 1 WHEN '{DISMISSED}' THEN 0 END"
    )
