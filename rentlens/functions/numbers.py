"""SQL fragments for numbers that may be null, NaN or infinite.

Spark treats NaN as greater than any number, so ``x > 0`` alone does not filter it out.
"""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Return a SQL predicate that ``value`` is neither NaN nor infinite. Nulls propagate."""
    return f"(abs({value}) < double('Infinity'))"


def is_positive(value: str) -> str:
    """Return a SQL predicate that ``value`` is finite and greater than zero. Nulls propagate."""
    return f"({value} > 0 AND {value} < double('Infinity'))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def count_true(conditions: Iterable[str]) -> str:
    """Return SQL that counts the true conditions. For bin edge checks, this is the bin index."""
    return (
        "("
        + " + ".join(["0", *(f"int({condition})" for condition in conditions)])
        + ")"
    )
