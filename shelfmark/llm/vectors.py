"""Shared helpers for the embedding operators."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, coalesce, exists, lit


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-empty and has no null, infinite or NaN components. Never returns null."""
    # Spark orders NaN above infinity, so the check on the maximum also catches NaN.
    is_bounded = (array_max(vector) < float("inf")) & (
        array_min(vector) > float("-inf")
    )
    return coalesce(
        is_bounded & ~exists(vector, lambda component: component.isNull()), lit(False)
    )
