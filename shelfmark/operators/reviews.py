"""Aggregate manual reviews of whether a register entry and a catalogue record are the same work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

CONFIRMED = "confirmed"
REJECTED = "rejected"
OPEN = "open"
PAIR_KEY = ["entry_id", "record_id"]


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one verdict per reviewed pair: the latest confirmation or rejection, or `open` if there is none.

    Timestamp ties are broken by the highest `review_id`. Duplicate reviews are counted once.
    """
    decision = col("decision")
    conclusive_review = when(
        decision.isin(CONFIRMED, REJECTED),
        struct("reviewed_at", "review_id", "decision"),
    )
    pairs = reviews.groupBy(*PAIR_KEY).agg(
        F.max(conclusive_review).alias("latest"),
        count_distinct("review_id").alias("review_count"),
        (
            (count_if(decision == CONFIRMED) > 0) & (count_if(decision == REJECTED) > 0)
        ).alias("disputed"),
    )
    return pairs.select(
        *PAIR_KEY,
        coalesce("latest.decision", lit(OPEN)).alias("verdict"),
        col("latest.reviewed_at").alias("decided_at"),
        "review_count",
        "disputed",
    )


def decided_pairs(reviews: DataFrame) -> DataFrame:
    """Return the pairs that are currently confirmed or rejected, with `verdict` and `decided_at`."""
    return (
        current_verdicts(reviews)
        .filter(col("verdict") != OPEN)
        .select(*PAIR_KEY, "verdict", "decided_at")
    )
