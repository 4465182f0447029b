"""Incrementally update the table of current match verdicts from new reviews."""

from pyspark.sql import DataFrame

from shelfmark.operators.reviews import PAIR_KEY, current_verdicts
from shelfmark.sources.keyed_table import KeyedTable

_REVIEW_SCHEMA = "review_id bigint, entry_id bigint, record_id bigint, decision string, reviewed_at timestamp_ntz"
_VERDICT_SCHEMA = (
    "entry_id bigint, record_id bigint, verdict string, decided_at timestamp_ntz, review_count bigint, "
    "disputed boolean"
)


def merge_reviews(reviews: DataFrame, folder: str) -> DataFrame:
    """Upsert verdicts for the pairs in `reviews` into the table in `folder` and return the table.

    The review history is stored alongside the verdicts, so late-arriving or redelivered reviews are
    evaluated against the pair's full history.
    """
    spark = reviews.sparkSession
    history = KeyedTable(spark, f"{folder}/reviews", _REVIEW_SCHEMA, ["review_id"])
    verdicts = KeyedTable(spark, f"{folder}/verdicts", _VERDICT_SCHEMA, PAIR_KEY)
    history.insert_missing(reviews.dropDuplicates(["review_id"]))
    verdicts.upsert(current_verdicts(history.rows_matching(reviews.select(*PAIR_KEY))))
    return verdicts.read()
