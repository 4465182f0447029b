"""Exact title matching between a stream and a static table.

The joins run per micro-batch rather than in the streaming plan, where Spark cannot split a skewed title partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from shelfmark.matching.exact import (
    ENTRY_KEY,
    matches_entry_year,
    join_on_title,
    aggregate_title_spans,
    with_match_summary,
)
from shelfmark.operators.changes import CHANGE_ORDER, is_upsert
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import clean_entries, is_matchable
from shelfmark.operators.joins import broadcast_if_small, lookup_join
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import materialise, stage_table
from shelfmark.streaming.job import AppendStreamJob, UpsertStreamJob, deduplicate_stream

_MATCH_COLUMNS = (*CHANGE_ORDER, "record_id", "library")


def _prefilter_by_batch_titles(static_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the static rows whose title hash occurs in a staged batch.

    For a small batch, the static side is scanned but not shuffled.
    """
    title_hash = xxhash64("clean_title").alias("title_hash")
    batch_hashes = broadcast_if_small(
        batch.select(title_hash).distinct(), batch.count()
    )
    return lookup_join(
        static_df.select("*", title_hash), batch_hashes, ["title_hash"], "left_semi"
    ).drop("title_hash")


class EntryMatchStream(AppendStreamJob):
    """Reports which libraries already hold the book for each incoming register entry.

    The records are cleaned and aggregated once, when the job is created, rather than per batch.
    """

    schema = "entry_id bigint, clean_title string, match_count bigint, holders array<string>, first_record_id bigint"

    def __init__(self, records: DataFrame, folder: str):
        super().__init__(records.sparkSession, folder)
        self._spans = materialise(aggregate_title_spans(clean_records(records)))

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_entries(stream).select("entry_id", *ENTRY_KEY)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        entries = stage_table(batch, "entries")
        return with_match_summary(
            entries, _prefilter_by_batch_titles(self._spans, entries)
        )


class FoundEntryAlerts(UpsertStreamJob):
    """Emits an alert for each unmatched entry that an incoming catalogue change matches.

    The streaming state holds only the change ids seen so far. Each batch is aggregated by title and year
    range, matched, and upserted into the stored alerts. There is no watermark, since even a very late change
    may have the earliest event time.
    """

    schema = (
        "entry_id bigint, find_count bigint, change_id bigint, record_id bigint, library string, "
        "changed_at timestamp_ntz"
    )
    keys = ("entry_id",)

    def __init__(self, entries: DataFrame, records: DataFrame, folder: str):
        super().__init__(entries.sparkSession, folder)
        match_summary = with_match_summary(
            clean_entries(entries).filter(is_matchable()),
            aggregate_title_spans(clean_records(records)),
        )
        unmatched = match_summary.filter(col("match_count") == 0).select(
            "entry_id", *ENTRY_KEY
        )
        # Spark can only split a skewed title partition if its rows come from many map tasks.
        self._missing = materialise(unmatched.repartition("entry_id"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.filter(is_upsert()).select(*_MATCH_COLUMNS, "title", "date"),
            ["change_id"],
        )

    def finds_in(self, batch: DataFrame) -> DataFrame:
        """Return the `find_count` and `first` match for each unmatched entry that a batch of new upserts matches."""
        changes = clean_records(batch).withColumns(
            {"find_count": lit(1), "first": struct(*_MATCH_COLUMNS)}
        )
        spans = stage_table(
            _aggregate_matches(changes, "clean_title", *YEAR_RANGE), "changed_titles"
        )
        candidates = _prefilter_by_batch_titles(self._missing, spans)
        matches = _aggregate_matches(
            join_on_title(candidates, spans).filter(matches_entry_year()), *ENTRY_KEY
        )
        return lookup_join(candidates, matches, ENTRY_KEY).drop(*ENTRY_KEY)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        new_matches = materialise(self.finds_in(batch))
        stored = self.table.rows_matching(new_matches.select("entry_id"))
        combined = new_matches.unionByName(
            stored.select(
                "entry_id", "find_count", struct(*_MATCH_COLUMNS).alias("first")
            )
        )
        return _aggregate_matches(combined, "entry_id").select(
            "entry_id", "find_count", "first.*"
        )


def _aggregate_matches(matches: DataFrame, *keys: str) -> DataFrame:
    return matches.groupBy(*keys).agg(
        F.sum("find_count").alias("find_count"), F.min("first").alias("first")
    )
