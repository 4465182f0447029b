"""Running counts over streams of records, changes and reviews.

None of these jobs sets a watermark: duplicate ids, changes and reviews may arrive arbitrarily late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    zeroifnull,
)

from shelfmark.operators.changes import (
    CHANGE_ORDER,
    as_baseline_upserts,
    is_upsert,
    filter_newer_than_stored,
    get_latest_changes,
)
from shelfmark.operators.cleaning import with_clean_title, with_year_range
from shelfmark.operators.reviews import CONFIRMED, REJECTED
from shelfmark.operators.selection import join_registers
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.scratch import materialise
from shelfmark.sources.tables import cross_join_lookup
from shelfmark.streaming.job import StreamJob, UpsertStreamJob, deduplicate_stream

LATE_AFTER_HOURS = 24


class DuplicateIdWatch(UpsertStreamJob):
    """Reports each local id that a library has delivered more than once, with its distinct clean title count."""

    output_mode = "update"
    schema = (
        "library string, local_id string, occurrences bigint, first_record_id bigint, last_record_id bigint, "
        "title_count bigint"
    )
    keys = ("library", "local_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        # Deduplicate titles per id first, so the aggregation does not need a set of titles in each id's state.
        titles = with_clean_title(stream).select(*self.keys, "clean_title").dropna()
        distinct_titles = deduplicate_stream(titles, titles.columns)
        events = stream.select(*self.keys, "record_id").unionByName(
            distinct_titles, allowMissingColumns=True
        )
        id_stats = events.groupBy(*self.keys).agg(
            count("record_id").alias("occurrences"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            count("clean_title").alias("title_count"),
        )
        return id_stats.filter(col("occurrences") > 1)


class ReviewProgress(UpsertStreamJob):
    """Counts deduplicated match reviews per day and reviewer. Late reviews count towards their event date."""

    output_mode = "update"
    schema = (
        "review_day date, reviewer string, review_count bigint, confirmed_count bigint, rejected_count bigint, "
        "late_count bigint"
    )
    keys = ("review_day", "reviewer")

    def transform(self, stream: DataFrame) -> DataFrame:
        deadline = col("reviewed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        return (
            deduplicate_stream(stream, ["review_id"])
            .fillna({"reviewer": ""})
            .groupBy(col("reviewed_at").cast("date").alias("review_day"), "reviewer")
            .agg(
                count("*").alias("review_count"),
                count_if(col("decision") == CONFIRMED).alias("confirmed_count"),
                count_if(col("decision") == REJECTED).alias("rejected_count"),
                count_if(col("received_at") > deadline).alias("late_count"),
            )
        )


class RegisterCountStream(StreamJob):
    """Incrementally maintains candidate counts per register and listed library from a change feed.

    A keyed table stores each record's latest state. For each change that a batch actually applies, the record's
    old counts are decremented and its new ones incremented; the full catalogue is never recounted.
    """

    _STATE = ("record_id", "library", *YEAR_RANGE, "change_kind", *CHANGE_ORDER)
    _GROUP = ["register", "library"]

    def __init__(
        self,
        records: DataFrame,
        registers: DataFrame,
        libraries: DataFrame,
        folder: str,
    ):
        super().__init__(folder)
        spark = records.sparkSession
        states_schema = (
            "record_id bigint, library string, min_date int, max_date int, change_kind string, "
            "changed_at timestamp_ntz, change_id bigint"
        )
        counts_schema = "register string, library string, initial_records bigint, current_records bigint"
        self._registers = registers
        self._states = KeyedTable(
            spark, f"{folder}/states", states_schema, ["record_id"]
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", counts_schema, self._GROUP)
        if self._states.version < 0:
            self._states.replace(with_year_range(as_baseline_upserts(records)))
        if self._counts.version < 0:
            zero_counts = cross_join_lookup(registers, libraries).withColumn(
                "current_records", lit(0)
            )
            initial_counts = self._adjusted(zero_counts, self._states.read(), lit(1))
            self._counts.replace(
                initial_counts.withColumn("initial_records", col("current_records"))
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_year_range(stream).select(*self._STATE)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Read both tables at their pre-batch versions so that replaying the batch is idempotent.
        version = batch_id + 1
        stored = self._states.rows_matching(batch.select("record_id"), before=version)
        applied_changes = materialise(
            filter_newer_than_stored(get_latest_changes(batch), stored)
        )
        increments = applied_changes.select(*self._STATE, lit(1).alias("sign"))
        deltas = increments.unionByName(
            applied_changes.select("previous.*", lit(-1).alias("sign"))
        )
        self._states.upsert(applied_changes, version)
        self._counts.upsert(
            self._adjusted(self._counts.read(before=version), deltas, col("sign")),
            version,
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def _adjusted(
        self, counts: DataFrame, states: DataFrame, sign: Column
    ) -> DataFrame:
        candidates = join_registers(states.filter(is_upsert()), self._registers)
        net_deltas = candidates.groupBy(*self._GROUP).agg(F.sum(sign).alias("moved"))
        updated_count = col("current_records") + zeroifnull("moved")
        return counts.join(net_deltas, self._GROUP, "left").withColumn(
            "current_records", updated_count
        )
