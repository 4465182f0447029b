"""Build the manual match review queue and detect stale verdicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    nullifzero,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfmark.functions.text import words
from shelfmark.functions.titles import normalise_text
from shelfmark.matching.exact import ENTRY_KEY, matches_entry_year
from shelfmark.operators.changes import is_upsert, filter_supported_changes
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import is_matchable
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import forward_fill, number_rows
from shelfmark.operators.reviews import CONFIRMED, PAIR_KEY, REJECTED
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import materialise

QUEUE_LENGTH = 3

_ANY_PUBLISHER = ""
_CANDIDATE_LIST_KEY = [*ENTRY_KEY, "phrase"]


def _word_ngrams(tokens: Column, lengths: Column) -> Column:
    """Return all word n-grams of the given lengths."""

    def build_ngrams(length: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - length + 1, lit(0)))
        return transform(
            start_tokens,
            lambda _, start: array_join(F.slice(tokens, start + 1, length), " "),
        )

    return flatten(transform(lengths, build_ngrams))


def _rank_tier(rank: Column) -> Column:
    """Bucket ranks into exponentially growing tiers: ranks 0 to 3 are tier 1, 4 to 7 tier 2, 8 to 15 tier 3, etc."""
    return F.length(F.bin(shiftright(rank, 1)))


def _candidate_lists(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each library's matches and their rank (`place`) per requested title, year and publisher phrase."""
    request_keys = materialise(requests.select(*_CANDIDATE_LIST_KEY).distinct())
    lengths = collect_set(nullifzero(size(words("phrase")))).alias("lengths")
    matches = lookup_join(
        records, request_keys.groupBy(*ENTRY_KEY).agg(lengths), ["clean_title"]
    ).filter(matches_entry_year())
    publisher_words = words(coalesce(normalise_text("publisher"), lit("")))
    phrases = array_union(
        lit([_ANY_PUBLISHER]), _word_ngrams(col("imprint"), col("lengths"))
    )
    record_phrases = matches.withColumn("imprint", publisher_words).select(
        *ENTRY_KEY, explode(phrases).alias("phrase"), "library", "record_id"
    )
    candidates = materialise(
        lookup_join(record_phrases, request_keys, _CANDIDATE_LIST_KEY, "left_semi")
    )
    return number_rows(
        candidates, [*_CANDIDATE_LIST_KEY, "library"], ["record_id"], "place"
    )


def build_review_queue(
    entries: DataFrame,
    records: DataFrame,
    verdicts: DataFrame,
    queue_length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the top undecided exact matches for each entry and library with no confirmed match.

    Records whose publisher contains the entry's `publisher_key` as whole words rank first, with ties broken
    by record id. Candidate lists are built once per title, year and publisher, and each entry reads only
    the first `queue_length` candidates of a list plus one for each of its own rejections.
    """
    verdicts = materialise(verdicts)
    rejected = verdicts.filter(col("verdict") == REJECTED).select(*PAIR_KEY)
    confirmed = verdicts.filter(col("verdict") == CONFIRMED)
    confirmed_keys = lookup_join(
        confirmed, records.select("record_id", "library"), ["record_id"]
    ).select("entry_id", "library")

    phrases = explode(array_compact(array(lit(_ANY_PUBLISHER), "publisher_key")))
    requests = materialise(
        entries.filter(is_matchable()).select(
            "entry_id", *ENTRY_KEY, phrases.alias("phrase")
        )
    )
    candidate_lists = _candidate_lists(requests, records).withColumn(
        "tier", _rank_tier(col("place"))
    )
    requested_tiers = (
        requests.join(rejected.groupBy("entry_id").count(), "entry_id", "left")
        .withColumn("depth", zeroifnull("count") + queue_length)
        .withColumn("tier", explode(sequence(lit(1), _rank_tier(col("depth") - 1))))
    )
    candidates = (
        lookup_join(requested_tiers, candidate_lists, [*_CANDIDATE_LIST_KEY, "tier"])
        .filter(col("place") < col("depth"))
        .groupBy("entry_id", "library", "record_id")
        .agg(bool_or(col("phrase") != _ANY_PUBLISHER).alias("publisher_agrees"))
        .join(rejected, PAIR_KEY, "left_anti")
    )
    undecided = lookup_join(
        candidates, confirmed_keys.distinct(), ["entry_id", "library"], "left_anti"
    )
    rank_window = Window.partitionBy("entry_id", "library").orderBy(
        desc("publisher_agrees"), "record_id"
    )
    ranked = undecided.withColumn("queue_rank", row_number().over(rank_window))
    return ranked.filter(col("queue_rank") <= queue_length).select(
        "entry_id", "library", "queue_rank", "record_id", "publisher_agrees"
    )


def outdated_verdicts(
    verdicts: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return verdicts whose record has since changed, with the reason: `withdrawn`, `title_changed` or `years_changed`.

    Each record's state as of a verdict is found by forward-filling over a single timeline of changes and
    verdicts. This avoids a many-to-many join for records that are frequently changed and reviewed.
    """
    verdicts = materialise(verdicts)

    def get_record_states(df: DataFrame, exists: Column) -> DataFrame:
        cleaned = clean_records(
            lookup_join(df, verdicts.select("record_id").distinct(), ["record_id"])
        )
        state = struct(
            exists.alias("exists"), "clean_title", struct(*YEAR_RANGE).alias("years")
        )
        return cleaned.withColumn("state", state)

    change_events = get_record_states(
        filter_supported_changes(changes), is_upsert()
    ).select("record_id", col("changed_at").alias("at"), "change_id", "state")
    events = materialise(
        change_events.unionByName(
            verdicts.select("record_id", col("decided_at").alias("at")),
            allowMissingColumns=True,
        )
        .groupBy("record_id", "at")
        .agg(max_by("state", "change_id").alias("state"))
    )
    # Split the timeline into hourly blocks for the forward fill.
    hour = struct(col("at").cast("date"), F.hour("at"))
    timeline = forward_fill(
        events, ["record_id"], ["at"], col("state"), "earlier", hour
    )
    boundary_states = (
        events.dropna(subset="state")
        .groupBy("record_id")
        .agg(max_by("state", "at").alias("now"))
        .join(
            get_record_states(records, lit(True)).select(
                "record_id", col("state").alias("original")
            ),
            "record_id",
            "left",
        )
    )
    reviewed_state = coalesce("state", "earlier", "original")
    current_state = col("now")
    reason = (
        when(~current_state["exists"], "withdrawn")
        .when(
            ~current_state["clean_title"].eqNullSafe(reviewed_state["clean_title"]),
            "title_changed",
        )
        .when(current_state["years"] != reviewed_state["years"], "years_changed")
    )
    stale = lookup_join(timeline, boundary_states, ["record_id"]).filter(
        reviewed_state["exists"] & reason.isNotNull()
    )
    reasons = stale.select(
        "record_id", col("at").alias("decided_at"), reason.alias("reason")
    )
    return lookup_join(verdicts, reasons, ["record_id", "decided_at"]).select(
        *PAIR_KEY, "verdict", "reason"
    )
