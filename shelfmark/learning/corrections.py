"""Learn handwriting transcription errors and propose corrections for unmatched entries.

A misreading is the substring where a transcribed word differs from the catalogued one, such as `rn` for
`m`. Their frequencies are learned from confirmed matches. Each unmatched title is compared with the catalogue
titles for its year within an edit distance of two, and the candidate with the highest likelihood
is proposed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    arrays_zip,
    col,
    format_string,
    get,
    inline,
    least,
    length,
    lit,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.text import words
from shelfmark.matching.fuzzy import (
    ENTRY_TITLE,
    MAX_EDITS,
    RECORD_TITLE,
    TitleIndex,
    edit_distance_candidates,
)
from shelfmark.operators.edit_join import edit_distance
from shelfmark.operators.joins import broadcast_if_small, lookup_join
from shelfmark.operators.reviews import CONFIRMED
from shelfmark.sources.scratch import materialise

MISREADING_COLUMNS = ["read_as", "written"]

# Smoothing pseudocount, so misreadings absent from confirmed matches have a non-zero likelihood.
_UNSEEN_PSEUDOCOUNT = 0.1


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1,
        length(left),
        length(right),
    ).cast("int")


def _strip_prefix_and_reverse(pair: Column) -> Column:
    prefix_length = _common_prefix_length(*(pair[name] for name in MISREADING_COLUMNS))
    return struct(
        *(
            reverse(substr(pair[name], prefix_length + 1)).alias(name)
            for name in MISREADING_COLUMNS
        )
    )


def _extract_misreadings() -> Column:
    """Extract up to `MAX_EDITS` pairs of differing substrings from `left_text` and `right_text`.

    Titles are compared word by word, or as whole strings if a misreading has merged, split or shifted words.
    """
    left_words = words("left_text")
    right_words = words("right_text")
    word_pairs = arrays_zip(left_words, right_words).cast(
        "array<struct<read_as: string, written: string>>"
    )
    word_diffs = F.filter(word_pairs, lambda pair: pair["read_as"] != pair["written"])
    title_pair = array(
        struct(col("left_text").alias("read_as"), col("right_text").alias("written"))
    )
    diffs = when(
        (size(left_words) == size(right_words)) & (size(word_diffs) <= MAX_EDITS),
        word_diffs,
    ).otherwise(title_pair)
    # The first pass strips the common prefix; the second strips the common suffix and restores the order.
    return transform(
        transform(diffs, _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )


def learn_misreadings(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Count each (`read_as`, `written`) misreading in confirmed matches as `times_seen`."""
    confirmed = verdicts.filter(col("verdict") == CONFIRMED)
    pairs = lookup_join(
        confirmed,
        entries.select("entry_id", col("clean_title").alias("left_text")),
        ["entry_id"],
    )
    pairs = lookup_join(
        pairs,
        records.select("record_id", col("clean_title").alias("right_text")),
        ["record_id"],
    )
    near_matches = pairs.filter(
        edit_distance("left_text", "right_text", MAX_EDITS) > 0
    ).select("left_text", "right_text")
    return (
        near_matches.distinct()
        .select(inline(_extract_misreadings()))
        .groupBy(*MISREADING_COLUMNS)
        .agg(F.count("*").alias("times_seen"))
    )


def propose_corrections(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Propose the most likely similar catalogue title for each cleaned entry with no exact or confirmed match.

    `misreadings` lists the differences, and `times_seen` is the count of the rarest one in confirmed
    matches. `confidence` normalises the proposal's likelihood over all candidates plus the possibility
    that the entry is a different book, which is weighted as one unseen misreading.
    """
    verdicts = materialise(verdicts.filter(col("verdict") == CONFIRMED))
    index = TitleIndex.build(
        entries.join(verdicts.select("entry_id").distinct(), "entry_id", "left_anti"),
        records,
    )
    catalogue_titles = index.records.select(*RECORD_TITLE).distinct().toDF(*ENTRY_TITLE)
    unmatched = lookup_join(index.entries, catalogue_titles, ENTRY_TITLE, "left_anti")
    deduplicated_records = index.records.groupBy(*RECORD_TITLE).agg(
        F.min("record_id").alias("record_id")
    )
    candidates = edit_distance_candidates(
        TitleIndex(unmatched, index.records), deduplicated_records
    )

    # Look up misreadings without exploding the pair, so it is scored in the task that generated it.
    misreading_counts = materialise(learn_misreadings(verdicts, entries, records))
    distinct_count, total = misreading_counts.agg(
        F.count("*"), zeroifnull(F.sum("times_seen")) + 1
    ).first()
    enriched = with_columns_no_inline(candidates, {"found": _extract_misreadings()})
    for i in range(MAX_EDITS):
        with_join_keys = enriched.withColumns(
            {name: get("found", i)[name] for name in MISREADING_COLUMNS}
        )
        count_lookup = broadcast_if_small(
            misreading_counts.withColumnRenamed("times_seen", f"seen_{i}"),
            distinct_count,
        )
        enriched = lookup_join(with_join_keys, count_lookup, MISREADING_COLUMNS, "left")
    counts = F.slice(
        array(*(zeroifnull(f"seen_{i}") for i in range(MAX_EDITS))), 1, size("found")
    )
    likelihood = aggregate(
        counts, lit(1.0), lambda acc, count: acc * (count + _UNSEEN_PSEUDOCOUNT) / total
    )
    descriptions = transform(
        "found",
        lambda pair: format_string("'%s' for '%s'", pair["read_as"], pair["written"]),
    )
    proposal = struct(
        "likelihood",
        col("right_text").alias("corrected_title"),
        "record_id",
        sort_array(descriptions).alias("misreadings"),
        array_min(counts).alias("times_seen"),
    )
    confidence = F.max("likelihood") / (
        F.sum("likelihood") + _UNSEEN_PSEUDOCOUNT / total
    )
    scored = enriched.withColumn("likelihood", likelihood)
    proposals = scored.groupBy(*ENTRY_TITLE).agg(
        F.max(proposal).alias("best"), confidence.alias("confidence")
    )
    return lookup_join(index.entries, proposals, ENTRY_TITLE).select(
        "entry_id",
        col("left_text").alias("clean_title"),
        "best.corrected_title",
        "best.record_id",
        "best.misreadings",
        "best.times_seen",
        "confidence",
    )
