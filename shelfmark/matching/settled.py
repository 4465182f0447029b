"""Resolve which libraries hold each registered book, using the strongest evidence: a verdict or else a title rule.

Entry-record candidate pairs are never enumerated. If a rule is the strongest with an undecided candidate for
an entry and library, then all of its undecided candidates there take its status. It is therefore enough to
count each rule's candidates by title and subtract the few that were rejected for the entry.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from shelfmark.matching.exact import matches_entry_year
from shelfmark.matching.fuzzy import (
    ENTRY_TITLE,
    RECORD_TITLE,
    TitleIndex,
    edit_distance_candidates,
    overlapping_title_pairs,
    shortened_title_pairs,
    title_rules,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.reviews import CONFIRMED, PAIR_KEY, REJECTED
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import stage_table

# Match statuses in order of precedence, strongest first.
STATUSES = (
    CONFIRMED,
    "exact",
    "edit_distance",
    "short_title",
    "word_overlap",
    REJECTED,
)

_HOLDING_KEY = ["entry_id", "library"]


def _record_aggs() -> tuple[Column, Column]:
    return F.sum("record_count").alias("record_count"), F.min("record_id").alias(
        "record_id"
    )


def _strongest_status(*columns: str) -> Column:
    precedence = array_position(lit(list(STATUSES)), col("status")).alias("strength")
    return F.min(struct(precedence, "status", *columns)).alias("best")


def _build_record_groups(index: TitleIndex, rejected: DataFrame) -> DataFrame:
    """Group records by title and library, with the `record_count` and the smallest never-rejected `record_id`.

    Records with smaller ids are eligible for some entries but not others, so each gets its own row, keyed by `apart`.
    """
    group_key = [*RECORD_TITLE, "library"]
    never_rejected = lookup_join(
        index.records,
        rejected.select("record_id").distinct(),
        ["record_id"],
        "left_anti",
    )
    min_ids = never_rejected.groupBy(*group_key).agg(F.min("record_id").alias("first"))
    singleton_key = when(
        coalesce(col("record_id") < col("first"), lit(True)), col("record_id")
    ).alias("apart")
    records = lookup_join(index.records, min_ids, group_key, "left").withColumn(
        "record_count", lit(1)
    )
    return stage_table(
        records.groupBy(*group_key, singleton_key).agg(*_record_aggs()), "shelves"
    )


def _candidates_by_rule(
    index: TitleIndex, rejected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries keyed by title, and each rule's candidate record groups aggregated per entry title."""
    groups = _build_record_groups(index, rejected)
    overlap_index, pairs = overlapping_title_pairs(index)
    overlaps = lookup_join(
        pairs,
        (
            _build_record_groups(overlap_index, rejected)
            if overlap_index.outlined
            else groups
        ),
        RECORD_TITLE,
    )
    by_rule = {
        "exact": groups.withColumnRenamed("right_text", "left_text"),
        "edit_distance": edit_distance_candidates(index, groups),
        "short_title": lookup_join(shortened_title_pairs(index), groups, RECORD_TITLE),
        "word_overlap": overlaps.withColumn(
            "record_count", col("record_count") * col("counted").cast("int")
        ),
    }
    aggregated = (
        candidates.groupBy(*ENTRY_TITLE, "library", "apart").agg(
            *_record_aggs(), lit(rule).alias("status")
        )
        for rule, candidates in by_rule.items()
    )
    return overlap_index.entries, stage_table(
        reduce(DataFrame.union, aggregated), "offers"
    )


def _title_evidence(index: TitleIndex, rejected: DataFrame) -> DataFrame:
    """Return the strongest rule with non-rejected candidates per entry and library, with their count and minimum id."""
    entries, candidates = _candidates_by_rule(index, rejected)
    by_title = candidates.groupBy(*ENTRY_TITLE, "library", "status").agg(
        *_record_aggs()
    )
    by_entry = (
        lookup_join(entries, by_title, ENTRY_TITLE)
        .groupBy(*_HOLDING_KEY, "status")
        .agg(*_record_aggs())
    )

    rules = title_rules(col("entry_title"), col("clean_title"))
    matched_rules = array_compact(
        array(*(when(predicate, rule) for rule, predicate in rules.items()))
    )
    rejections = (
        rejected.filter(matches_entry_year())
        .withColumn("status", explode(matched_rules))
        .groupBy(*_HOLDING_KEY, "status")
        .agg(count("*").alias("refused"), F.min("record_id").alias("first_refused"))
    )
    strongest = (
        by_entry.join(rejections, [*_HOLDING_KEY, "status"], "left")
        .withColumn("record_count", col("record_count") - zeroifnull("refused"))
        .withColumn("first_open", nullif("record_id", "first_refused"))
        .filter(col("record_count") > 0)
        .groupBy(*_HOLDING_KEY)
        .agg(_strongest_status("first_open", "record_count"))
    )
    strongest = stage_table(strongest.select(*_HOLDING_KEY, "best.*"), "strongest")

    unresolved = (
        strongest.filter(col("first_open").isNull())
        .select(*_HOLDING_KEY, "status")
        .join(entries, "entry_id")
    )
    fallbacks = lookup_join(
        unresolved, candidates, [*ENTRY_TITLE, "library", "status"]
    ).join(rejected, PAIR_KEY, "left_anti")
    fallback_ids = fallbacks.groupBy(*_HOLDING_KEY).agg(
        F.min("record_id").alias("next_open")
    )
    record_id = coalesce("first_open", "next_open").alias("record_id")
    return strongest.join(fallback_ids, _HOLDING_KEY, "left").select(
        *_HOLDING_KEY, "status", "record_count", record_id
    )


def resolve_holdings(
    entries: DataFrame, records: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the strongest entry-record pair `status` for each cleaned entry and library with any evidence.

    A pair's status is its verdict if it has one, and otherwise the first matching title rule in `STATUSES`.
    `record_count` is the number of pairs with that status, `record_id` their smallest record id, and
    `rejected_count` the number of rejected pairs. Verdicts on unknown entries or records are ignored.
    """
    entries = stage_table(
        entries.select("entry_id", "entry_year", "clean_title"), "entries"
    )
    records = stage_table(
        records.select("record_id", "library", "clean_title", *YEAR_RANGE), "records"
    )
    entry_verdicts = lookup_join(
        verdicts, entries.withColumnRenamed("clean_title", "entry_title"), ["entry_id"]
    )
    reviewed = stage_table(
        lookup_join(entry_verdicts, records, ["record_id"]), "decided"
    )

    by_verdict = reviewed.withColumn("record_count", lit(1)).groupBy(
        *_HOLDING_KEY, col("verdict").alias("status")
    )
    title_matches = _title_evidence(
        TitleIndex.build(entries, records), reviewed.filter(col("verdict") == REJECTED)
    )
    rejected_count = F.sum(
        when(col("status") == REJECTED, col("record_count")).otherwise(0)
    )
    return (
        title_matches.unionByName(by_verdict.agg(*_record_aggs()))
        .groupBy(*_HOLDING_KEY)
        .agg(
            _strongest_status("record_id", "record_count"),
            rejected_count.alias("rejected_count"),
        )
        .select(
            *_HOLDING_KEY,
            "best.status",
            "best.record_id",
            "best.record_count",
            "rejected_count"
        )
    )
