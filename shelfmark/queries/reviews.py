"""Queries for manual match review: verdicts, the review queue and match rule evaluation."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.matching.review import build_review_queue, outdated_verdicts
from shelfmark.matching.settled import STATUSES
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import clean_entries, fill_dittos
from shelfmark.operators.reviews import decided_pairs
from shelfmark.plans.holdings_store import publish_holdings
from shelfmark.plans.verdict_store import merge_reviews
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.matching import RULE_CONDITIONS
from shelfmark.reports.match_quality import (
    evaluate_match_rules,
    compute_confirmed_year_gaps,
)
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables

_DECIDED = f"""
(FROM {sql.REVIEW_DECISIONS} WHERE verdict <> 'open')
JOIN {sql.ENTRIES} e USING (entry_id) JOIN {sql.RECORDS} r USING (record_id)
"""


def _load_review_inputs(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        decided_pairs(read_table(spark, warehouse, "match_reviews")),
        read_table(spark, warehouse, "register_entries"),
        read_table(spark, warehouse, "library_records"),
    )


def review_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the review log into a stored table with one current verdict per entry-record pair."""
    return merge_reviews(
        read_table(spark, warehouse, "match_reviews"),
        new_scratch_path(spark, "verdicts"),
    )


REVIEW_VERDICTS_SQL = f"SELECT * FROM {sql.REVIEW_DECISIONS}"


def review_queue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top three undecided candidates for each entry and library without a confirmed match."""
    verdicts, entries, records = _load_review_inputs(spark, warehouse)
    return build_review_queue(
        clean_entries(fill_dittos(entries)), clean_records(records), verdicts
    )


REVIEW_QUEUE_SQL = f"""
SELECT entry_id, library,
       row_number() OVER (PARTITION BY entry_id, library ORDER BY publisher_agrees DESC, record_id)::INT
       AS queue_rank, record_id, publisher_agrees
FROM (
    SELECT entry_id, library, record_id, coalesce(
        contains(' ' || {sql.normalised("r.publisher")} || ' ', ' ' || publisher_key || ' '), false
    ) AS publisher_agrees
    FROM {sql.ENTRIES} e JOIN {sql.RECORDS} r ON {sql.MATCH_CONDITION}
)
ANTI JOIN (FROM {sql.REVIEW_DECISIONS} WHERE verdict = 'rejected') USING (entry_id, record_id)
ANTI JOIN (FROM {sql.REVIEW_DECISIONS} JOIN library_records USING (record_id) WHERE verdict = 'confirmed')
     USING (entry_id, library)
QUALIFY queue_rank <= 3
"""


def match_rule_accuracy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute precision and recall for each title match rule, using review verdicts as ground truth."""
    return evaluate_match_rules(*_load_review_inputs(spark, warehouse))


MATCH_RULE_ACCURACY_SQL = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, count(*) FILTER (accepted AND confirmed) AS true_positives,
           count(*) FILTER (accepted AND NOT confirmed) AS false_positives,
           count(*) FILTER (confirmed AND NOT accepted) AS false_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
           true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
    FROM (
        SELECT verdict = 'confirmed' AS confirmed, coalesce({sql.YEAR_IN_RANGE} AND {condition}, false) AS accepted
        FROM {_DECIDED}
    )
    """ for rule, condition in RULE_CONDITIONS.items())


def confirmed_year_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute confirmed matches' gaps from the register year, to show how many each tolerance would exclude."""
    return compute_confirmed_year_gaps(*_load_review_inputs(spark, warehouse))


CONFIRMED_YEAR_GAPS_SQL = f"""
SELECT library, year_gap, count(*) AS pair_count, max(share) AS covered_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY library ORDER BY year_gap) AS share
    FROM (SELECT library, {sql.YEAR_GAP} AS year_gap FROM {_DECIDED} WHERE verdict = 'confirmed')
    WHERE year_gap IS NOT NULL
)
GROUP BY library, year_gap
"""


def stale_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find verdicts that need re-review because the record was updated or deleted after the decision."""
    verdicts, _, records = _load_review_inputs(spark, warehouse)
    return outdated_verdicts(
        verdicts, records, read_table(spark, warehouse, "record_changes")
    )


_VERSIONS = "(SELECT *, 'upsert' AS change_kind FROM library_records UNION ALL BY NAME FROM record_changes)"
STALE_VERDICTS_SQL = f"""
WITH versions AS (
    SELECT record_id, changed_at, change_id, struct_pack(change_kind, clean_title, min_date, max_date) AS state
    FROM {sql.with_cleaning_sql(_VERSIONS)} WHERE change_kind IN ('upsert', 'delete')
)
SELECT entry_id, record_id, verdict,
       CASE WHEN now.change_kind = 'delete' THEN 'withdrawn'
            WHEN now.clean_title IS DISTINCT FROM was.clean_title THEN 'title_changed'
            WHEN now IS DISTINCT FROM was THEN 'years_changed' END AS reason
FROM (
    SELECT entry_id, record_id, verdict, last(state ORDER BY changed_at NULLS FIRST, change_id) AS now,
           last(state ORDER BY changed_at NULLS FIRST, change_id)
           FILTER (changed_at IS NULL OR changed_at <= decided_at) AS was
    FROM {sql.REVIEW_DECISIONS} JOIN versions USING (record_id) WHERE verdict <> 'open' GROUP BY ALL
)
WHERE was.change_kind = 'upsert' AND reason IS NOT NULL
"""


def settled_holdings_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish which libraries hold each registered book, with the verdict or title rule supporting each match."""
    tables = read_tables(
        spark,
        warehouse,
        "register_entries",
        "library_records",
        "record_changes",
        "match_reviews",
    )
    return publish_holdings(*tables, new_scratch_path(spark, "holdings"))


_FIRST_RULE = " ".join(
    f"WHEN {RULE_CONDITIONS[rule]} THEN '{rule}'" for rule in STATUSES[1:-1]
)
SETTLED_HOLDINGS_JOB_SQL = f"""
WITH r AS MATERIALIZED {sql.CHANGED_RECORDS}, standing AS (
    SELECT entry_id, record_id, library, verdict
    FROM {sql.REVIEW_DECISIONS} JOIN register_entries USING (entry_id) JOIN r USING (record_id)
    ANTI JOIN ({STALE_VERDICTS_SQL}) USING (entry_id, record_id) WHERE verdict <> 'open'
), by_title AS (
    SELECT entry_id, record_id, library, CASE {_FIRST_RULE} END AS rule
    FROM {sql.ENTRIES} e JOIN r ON {sql.YEAR_IN_RANGE} WHERE rule IS NOT NULL
)
SELECT entry_id, library, coalesce(verdict, rule) AS status, min(record_id) AS record_id, count(*) AS record_count,
       sum(count(*) FILTER (verdict = 'rejected')) OVER (PARTITION BY entry_id, library)::BIGINT AS rejected_count
FROM standing FULL JOIN by_title USING (entry_id, record_id, library)
GROUP BY entry_id, library, status
QUALIFY row_number() OVER (PARTITION BY entry_id, library ORDER BY list_position({list(STATUSES)}, status)) = 1
"""
