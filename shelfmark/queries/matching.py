"""Queries that match register entries to catalogue records."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.matching import exact, fuzzy
from shelfmark.matching.assignment import assign_one_to_one
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import clean_entries
from shelfmark.plans.holdings_screen import save_title_bloom_filters, screen_entries
from shelfmark.plans.match_list import write_match_list
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.registers import REGISTER_EXPORT_JOB_SQL
from shelfmark.reports.match_quality import count_matches_by_cleaning_step
from shelfmark.sources.archive import restore_dump, restore_register_files
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables

_OURS = sql.word_set_sql("e.clean_title")
_THEIRS = sql.word_set_sql("r.clean_title")
_OVERLAP = f"len(list_intersect({_OURS}, {_THEIRS})) / len(list_distinct({_OURS} || {_THEIRS}))"
_DISTANCE = """if(
    least(length(e.clean_title), length(r.clean_title)) >= 10
    AND abs(length(e.clean_title) - length(r.clean_title)) <= 2,
    levenshtein(e.clean_title, r.clean_title)::INT, NULL
)"""
_EXTRA_WORDS = "(len(string_split(r.clean_title, ' ')) - len(string_split(e.clean_title, ' ')))::INT"

# Maps each match rule to its SQL predicate on the titles of an entry `e` and a record `r`.
RULE_CONDITIONS = {
    "exact": sql.SAME_TITLE,
    "short_title": """(starts_with(e.clean_title, r.clean_title || ' ') AND r.clean_title LIKE '% % %'
                    OR starts_with(r.clean_title, e.clean_title || ' ') AND e.clean_title LIKE '% % %')""",
    "word_overlap": f"e.clean_title <> '' AND {_OVERLAP} >= 0.7::DOUBLE",
    "edit_distance": f"{_DISTANCE} <= 2",
}


def _best_candidate_sql(rule: str, cost_expr: str, measure: str, name: str) -> str:
    return f"""
    SELECT entry_id, library, count(*) AS candidate_count,
           first(record_id ORDER BY {cost_expr}, record_id) AS best_record_id,
           first({measure} ORDER BY {cost_expr}, record_id) AS {name}
    FROM {sql.ENTRIES} e JOIN {sql.RECORDS} r ON {sql.YEAR_IN_RANGE}
    WHERE {RULE_CONDITIONS[rule]} GROUP BY entry_id, library
    """


def _load_entries_and_records(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    return (
        clean_entries(read_table(spark, warehouse, "register_entries")),
        clean_records(read_table(spark, warehouse, "library_records")),
    )


def exact_title_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each entry, find the libraries holding a record with the same clean title and a year within tolerance."""
    return exact.exact_matches(*_load_entries_and_records(spark, warehouse))


EXACT_TITLE_MATCHES_SQL = f"""
SELECT entry_id, library, count(*) AS match_count, min(record_id) AS first_record_id
FROM {sql.ENTRIES} e JOIN {sql.RECORDS} r ON {sql.MATCH_CONDITION} GROUP BY entry_id, library
"""


def undated_fallback_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fall back to undated records with the same clean title when a library has no dated match for an entry."""
    return exact.undated_fallback_candidates(
        *_load_entries_and_records(spark, warehouse)
    )


UNDATED_FALLBACK_MATCHES_SQL = f"""
SELECT entry_id, library, count(*) AS candidate_count, min(record_id) AS first_record_id
FROM {sql.ENTRIES} e JOIN {sql.RECORDS} r ON {sql.SAME_TITLE} AND r.min_date IS NULL
ANTI JOIN ({EXACT_TITLE_MATCHES_SQL}) USING (entry_id, library)
GROUP BY entry_id, library
"""


def catalogue_register_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match the raw register files against the raw catalogue dump and write the match list."""
    dump_path = restore_dump(read_table(spark, warehouse, "catalogue_lines"))
    registers_path = restore_register_files(
        read_table(spark, warehouse, "register_files")
    )
    return write_match_list(
        spark,
        dump_path,
        [registers_path],
        new_scratch_path(spark, "matches"),
        strict=False,
    )


CATALOGUE_REGISTER_MATCHES_SQL = f"""
SELECT e.file_name, e.row_no, e.id, e.clean_title, count(r.id) AS match_count,
       'NLS:' || first(r.id ORDER BY r.file_name, r.line_no) AS first_match_id
FROM (SELECT *, {sql.first_year_sql("register")} AS entry_year FROM ({REGISTER_EXPORT_JOB_SQL})) e
LEFT JOIN {sql.CLEAN_DUMP} r ON {sql.MATCH_CONDITION}
GROUP BY e.file_name, e.row_no, e.id, e.clean_title
"""


def short_title_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find matches per entry and library where either title is a prefix of the other."""
    return fuzzy.match_short_titles(*_load_entries_and_records(spark, warehouse))


SHORT_TITLE_MATCHES_SQL = _best_candidate_sql(
    "short_title", f"abs({_EXTRA_WORDS})", _EXTRA_WORDS, "extra_words"
)


def word_overlap_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find matches per entry and library where the title word sets have a Jaccard similarity of at least 0.7."""
    return fuzzy.match_by_word_overlap(*_load_entries_and_records(spark, warehouse))


WORD_OVERLAP_MATCHES_SQL = _best_candidate_sql(
    "word_overlap", f"-({_OVERLAP})", _OVERLAP, "similarity"
)


def edit_distance_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find matches per entry and library where the Levenshtein distance between titles is at most 2."""
    return fuzzy.match_by_edit_distance(*_load_entries_and_records(spark, warehouse))


EDIT_DISTANCE_MATCHES_SQL = _best_candidate_sql(
    "edit_distance", _DISTANCE, _DISTANCE, "distance"
)

# All edit-distance candidate pairs, in priority order for one-to-one assignment.
EDIT_DISTANCE_PAIRS = f"""
SELECT entry_id, library, record_id, {_DISTANCE} AS distance
FROM {sql.ENTRIES} e JOIN {sql.RECORDS} r ON {sql.YEAR_IN_RANGE}
WHERE distance <= 2 ORDER BY distance, entry_id, record_id
"""


def one_to_one_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign edit-distance matches so that each library record is matched to at most one entry."""
    return assign_one_to_one(*_load_entries_and_records(spark, warehouse))


def weighted_title_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top three records per entry by IDF-weighted cosine similarity of their titles."""
    return fuzzy.search_weighted(*_load_entries_and_records(spark, warehouse))


WEIGHTED_TITLE_SEARCH_SQL = f"""
WITH record_words AS (
    SELECT record_id, min_date, max_date, unnest({sql.word_set_sql("clean_title")}) AS word
    FROM {sql.RECORDS} WHERE clean_title <> ''
), entry_words AS (
    SELECT entry_id, entry_year, unnest({sql.word_set_sql("clean_title")}) AS word
    FROM {sql.ENTRIES} WHERE clean_title <> ''
), weights AS (
    SELECT word, 1 + ln((SELECT count(DISTINCT record_id) + 1 FROM record_words) / (count(record_id) + 1)) AS w
    FROM (FROM record_words UNION ALL BY NAME FROM entry_words) GROUP BY word
), e AS (
    SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY entry_id)) AS part FROM entry_words JOIN weights USING (word)
), r AS (
    SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY record_id)) AS part FROM record_words JOIN weights USING (word)
)
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY score DESC, record_id)::INT AS match_rank,
       record_id, score
FROM (
    SELECT entry_id, record_id, round(sum(e.part * r.part), 9) AS score
    FROM e JOIN r ON e.word = r.word AND {sql.YEAR_IN_RANGE} GROUP BY entry_id, record_id
)
WHERE score >= 0.6::DOUBLE QUALIFY match_rank <= 3
"""


def cleaning_match_gain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the matched entries, records and pairs for each title cleaning variant."""
    entries, records = read_tables(
        spark, warehouse, "register_entries", "library_records"
    )
    return count_matches_by_cleaning_step(entries, records)


CLEANING_MATCH_GAIN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, count(DISTINCT entry_id) AS matched_entries,
           count(DISTINCT record_id) AS matched_records, count(*) AS pair_count
    FROM (SELECT *, {build_join_key("book_title")} AS title_key FROM {sql.ENTRIES}) e
    JOIN (SELECT *, {build_join_key("title")} AS title_key FROM {sql.RECORDS}) r USING (title_key)
    WHERE trim(title_key, ' ') <> '' AND {sql.YEAR_IN_RANGE}
    """
    for variant, build_join_key in {
        "raw": str,
        "lowered": "lower(trim({}, ' '))".format,
        "stripped": sql.stripped,
        "normalised": sql.normalised,
        "clean": sql.cleaned,
    }.items()
)


def unregistered_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return records published in a register year that have no matching register entry."""
    entries, records = _load_entries_and_records(spark, warehouse)
    return exact.records_without_entry(records, entries)


UNREGISTERED_RECORDS_SQL = f"""
SELECT record_id, library, min_date AS publication_year, clean_title
FROM {sql.RECORDS} r ANTI JOIN {sql.ENTRIES} e ON {sql.MATCH_CONDITION}
WHERE clean_title <> '' AND min_date = max_date AND min_date IN (SELECT entry_year FROM {sql.ENTRIES})
"""


def approx_holdings_screen(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save a Bloom filter of each library's titles, then screen every entry using only those filters."""
    entries, records = _load_entries_and_records(spark, warehouse)
    bloom_filter_dir = new_scratch_path(spark, "title_summaries")
    save_title_bloom_filters(records, bloom_filter_dir)
    return screen_entries(entries, bloom_filter_dir)
