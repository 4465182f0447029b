"""Tests that the models score the expected rows and are accurate on held-out data."""

import random
import re
from itertools import product
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, format_string, lit, split, when

from shelfmark.errors import NothingToLearnError
from shelfmark.learning import title_classes, topics
from shelfmark.learning.corrections import learn_misreadings, propose_corrections
from shelfmark.learning.match_scores import learn_match_scores, score_pairs
from shelfmark.learning.publication_year import estimate_years
from shelfmark.learning.title_classes import predict_languages
from shelfmark.learning.topics import compare_topics
from shelfmark.operators import joins
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import clean_entries
from shelfmark.operators.reviews import decided_pairs
from shelfmark.queries import learning
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.deposit import USABLE_ENTRIES
from shelfmark.queries.matching import (
    EDIT_DISTANCE_PAIRS,
    EXACT_TITLE_MATCHES_SQL,
    WORD_OVERLAP_MATCHES_SQL,
)
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.tables import read_table, read_tables
from tests.awkward import write_warehouse
from tests.comparison import (
    assert_same_rows,
    get_executed_plan,
    largest_task_share,
    collect_sorted_rows,
    fetch_sql_rows,
    stored_plans,
)

# Expected output rows for each model, excluding the prediction in the last column.
EXPECTED_SQL = {
    learning.learned_title_language: """
        SELECT record_id, if(regexp_full_match(code, '[a-z]{3}') AND code NOT IN ('und', 'mul'), code, NULL) AS known
        FROM (SELECT *, lower(trim(language)) AS code FROM library_records)
        WHERE trim(title, ' ') <> '' AND (known IS NULL OR record_id % 5 = 0)""",
    learning.learned_entry_subjects: f"""
        SELECT 'test', record_id, lower(trim(split_part(subject, '.', 1))) AS known
        FROM {sql.RECORDS} WHERE clean_title <> '' AND known <> '' AND record_id % 5 = 0
        UNION ALL SELECT 'entry', entry_id, NULL FROM {sql.ENTRIES} WHERE clean_title <> ''""",
    learning.learned_publication_year: f"""
        SELECT record_id, min_date FROM {sql.RECORDS}
        WHERE min_date IS NULL OR min_date = max_date AND min_date BETWEEN 1678 AND 2262 AND record_id % 5 = 0""",
    learning.learned_holding_odds: f"SELECT entry_id, held, entry_id % 5 = 0 FROM {USABLE_ENTRIES}",
    learning.learned_match_scores: f"""
        SELECT entry_id, record_id, if(verdict IS NULL, 'new', if(entry_id % 5 = 0, 'test', 'train')),
               verdict = 'confirmed'
        FROM (FROM {sql.REVIEW_DECISIONS} WHERE verdict <> 'open')
        FULL JOIN (SELECT entry_id, best_record_id AS record_id FROM ({WORD_OVERLAP_MATCHES_SQL}))
             USING (entry_id, record_id)
        WHERE entry_id IN (SELECT entry_id FROM register_entries)
          AND record_id IN (SELECT record_id FROM library_records)""",
}


def compute_auc(scored: list[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    return mean(
        (a > b) + (a == b) / 2
        for label_a, a in scored
        if label_a
        for label_b, b in scored
        if not label_b
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_returns_one_prediction_per_expected_row_on_edge_cases(spark, awkward, query):
    rows = collect_sorted_rows(query(spark, awkward))
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(awkward, EXPECTED_SQL[query])
    )
    assert all(row[-1] is not None for row in rows)


def test_language_classifier_meets_accuracy_thresholds(spark, sample):
    result = predict_languages(read_table(spark, sample, "library_records"))
    test_rows = [row for row in result.rows.collect() if row.known_language]
    accuracy = mean(row.known_language == row.predicted_language for row in test_rows)
    reported_accuracy = dict(
        collect_sorted_rows(result.quality, "known_language", "accuracy")
    )
    assert accuracy >= 0.97 and reported_accuracy[None] == pytest.approx(accuracy)
    assert min(reported_accuracy.values()) >= 0.6


def test_predicts_and_reports_all_300_languages(spark, tmp_path):
    codes = ["".join(letters) for letters in product("bcdfg", "aeiouy", "klmnprstvz")]
    records = [
        {
            "record_id": record_id,
            "language": codes[record_id // 5],
            "title": f"the {codes[record_id // 5]} book",
        }
        for record_id in range(5 * len(codes))
    ]
    warehouse = write_warehouse(tmp_path, {"library_records": records})
    report_path = str(tmp_path / "report")
    learning.learned_title_language(spark, warehouse, report_path)
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(report_path)),
        [(None, 300, 1.0), *((code, 1, 1.0) for code in codes)],
    )


def test_subject_classifier_meets_accuracy_threshold(spark, sample):
    test_rows = (
        learning.learned_entry_subjects(spark, sample)
        .filter("row_kind = 'test'")
        .collect()
    )
    assert mean(row.known_subject == row.predicted_subject for row in test_rows) >= 0.65


def test_scoring_partitions_scale_with_text_and_label_counts(spark, monkeypatch):
    monkeypatch.setattr(title_classes, "TASK_SCORES", 1_000, raising=False)
    label = format_string("kind%d", col("id") % 40)
    texts = spark.range(500).select(
        label.alias("label"), format_string("the %s no%d", label, "id").alias("text")
    )
    predictions = title_classes.classify_texts(
        texts.filter("id < 80"), texts, split("text", " "), "answer"
    )
    assert re.search(
        r"Exchange hashpartitioning\(digest#\d+, 20\)", get_executed_plan(predictions)
    )
    assert [row.answer == row.label for row in predictions.collect()] == [True] * 500


def test_token_join_avoids_skew_when_model_is_too_large_to_broadcast(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    tokens = explode(array(lit("the"), format_string("no%d", "id"))).alias("token")
    exploded = spark.range(0, 20_000, 1, 8).select(col("id").alias("digest"), tokens)
    counts = exploded.groupBy("token", lit("fiction").alias("label")).count()
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined = title_classes._join_token_gains(exploded, counts, 20_001)
        assert joined.count() == 40_000 and largest_task_share(joined) < 0.2


def test_year_estimates_beat_median_baseline_without_label_leakage(spark, sample):
    records = clean_records(read_table(spark, sample, "library_records"))
    predictions = estimate_years(records).rows
    test_rows = [row for row in predictions.collect() if row.known_year]
    median_year = median(row.known_year for row in test_rows)
    mae = mean(abs(row.known_year - row.estimated_year) for row in test_rows)
    assert mae <= 0.3 * mean(abs(row.known_year - median_year) for row in test_rows)

    is_test = col("record_id").isin([row.record_id for row in test_rows])
    misdated = records.withColumns(
        {name: when(is_test, 2000).otherwise(col(name)) for name in YEAR_RANGE}
    )
    assert collect_sorted_rows(
        estimate_years(misdated).rows.drop("known_year")
    ) == collect_sorted_rows(predictions.drop("known_year"))


def test_holding_odds_meet_auc_and_calibration_thresholds(spark, sample):
    test_rows = collect_sorted_rows(
        learning.learned_holding_odds(spark, sample).filter("is_test"),
        "held",
        "probability",
    )
    assert compute_auc(test_rows) >= 0.75
    assert abs(mean(held - probability for held, probability in test_rows)) <= 0.05


def test_match_scores_meet_auc_threshold_and_saved_model_reproduces_them(
    spark, sample, tmp_path
):
    reviews, entries, records = read_tables(
        spark, sample, "match_reviews", "register_entries", "library_records"
    )
    cleaned_tables = clean_entries(entries), clean_records(records)
    result = learn_match_scores(
        decided_pairs(reviews), *cleaned_tables, str(tmp_path / "model")
    )
    auc = compute_auc(
        collect_sorted_rows(result.rows.filter("subset = 'test'"), "confirmed", "score")
    )
    assert auc >= 0.9 and result.quality.first().auc == pytest.approx(auc, abs=0.002)

    rescored = score_pairs(
        result.rows.select("entry_id", "record_id"),
        *cleaned_tables,
        str(tmp_path / "model"),
    )
    assert_same_rows(
        collect_sorted_rows(rescored),
        collect_sorted_rows(result.rows, "entry_id", "record_id", "score"),
    )


def test_rejects_empty_training_set(spark, awkward):
    with pytest.raises(NothingToLearnError):
        predict_languages(
            read_table(spark, awkward, "library_records").withColumn(
                "language", lit("und")
            )
        )


def test_recovers_synthetic_topics_and_their_held_shares(spark):
    rng = random.Random(0)
    topic_words = {
        True: "tides harbour vessel anchor ferry".split(),
        False: "waltz polka carol anthem chorus".split(),
    }
    entries = [
        (" of the ".join(rng.sample(topic_words[held], 3)), held)
        for held in [True, False] * 60
    ]
    rows = compare_topics(
        spark.createDataFrame(entries, "clean_title string, held boolean"), topics=2
    ).collect()
    actual = {
        (frozenset(row.top_words[:5]), row.entry_count, row.held_share) for row in rows
    }
    assert actual == {
        (frozenset(topic_words[True]), 60, 1.0),
        (frozenset(topic_words[False]), 60, 0.0),
    }


def test_topics_are_not_shuffled_by_title_and_are_independent_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(1)
    vocabulary = ["".join(letters) for letters in product("bcdfg", "aeiou", "lm")]
    titles = [
        (" ".join(rng.sample(vocabulary, rng.randint(1, 6))), rng.random() < 0.5)
        for _ in range(200)
    ]
    entries = spark.createDataFrame(titles, "clean_title string, held boolean")
    with stored_plans(spark) as plans:
        baseline = collect_sorted_rows(compare_topics(entries, topics=3, passes=2))
    assert not any(
        "theme_0" in plan and "hashpartitioning(title_no" in plan for plan in plans
    )
    monkeypatch.setattr(topics, "BLOCK_WORDS", 20)
    assert_same_rows(
        collect_sorted_rows(compare_topics(entries, topics=3, passes=2)), baseline
    )


def test_topic_counts_cover_all_usable_entries(spark, awkward):
    topic_stats = learning.title_topics(spark, awkward).dropna(subset="topic")
    totals = topic_stats.agg(F.sum("entry_count"), F.sum("held_count"))
    assert collect_sorted_rows(totals) == fetch_sql_rows(
        awkward, f"SELECT count(*), count(*) FILTER (held) FROM {USABLE_ENTRIES}"
    )


def test_learned_misreading_selects_among_candidate_corrections(spark):
    # Titles with synthetic transcription errors. The first three pairs are confirmed and all misread `m` as `rn`.
    entry_titles = [
        "the rnarsh ledger",
        "a surnmer tale",
        "old farrn songs",
        "the cornet of leith",
        "the comet of leith",
        None,
    ]
    record_titles = [
        "the marsh ledger",
        "a summer tale",
        "old farm songs",
        "the corset of leith",
        "the comet of leith",
    ]
    entries = spark.createDataFrame(
        [(n, title, 1863) for n, title in enumerate(entry_titles)],
        "entry_id long, clean_title string, entry_year int",
    )
    records = spark.createDataFrame(
        [(n, "CAL", title, 1863, 1863) for n, title in enumerate(record_titles)],
        "record_id long, library string, clean_title string, min_date int, max_date int",
    )
    verdicts = spark.createDataFrame(
        [(n, n, "confirmed") for n in range(3)], ["entry_id", "record_id", "verdict"]
    )
    assert collect_sorted_rows(learn_misreadings(verdicts, entries, records)) == [
        ("rn", "m", 3)
    ]
    corrections = propose_corrections(verdicts, entries, records)
    assert collect_sorted_rows(
        corrections, "entry_id", "corrected_title", "misreadings"
    ) == [(3, record_titles[4], ["'rn' for 'm'"])]


def test_corrections_come_from_edit_distance_candidates(spark, awkward):
    rows = learning.transcription_corrections(spark, awkward).collect()
    candidates = {
        (entry, record)
        for entry, _, record, edits in fetch_sql_rows(awkward, EDIT_DISTANCE_PAIRS)
        if edits
    }
    assert len(rows) == len({row.entry_id for row in rows}) > 0
    assert all(
        (row.entry_id, row.record_id) in candidates and 0 < row.confidence < 1
        for row in rows
    )


def test_corrections_match_held_out_verdicts(spark, sample):
    reviews, entries, records = read_tables(
        spark, sample, "match_reviews", "register_entries", "library_records"
    )
    train_pairs = decided_pairs(reviews).filter("entry_id % 2 = 0")
    corrections = propose_corrections(
        train_pairs, clean_entries(entries), clean_records(records)
    )
    proposed = dict(collect_sorted_rows(corrections, "entry_id", "corrected_title"))
    assert not set(proposed) & {
        row[0] for row in fetch_sql_rows(sample, EXACT_TITLE_MATCHES_SQL)
    }
    test_rows = fetch_sql_rows(
        sample,
        f"""SELECT entry_id, list(clean_title) FROM {sql.REVIEW_DECISIONS} JOIN {sql.RECORDS} USING (record_id)
            WHERE verdict = 'confirmed' AND entry_id % 2 = 1 GROUP BY entry_id""",
    )
    is_correct = [
        proposed[entry_id] in titles
        for entry_id, titles in test_rows
        if entry_id in proposed
    ]
    assert len(is_correct) >= 10 and mean(is_correct) >= 0.8
