"""Queries that train models on warehouse data.

Supervised models save their holdout evaluation metrics as a table in `report_folder`, which defaults to a
new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.learning.corrections import propose_corrections
from shelfmark.learning.evaluation import Predictions
from shelfmark.learning.holding_odds import predict_holding
from shelfmark.learning.match_scores import learn_match_scores
from shelfmark.learning.publication_year import estimate_years
from shelfmark.learning.title_classes import predict_languages, predict_subjects
from shelfmark.learning.topics import compare_topics
from shelfmark.operators.cleaning import clean_records, with_clean_title
from shelfmark.operators.entries import clean_entries, is_matchable
from shelfmark.operators.reviews import decided_pairs
from shelfmark.queries.inputs import entries_with_status
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables

_REVIEWED = ("match_reviews", "register_entries", "library_records")


def _report_predictions(
    predictions: Predictions, report_folder: str | None
) -> DataFrame:
    predictions.save_quality(
        report_folder or new_scratch_path(predictions.rows.sparkSession, "quality")
    )
    return predictions.rows


def learned_match_scores(
    spark: SparkSession, warehouse: str, report_folder: str | None = None
) -> DataFrame:
    """Predict confirmation probabilities for reviewed pairs and new word-overlap candidates, and save the model."""
    reviews, entries, records = read_tables(spark, warehouse, *_REVIEWED)
    cleaned_inputs = clean_entries(entries), clean_records(records)
    predictions = learn_match_scores(
        decided_pairs(reviews), *cleaned_inputs, new_scratch_path(spark, "match_model")
    )
    return _report_predictions(predictions, report_folder)


def learned_publication_year(
    spark: SparkSession, warehouse: str, report_folder: str | None = None
) -> DataFrame:
    """Estimate the publication year of each undated record, so that it can be matched against a register."""
    predictions = estimate_years(
        clean_records(read_table(spark, warehouse, "library_records"))
    )
    return _report_predictions(predictions, report_folder)


def learned_title_language(
    spark: SparkSession, warehouse: str, report_folder: str | None = None
) -> DataFrame:
    """Predict the language of each record that lacks one, to show where English-only title cleaning applies."""
    predictions = predict_languages(read_table(spark, warehouse, "library_records"))
    return _report_predictions(predictions, report_folder)


def learned_entry_subjects(
    spark: SparkSession, warehouse: str, report_folder: str | None = None
) -> DataFrame:
    """Predict the subject of each register entry, so that holdings can be compared by subject."""
    records, entries = read_tables(
        spark, warehouse, "library_records", "register_entries"
    )
    predictions = predict_subjects(with_clean_title(records), clean_entries(entries))
    return _report_predictions(predictions, report_folder)


def learned_holding_odds(
    spark: SparkSession, warehouse: str, report_folder: str | None = None
) -> DataFrame:
    """Predict the probability that a library holds each registered book, to identify unexpectedly missing books."""
    predictions = predict_holding(
        entries_with_status(spark, warehouse).filter(is_matchable())
    )
    return _report_predictions(predictions, report_folder)


def title_topics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract topics from registered titles, with each topic's terms and shares of held and unheld books."""
    return compare_topics(entries_with_status(spark, warehouse).filter(is_matchable()))


def transcription_corrections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Propose corrected titles for unmatched entries, using transcription errors learned from confirmed matches."""
    reviews, entries, records = read_tables(spark, warehouse, *_REVIEWED)
    return propose_corrections(
        decided_pairs(reviews), clean_entries(entries), clean_records(records)
    )
