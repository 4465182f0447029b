"""Train a model on reviewer verdicts to score how likely an entry and a record are to be the same work."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    col,
    least,
    length,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.errors import NothingToLearnError
from shelfmark.functions.names import surname_key
from shelfmark.functions.text import character_ngrams, distinct_words
from shelfmark.functions.titles import normalise_text
from shelfmark.functions.years import year_gap
from shelfmark.learning.evaluation import Predictions, is_held_out, ranking_metrics
from shelfmark.matching.exact import matches_entry_year
from shelfmark.matching.fuzzy import match_by_word_overlap, word_overlap
from shelfmark.operators.entries import explicit_publisher
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.reviews import CONFIRMED, PAIR_KEY
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import materialise

_REGULARISATION = 0.003
_MAX_ITERATIONS = 25


def _overlap_coefficient(left: Column, right: Column) -> Column:
    """Return the size of the intersection divided by the size of the smaller set."""
    return try_divide(
        array_size(array_intersect(left, right)),
        least(array_size(left), array_size(right)),
    )


def _build_features() -> dict[str, Column]:
    """Build similarity features for an entry-record pair. Null features default to 0."""
    titles = col("entry_title"), col("clean_title")
    publisher_overlap = _overlap_coefficient(
        distinct_words("entry_publisher"), distinct_words(normalise_text("publisher"))
    )
    author_match = array_contains(
        distinct_words(normalise_text("entry_creator")), surname_key("creator")
    )
    features = {
        "same_title": (titles[0] == titles[1]) & (titles[0] != ""),
        "word_overlap": word_overlap(*titles),
        "words_contained": _overlap_coefficient(*map(distinct_words, titles)),
        "trigrams_contained": _overlap_coefficient(
            *(array_distinct(character_ngrams(title, 3)) for title in titles)
        ),
        "title_length": log1p(least(*map(length, titles))),
        "years_fit": matches_entry_year(),
        "year_gap": log1p(year_gap("entry_year")),
        "publishers_known": publisher_overlap.isNotNull(),
        "publishers_agree": publisher_overlap,
        "authors_known": author_match.isNotNull(),
        "authors_agree": author_match,
    }
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}


def add_pair_features(
    pairs: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Add feature columns to the pairs, dropping any whose cleaned entry or record is missing."""
    entry_side = entries.select(
        "entry_id",
        "entry_year",
        explicit_publisher().alias("entry_publisher"),
        col("clean_title").alias("entry_title"),
        col("creator").alias("entry_creator"),
    )
    record_side = records.select(
        "record_id", "clean_title", *YEAR_RANGE, "publisher", "creator"
    )
    joined = lookup_join(
        lookup_join(pairs, entry_side, ["entry_id"]), record_side, ["record_id"]
    )
    return joined.select(
        *pairs.columns,
        *(value.alias(name) for name, value in _build_features().items())
    )


def _apply_model(model: PipelineModel, featurised: DataFrame) -> DataFrame:
    passthrough_cols = featurised.drop(*_build_features()).columns
    return model.transform(featurised).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )


def score_pairs(
    pairs: DataFrame, entries: DataFrame, records: DataFrame, model_folder: str
) -> DataFrame:
    """Add a `score` to new pairs of `entry_id` and `record_id`, using a saved model."""
    return _apply_model(
        PipelineModel.load(model_folder), add_pair_features(pairs, entries, records)
    )


def learn_match_scores(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame, model_folder: str
) -> Predictions:
    """Train and save a model on labelled pairs, then score those pairs and each entry's best word-overlap matches.

    `subset` is `train`, `test` or `new`. Pairs are split by entry so that test entries do not leak into training.
    """
    entries = materialise(
        entries.select("entry_id", "clean_title", "entry_year", "publisher", "creator")
    )
    records = materialise(
        records.select(
            "record_id", "library", "clean_title", *YEAR_RANGE, "publisher", "creator"
        )
    )
    labelled = verdicts.select(
        *PAIR_KEY, (col("verdict") == CONFIRMED).alias("confirmed")
    )
    candidates = match_by_word_overlap(entries, records).select(
        "entry_id", col("best_record_id").alias("record_id")
    )
    subset = (
        when(col("confirmed").isNull(), "new")
        .when(is_held_out("entry_id"), "test")
        .otherwise("train")
    )
    pairs = labelled.join(candidates, PAIR_KEY, "full").select(
        *PAIR_KEY, subset.alias("subset"), "confirmed"
    )
    featurised = materialise(add_pair_features(pairs, entries, records))

    training = featurised.filter(col("subset") == "train").withColumn(
        "label", col("confirmed").cast("double")
    )
    if training.isEmpty():
        raise NothingToLearnError("there is no decided pair to learn from")
    stages = [
        VectorAssembler(inputCols=list(_build_features()), outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    model.save(model_folder)
    predictions = _apply_model(model, featurised)
    return Predictions(
        predictions,
        ranking_metrics(
            predictions.filter(col("subset") == "test"), "confirmed", "score"
        ),
    )
