"""Estimate the publication year of undated records from features shared with dated records.

Features include the work number, title, author, publisher and any year mentioned in the title. Training
computes the median year per feature value, then measures out-of-sample error by feature kind, support and
spread. The estimate is the median of a record's per-feature predictions, weighted by that reliability.
The model is two tables and scoring is a join, so neither the number of authors nor the number of records
is limited by a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    median,
    pmod,
    regexp_replace,
    sort_array,
    stddev_pop,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfmark.errors import NothingToLearnError
from shelfmark.functions.names import split_creator_headings, surname_key
from shelfmark.functions.titles import normalise_text
from shelfmark.functions.years import EXPORT_YEARS, is_undated, extract_years
from shelfmark.learning.evaluation import Predictions, is_held_out
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.scratch import materialise

_FEATURE_KEY = ["kind", "value"]
_RELIABILITY_KEY = ["kind", "support", "spread"]

# Prior error in years, assumed for reliability buckets with few observations.
_PRIOR_ERROR = 40.0


def _feature_struct(kind: str, value: Column, base: Column) -> Column:
    return struct(lit(kind).alias("kind"), value.alias("value"), base.alias("base"))


def _build_features() -> Column:
    """Build an array of (kind, value, base) features. Each value predicts an offset in years from its base."""
    imprint = regexp_replace("publisher", r"\d", "")
    categorical_features = {
        "number": when(col("identifier").rlike(r"\d"), trim("identifier")),
        "title": col("clean_title"),
        "author": normalise_text(
            substring_index(get(split_creator_headings("creator"), 0), ",", 2)
        ),
        "surname": surname_key("creator"),
        "publisher": normalise_text(substring_index(imprint, ":", -1)),
        "firm": substring_index(normalise_text(imprint), " ", -3),
    }
    extracted_years = {
        field: get(extract_years(field), 0)
        for field in ("publisher", "title", "creator")
    }
    features = array(
        *(
            _feature_struct(kind, value, lit(0))
            for kind, value in categorical_features.items()
        ),
        *(
            _feature_struct(f"year in {field}", lit("any"), year)
            for field, year in extracted_years.items()
        ),
    )
    return F.filter(
        features, lambda feature: (feature["value"] != "") & feature["base"].isNotNull()
    )


def _fit_feature_offsets(train_df: DataFrame) -> DataFrame:
    """Compute the median `offset` per feature value, with its support and spread bucketed on a log scale.

    An exact median is cheap here: it keeps one count per distinct value, and years have low cardinality.
    """
    offset = col("known_year") - col("base")
    return train_df.groupBy(*_FEATURE_KEY).agg(
        median(offset).cast("int").alias("offset"),
        floor(log(3.0, count("*") + 1)).alias("support"),
        ceil(log(3.0, F.round(stddev_pop(offset), 3) + 1)).alias("spread"),
    )


def _predict_per_feature(features_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    return lookup_join(features_df, offsets_df, _FEATURE_KEY).withColumn(
        "guess", col("base") + col("offset")
    )


def _estimate_feature_errors(train_df: DataFrame) -> DataFrame:
    """Estimate the mean absolute `error` per reliability bucket on a 25% validation split, fitting on the rest."""
    is_validation = pmod(xxhash64("record_id"), 4) == 0
    abs_error = F.abs(col("guess") - col("known_year"))
    validation_df = _predict_per_feature(
        train_df.filter(is_validation),
        _fit_feature_offsets(train_df.filter(~is_validation)),
    )
    return validation_df.groupBy(*_RELIABILITY_KEY).agg(
        ((F.sum(abs_error) + _PRIOR_ERROR) / (count("*") + 1)).alias("error")
    )


def _weighted_median(votes: Column) -> Column:
    """Return the weighted median of a (guess, weight) array by minimising total weighted absolute distance."""

    def compute_cost(candidate: Column) -> Column:
        distance = aggregate(
            votes,
            lit(0.0),
            lambda acc, vote: acc + vote.weight * F.abs(vote.guess - candidate.guess),
        )
        return struct(distance.alias("distance"), candidate.guess.alias("guess"))

    return array_min(transform(votes, compute_cost))["guess"]


def estimate_years(records: DataFrame) -> Predictions:
    """Predict `estimated_year` for undated and held-out cleaned records. Held-out rows include `known_year`."""
    year = col("min_date")
    known_year = when((year == col("max_date")) & year.between(*EXPORT_YEARS), year)
    eligible_df = records.filter(known_year.isNotNull() | is_undated())
    featurised_df = materialise(
        eligible_df.select(
            "record_id",
            known_year.alias("known_year"),
            _build_features().alias("clues"),
        )
    )
    is_training = col("known_year").isNotNull() & ~is_held_out("record_id")
    median_year = (
        featurised_df.filter(is_training)
        .agg(median("known_year").cast("int"))
        .first()[0]
    )
    if median_year is None:
        raise NothingToLearnError("no record has a single plausible year to learn from")

    features_df = featurised_df.select("record_id", "known_year", inline("clues"))
    train_df = features_df.filter(is_training)
    feature_predictions_df = _predict_per_feature(
        features_df.filter(~is_training), _fit_feature_offsets(train_df)
    )
    with_errors_df = lookup_join(
        feature_predictions_df,
        _estimate_feature_errors(train_df),
        _RELIABILITY_KEY,
        "left",
    )
    weight = (1 / F.pow(coalesce("error", lit(_PRIOR_ERROR)) + 1, 2)).alias("weight")
    votes_df = with_errors_df.groupBy("record_id").agg(
        sort_array(collect_list(struct("guess", weight))).alias("votes")
    )
    estimate = coalesce(_weighted_median(col("votes")), lit(median_year))
    clamped_estimate = least(
        greatest(estimate, lit(EXPORT_YEARS[0])), lit(EXPORT_YEARS[1])
    )
    inference_df = featurised_df.filter(~is_training).join(
        votes_df, "record_id", "left"
    )
    predictions_df = materialise(
        inference_df.select(
            "record_id", "known_year", clamped_estimate.alias("estimated_year")
        )
    )
    metrics_df = predictions_df.agg(
        count("known_year").alias("rows"),
        avg(F.abs(col("known_year") - col("estimated_year"))).alias("mean_error"),
        avg(F.abs(col("known_year") - median_year)).alias("mean_error_of_median"),
    )
    return Predictions(predictions_df, metrics_df)
