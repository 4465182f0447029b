"""Predict whether any library holds a book, using only its register entry."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    size,
    substring_index,
)

from shelfmark.errors import NothingToLearnError
from shelfmark.functions.text import distinct_words, has_text, words
from shelfmark.learning.evaluation import Predictions, is_held_out, ranking_metrics
from shelfmark.operators.entries import explicit_publisher
from shelfmark.sources.scratch import materialise

NUM_HASHED_FEATURES = 1 << 16

# L2 regularisation strength (a zero-mean prior on the weights), in units of training rows.
_PRIOR_ROWS = 3.0
_MAX_ITERATIONS = 25


def _build_features() -> Column:
    categorical_features = {
        "publisher": explicit_publisher(),
        "year": col("entry_year"),
        "has creator": has_text("creator"),
        "length": floor(log2(size(words("clean_title")))),
        "last word": substring_index("clean_title", " ", -1),
    }
    feature_tokens = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    )
    return concat(distinct_words("clean_title"), array(*feature_tokens))


def predict_holding(entries: DataFrame) -> Predictions:
    """Predict the `probability` that each entry is held, given usable entries labelled with `held`.

    An entry with a high probability but no holding is an anomaly worth a manual search.
    """
    is_test = is_held_out("entry_id").alias("is_test")
    tokenised = materialise(
        entries.select("entry_id", "held", is_test, _build_features().alias("tokens"))
    )
    featurised = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(tokenised)
    training = featurised.filter(~col("is_test")).withColumn(
        "label", col("held").cast("double")
    )
    row_count = training.count()
    if not row_count:
        raise NothingToLearnError("there is no usable entry to learn from")
    model = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_ROWS / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(training)
    probability = vector_to_array("probability")[1].alias("probability")
    predictions = materialise(
        model.transform(featurised).select("entry_id", "held", "is_test", probability)
    )
    return Predictions(
        predictions,
        ranking_metrics(predictions.filter("is_test"), "held", "probability"),
    )
