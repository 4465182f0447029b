"""Naive Bayes classifiers that predict a record's language and a register entry's subject from title text."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    ln,
    log1p,
    lower,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from shelfmark.errors import NothingToLearnError
from shelfmark.functions.ids import content_digest
from shelfmark.functions.text import (
    character_ngrams,
    distinct_words,
    empty_as_null,
    normalise_code,
    has_text,
    words,
)
from shelfmark.learning.evaluation import Predictions, class_accuracy, is_held_out
from shelfmark.matching.exact import has_title
from shelfmark.operators import joins
from shelfmark.operators.joins import broadcast_if_small, lookup_join
from shelfmark.sources.scratch import materialise, stage_table

# Language codes for "undetermined" and "multiple languages".
NO_LANGUAGE = ("und", "mul")

# Approximate maximum number of (text, label) scores per task.
TASK_SCORES = 500_000

_SMOOTHING = 0.05
# Tokens with at least this share of all occurrences are hot keys that could skew a shuffle.
_COMMON_SHARE = 1e-4


def _to_fixed_point(log_value: Column) -> Column:
    """Convert a log value to integer millionths so that sums are independent of summation order."""
    return F.round(log_value * 1e6).cast("bigint")


def _join_token_gains(
    tokens_df: DataFrame, counts: DataFrame, num_model_rows: int
) -> DataFrame:
    """Return `gains` for each `digest` and in-vocabulary `token`, with one gain per label seen with the token."""
    gain = _to_fixed_point(log1p(col("count") / _SMOOTHING)).alias("gain")
    gains = collect_list(struct("label", gain)).alias("gains")
    weights_df = counts.groupBy("token").agg(gains, F.sum("count").alias("count"))
    # Spark's size estimates ignore the explode into tokens, so only the model side is safe to broadcast.
    if num_model_rows <= joins.MAX_BROADCAST_ROWS:
        return tokens_df.join(broadcast(weights_df), "token").select("digest", "gains")
    total_occurrences = counts.agg(F.sum("count")).first()[0]
    hot_tokens_df = stage_table(
        weights_df.filter(col("count") >= _COMMON_SHARE * total_occurrences),
        "common_tokens",
    )
    num_hot_rows = hot_tokens_df.agg(zeroifnull(F.sum(size("gains")))).first()[0]
    hot_gains_df = lookup_join(
        tokens_df.hint("merge"),
        broadcast_if_small(hot_tokens_df, num_hot_rows),
        ["token"],
    )
    remaining_df = tokens_df.join(
        broadcast(hot_tokens_df.select("token")), "token", "left_anti"
    )
    return hot_gains_df.unionByName(
        lookup_join(remaining_df.hint("merge"), weights_df, ["token"])
    ).select("digest", "gains")


def classify_texts(
    train_df: DataFrame, inference_df: DataFrame, tokens: Column, name: str
) -> DataFrame:
    """Learn `label` from the `tokens` of the training `text`, and add predictions to `inference_df` as `name`.

    The model is a table of counts by token and label and scoring is a join, so there is no limit on labels
    or vocabulary size. Only labels that share a token with a text are candidates; if there are none, the
    most frequent label is used. Ties go to the label that sorts first.
    """
    train_tokens_df = train_df.select("label", explode(tokens).alias("token"))
    counts = stage_table(train_tokens_df.groupBy("token", "label").count(), "counts")
    example_counts_df = train_df.groupBy("label").agg(count("*").alias("examples"))
    token_totals_df = counts.groupBy("label").agg(F.sum("count").alias("tokens"))
    classes_df = stage_table(
        example_counts_df.join(token_totals_df, "label", "left"), "classes"
    )
    majority_class = classes_df.orderBy(desc("examples"), "label").first()
    if not majority_class:
        raise NothingToLearnError(f"no record has a label from which to learn {name}")
    num_model_rows, vocab_size = counts.agg(count("*"), count_distinct("token")).first()

    hashed_df = inference_df.withColumn("digest", content_digest("text"))
    tokens_df = (
        hashed_df.select("digest", "text")
        .distinct()
        .select("digest", explode(tokens).alias("token"))
    )
    matched_df = _join_token_gains(tokens_df, counts, num_model_rows)
    # Each text is small but expands to one score per label, so partitions must not be sized by input bytes.
    shuffle_partitions = int(
        inference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions,
        math.ceil(inference_df.count() * classes_df.count() / TASK_SCORES),
    )
    matched_df = matched_df.repartition(num_partitions, "digest").withColumn(
        "known", count("*").over(Window.partitionBy("digest"))
    )
    token_gains_df = matched_df.select("digest", "known", inline("gains"))
    label_gains_df = token_gains_df.groupBy("digest", "known", "label").agg(
        F.sum("gain").alias("gain")
    )
    unseen_log_prob = _to_fixed_point(
        ln(_SMOOTHING / (col("tokens") + _SMOOTHING * vocab_size))
    )
    score = (
        _to_fixed_point(ln("examples")) + col("known") * unseen_log_prob + col("gain")
    )
    best_label = F.min(struct(-score, "label"))["label"].alias(name)
    best_labels_df = (
        lookup_join(label_gains_df, classes_df, ["label"])
        .groupBy("digest")
        .agg(best_label)
    )
    classified_df = lookup_join(hashed_df, best_labels_df, ["digest"], "left")
    return classified_df.select(
        *inference_df.columns, coalesce(name, lit(majority_class.label)).alias(name)
    )


def predict_languages(records: DataFrame) -> Predictions:
    """Predict the language of each titled record that has no usable language code or is held out.

    Features are words and character trigrams of the raw title, because cleaning strips the accents and
    scripts that help identify a language.
    """
    language_code = normalise_code("language")
    label = when(
        language_code.rlike(r"\A[a-z]{3}\z") & ~language_code.isin(*NO_LANGUAGE),
        language_code,
    )
    title_text = regexp_replace(
        concat(lit(" "), lower("title"), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    titled_df = materialise(
        records.filter(has_text("title")).select(
            "record_id", label.alias("label"), title_text.alias("text")
        )
    )
    is_training = col("label").isNotNull() & ~is_held_out("record_id")
    tokens = array_union(words("text"), character_ngrams("text", 3))
    classified_df = classify_texts(
        titled_df.filter(is_training),
        titled_df.filter(~is_training),
        tokens,
        "predicted_language",
    )
    predictions_df = materialise(
        classified_df.select(
            "record_id", col("label").alias("known_language"), "predicted_language"
        )
    )
    return Predictions(
        predictions_df,
        class_accuracy(predictions_df, "known_language", "predicted_language"),
    )


def predict_subjects(records: DataFrame, entries: DataFrame) -> Predictions:
    """Predict the subject of each titled entry and held-out record, training on cleaned record titles.

    A record's label is its first subject heading. `row_kind` is `entry` or `test`.
    """
    heading = empty_as_null(normalise_code(substring_index("subject", ".", 1))).alias(
        "label"
    )
    text = col("clean_title").alias("text")
    labelled_df = materialise(
        records.filter(has_title())
        .select(col("record_id").alias("row_id"), heading, text)
        .dropna()
    )
    test_df = labelled_df.filter(is_held_out("row_id")).withColumn(
        "row_kind", lit("test")
    )
    unlabelled_df = materialise(
        entries.filter(has_title()).select(
            lit("entry").alias("row_kind"), col("entry_id").alias("row_id"), text
        )
    )
    classified_df = classify_texts(
        labelled_df.filter(~is_held_out("row_id")),
        test_df.unionByName(unlabelled_df, allowMissingColumns=True),
        distinct_words("text"),
        "predicted_subject",
    )
    known_subject = col("label").alias("known_subject")
    predictions_df = materialise(
        classified_df.select("row_kind", "row_id", known_subject, "predicted_subject")
    )
    return Predictions(
        predictions_df,
        class_accuracy(predictions_df, "known_subject", "predicted_subject"),
    )
