"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A classifier predicts the probability that each text is high quality. These probabilities, or labels where available,
are aggregated by host and by path within a host. Host rates are shrunk towards the global rate and path rates towards
their host's rate, with the shrinkage strength estimated from the corpus. A document's prior is the leave-one-out rate
of its path, which the classifier's likelihood ratio updates to a posterior.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.arrays import columns, to_matrix
from shelfmark.llm.quality_model import QualityModel, fit_model, extract_text_features
from shelfmark.llm.rows import ROW_KEY, with_row_keys, to_utf8_bytes
from shelfmark.llm.staging import bounded_sample, sized, stage
from shelfmark.operators.joins import lookup_join

# Bounds on the prior weight, as a pseudo-count of documents, regardless of the variance between sites.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

# Clamp site priors so that evidence from the text can always outweigh them.
_MAX_PRIOR_RATE = 0.999


def parse_url_site(url_col: str) -> tuple[Column, Column]:
    """Extract the host (without `www.`) and first path directory from a URL column. Both are null if it is malformed."""
    host, path = (try_parse_url(url_col, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]+)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score the quality of every row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `text_score`, `host_prior`, `path_prior`, `score` and `keep`. `score` is the posterior
    probability of good quality, and `keep` is true if it is at least `threshold`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). The classifier is fitted on a pseudorandom sample of
    at most `max_training_rows` labelled documents; host and path rates are computed from all documents.

    Features are extracted from the full text. Null and blank texts score 0 and do not affect site priors. A null host
    or path is treated as a separate site. Null or invalid labels are ignored, and multiple labels for one ID are
    averaged. With no labels, all non-blank texts score 0.5. Duplicate rows and rows with a null ID are all scored.
    Other columns are ignored, and empty input yields an empty result.
    """
    scored = _score_rows(docs, labels, host, path, max_training_rows)
    keep = (col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id", "text_score", "host_prior", "path_prior", "score", keep
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `keep`, preserving all columns."""
    scored = _score_rows(docs, labels, host, path, max_training_rows)
    rejected = stage(
        scored.filter(col("score") < threshold).select(*ROW_KEY).distinct(), "rejected"
    )
    return (
        with_row_keys(docs).join(sized(rejected), ROW_KEY, "left_anti").select("row.*")
    )


def _score_rows(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int,
) -> DataFrame:
    rows = _build_feature_rows(docs, labels, host, path)
    training_rows = bounded_sample(
        rows.dropna(subset=["label", "measures"]), xxhash64(*ROW_KEY), max_training_rows
    )
    sample = training_rows.select("measures", "label").toArrow()
    model = (
        fit_model(
            to_matrix(sample["measures"]).astype(float), *columns(sample, "label")
        )
        if len(sample)
        else None
    )

    has_features = col("measures").isNotNull()
    log_odds = when(has_features, _log_odds(model) if model else lit(0.0))
    rows = stage(rows.withColumn("odds", log_odds).drop("measures"), "text-odds")
    rows = rows.withColumn(
        "good", when(col("odds").isNotNull(), coalesce("label", _sigmoid(col("odds"))))
    )
    rows = _with_site_priors(rows)

    prior = least(
        greatest("path_prior", lit(1 - _MAX_PRIOR_RATE)), lit(_MAX_PRIOR_RATE)
    )
    log_likelihood_ratio = col("odds") - (
        math.log(model.base_rate / (1 - model.base_rate)) if model else 0.0
    )
    posterior = _sigmoid(log(prior / (1 - prior)) + log_likelihood_ratio)
    return rows.withColumns(
        {
            "text_score": zeroifnull(_sigmoid(col("odds"))),
            "score": zeroifnull(posterior),
        }
    )


def _build_feature_rows(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return each row's ID, key, features (`measures`) and `label`, with hashes of its `host` and host-scoped `path`."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float32()),
        )

    rows = with_row_keys(
        docs,
        xxhash64(host).alias("host"),
        xxhash64(xxhash64(host), path).alias("path"),
        extract_features(to_utf8_bytes("text")).alias("measures"),
    ).select("row.doc_id", *ROW_KEY, "host", "path", "measures")
    quality = col("quality").cast("double")
    doc_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy(col("doc_id").alias("doc"))
        .agg(avg(quality).alias("label"))
    )
    return stage(lookup_join(rows, doc_labels, ["doc"], "left"), "text-measures")


def _log_odds(model: QualityModel) -> Column:
    @arrow_udf("double")
    def predict_log_odds(features: pa.Array) -> pa.Array:
        filled = features.fill_null([0.0] * model.knots.shape[1])
        return pa.array(
            model.log_odds(to_matrix(filled)) if len(filled) else [], pa.float64()
        )

    return predict_log_odds("measures")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _with_site_priors(rows: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`, the leave-one-out posterior rates of `good` for each row's host and path."""
    paths = rows.groupBy("host", "path").agg(
        count("good").alias("path_n"), F.sum("good").alias("path_good")
    )
    paths = stage(paths.fillna(0), "path-counts")
    hosts = paths.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    sites = stage(lookup_join(paths, hosts, ["host"]), "site-counts")

    total_docs, total_positives = paths.agg(F.sum("path_n"), F.sum("path_good")).first()
    global_rate = total_positives / total_docs if total_docs else 0.5
    totals = {"all_n": lit(total_docs or 1), "all_good": lit(total_positives or 0.0)}
    host_weight = estimate_prior_weight(
        hosts.withColumns(totals), ("host_n", "host_good"), ("all_n", "all_good")
    )
    path_weight = estimate_prior_weight(
        sites, ("path_n", "path_good"), ("host_n", "host_good")
    )

    row_n = col("good").isNotNull().cast("int")
    row_positives = zeroifnull("good")

    def shrink_rate(
        positives: Column, n: Column, prior_rate: Column | float, prior_weight: float
    ) -> Column:
        return (positives + prior_weight * prior_rate) / (n + prior_weight)

    host_prior = shrink_rate(
        col("host_good") - row_positives,
        col("host_n") - row_n,
        global_rate,
        host_weight,
    )
    path_prior = shrink_rate(
        col("path_good") - row_positives, col("path_n") - row_n, host_prior, path_weight
    )
    rows_with_counts = lookup_join(rows, sized(sites), ["host", "path"])
    return rows_with_counts.withColumns(
        {"host_prior": host_prior, "path_prior": path_prior}
    )


def estimate_prior_weight(
    groups: DataFrame, group_cols: Sequence[str], parent_cols: Sequence[str]
) -> float:
    """Estimate the parent rate's prior weight, as a pseudo-count of documents, by the beta-binomial method of moments.

    `group_cols` and `parent_cols` each name a document count column and a sum-of-positives column. The more the group
    rates deviate from their parents' rates beyond sampling variance, the smaller the weight.
    """
    (n, positives), (parent_n, parent_positives) = map(col, group_cols), map(
        col, parent_cols
    )
    parent_rate = parent_positives / parent_n
    sampling_variance = parent_rate * (1 - parent_rate) * (1 - n / parent_n)
    excess_variance, max_excess_variance = (
        groups.filter(n > 0)
        .agg(
            F.sum(n * (positives / n - parent_rate) ** 2 - sampling_variance),
            F.sum(sampling_variance * (n - 1)),
        )
        .first()
    )
    if not max_excess_variance or excess_variance <= 0:
        return STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR
    )
