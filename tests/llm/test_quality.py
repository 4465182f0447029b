"""Tests for quality classifier accuracy on held-out labels and for site priors on synthetic data."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfmark.llm.quality import (
    STRONGEST_PRIOR,
    drop_low_quality,
    estimate_prior_weight,
    score_quality,
    parse_url_site,
)
from shelfmark.llm.recipe import document_site, read_corpus
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_accuracy_and_recall_on_held_out_labels(spark, sample):
    docs_df, labels_df = (
        read_corpus(spark, sample, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df,
        labels_df.filter("doc_id % 3 > 0"),
        *document_site(),
        max_training_rows=250,
    )
    held_out_rows = collect_sorted_rows(
        scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), "quality", "keep"
    )
    assert (
        len(held_out_rows) > 100
        and mean(quality == keep for quality, keep in held_out_rows) >= 0.97
    )
    assert mean(keep for quality, keep in held_out_rows if quality) >= 0.99


def test_prior_weight_reflects_between_site_variance(spark):
    rng = np.random.default_rng(9)
    sizes = rng.integers(1, 80, 3_000)

    def estimate_weight(rates: np.ndarray) -> float:
        positives = rng.binomial(sizes, rates)
        rows = [
            (n, k, int(sizes.sum()), int(positives.sum()))
            for n, k in zip(sizes.tolist(), positives.tolist())
        ]
        return estimate_prior_weight(
            spark.createDataFrame(rows, ["n", "k", "all_n", "all_k"]),
            ("n", "k"),
            ("all_n", "all_k"),
        )

    assert estimate_weight(rng.beta(8, 2, len(sizes))) == pytest.approx(10, rel=0.15)
    assert 300 < estimate_weight(np.full(len(sizes), 0.8)) <= STRONGEST_PRIOR


def test_site_prior_separates_identical_texts_and_smooths_sparse_sites(spark):
    # All texts are identical, so the only signal comes from other labels on the same site.
    sites = {f"good{i}.example/news": (30, 0.9) for i in range(6)}
    sites |= {f"bad{i}.example/news": (30, 0.1) for i in range(6)}
    sites |= {
        "good0.example/spam": (30, 0.0),
        "sparse.example/news": (1, 0.0),
        "new.example/news": (0, 0.0),
    }
    site_labels = [
        (site, int(i < rate * size))
        for site, (size, rate) in sites.items()
        for i in range(size)
    ]
    urls = [
        f"https://www.{site}/page?x=1"
        for site in [*sites, *(site for site, _ in site_labels)]
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, url, "same words") for doc_id, url in enumerate(urls)],
        ["doc_id", "url", "text"],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in enumerate(site_labels, len(sites))],
        LABELS_SCHEMA,
    )
    doc_scores = dict(
        collect_sorted_rows(
            score_quality(docs_df, labels_df, *parse_url_site("url")), "doc_id", "score"
        )
    )
    site_scores = {site: doc_scores[doc_id] for doc_id, site in enumerate(sites)}
    assert (
        site_scores["good1.example/news"] > 0.8
        and site_scores["good0.example/news"] > 0.7
    )
    assert (
        site_scores["good0.example/spam"] < 0.2
        and site_scores["bad0.example/news"] < 0.2
    )
    assert site_scores["new.example/news"] == pytest.approx(
        mean(label for _, label in site_labels), abs=0.02
    )
    assert (
        site_scores["bad0.example/news"]
        < site_scores["sparse.example/news"]
        < site_scores["new.example/news"]
    )


def test_filter_drops_spam_and_blank_rows_and_preserves_others(spark):
    rng = random.Random(9)
    good_rows = [
        (doc_id, generate_text(rng, rng.randint(40, 400)), rng.choice(["a", None]))
        for doc_id in range(60)
    ]
    spam_rows = [
        (doc_id, "BUY!!! $$$ " * rng.randint(20, 200), rng.choice(["a", None]))
        for doc_id in range(60, 80)
    ]
    good_rows += [
        good_rows[0],
        (None, generate_text(rng, 100), "b"),
        (90, "\n".join(generate_text(rng, 200) for _ in range(5)), "a"),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)] + [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    docs_df = documents(
        spark,
        [
            *good_rows,
            *spam_rows,
            (91, None, "a"),
            (92, " ", None),
            (93, "BUY!!! " * 300_000, "a"),
        ],
    )
    filtered_rows = collect_sorted_rows(
        drop_low_quality(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), *document_site()
        )
    )
    assert_same_rows([(row[0], row[1], row[3]) for row in filtered_rows], good_rows)
    assert {row[5:] for row in filtered_rows} == {CONFLICTING_COLUMNS}


def test_keeps_non_empty_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "")])
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    site_cols = col("source"), lit(None)
    assert collect_sorted_rows(
        score_quality(docs_df, labels_df, *site_cols), "score", "keep"
    ) == [(0.0, False), (0.5, True)]
    assert (
        collect_sorted_rows(score_quality(documents(spark, []), labels_df, *site_cols))
        == []
    )
