"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.llm.recipe import build_training_sequences
from shelfmark.llm.staging import stage
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, generate_text, split_words

VOCABULARY = [f"word{i}" for i in range(3_000)]
JUNK = range(60, 75)
COPY = 80
REWRAPPED = 81
WITH_FOOTER = 82


@pytest.fixture
def corpus(spark, tmp_path):
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, 75, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, corpus):
    rng = random.Random(0)
    texts = {
        doc_id: "\n".join(
            generate_text(rng, rng.randint(20, 150), VOCABULARY) for _ in range(4)
        )
        for doc_id in range(60)
    }
    texts |= {doc_id: f"WIN!!! $$${doc_id} " * 90 for doc_id in JUNK}
    unique_line = generate_text(rng, 200, VOCABULARY)
    words = split_words(texts[1])
    rewrapped = "\n".join(" ".join(words[i : i + 35]) for i in range(0, len(words), 35))
    texts |= {
        COPY: texts[0],
        REWRAPPED: rewrapped,
        WITH_FOOTER: f"{unique_line}\n{texts[2].splitlines()[0]}",
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[5], (90, None, "a"), (None, "", None)])

    rows_by_stage = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        result_df = stage(apply_stage(spark, docs_df, corpus), name)
        assert name == "sequence_packing" or result_df.columns == docs_df.columns
        docs_df, rows_by_stage[name] = result_df, collect_sorted_rows(result_df)
    id_counts = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert id_counts["quality_classifier"] == Counter(
        [*range(60), 5, COPY, REWRAPPED, WITH_FOOTER]
    )
    assert id_counts["line_dedup"] == Counter([*range(60), 5, REWRAPPED, WITH_FOOTER])
    assert (WITH_FOOTER, unique_line) in [
        row[:2] for row in rows_by_stage["line_dedup"]
    ]
    assert id_counts["simhash_dedup"] == Counter([*range(60), WITH_FOOTER])
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows_by_stage[name])
        for name in ("simhash_dedup", "source_mix")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=2)
        and max(id_counts["source_mix"].values()) == 2
    )
    assert id_counts["sequence_packing"] == id_counts["source_mix"]


def test_pipeline_handles_empty_corpus(spark, corpus):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, corpus)
    assert (
        packed_df.columns[-2:] == ["sequence_id", "offset"]
        and collect_sorted_rows(packed_df) == []
    )


def test_recipe_builds_padded_sequences(spark):
    ((_, token_ids, doc_ids, lengths),) = collect_sorted_rows(
        build_training_sequences(documents(spark, [(1, "a b c"), (2, None)]))
    )
    assert (doc_ids, lengths, token_ids[3:6], len(token_ids)) == (
        [1, 2],
        [4, 1],
        [2, 2, 0],
        4096,
    )
