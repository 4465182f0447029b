"""Tests for sequence packing against a worst-fit decreasing reference, and a tokenize/pack/unpack round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfmark.errors import ConfigError
from shelfmark.llm import recipe
from shelfmark.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from shelfmark.llm.queries import sequence_packing
from shelfmark.llm.tokenizing import tokenize_pieces
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_corpus_sql, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


def reference_chunks(
    tokenizer_file: str, rows: list[tuple], chunk_size: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    return [
        (doc_id, start, ids[start : start + chunk_size], len(ids))
        for doc_id, ids in encoded
        for start in range(0, len(ids), chunk_size)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [
        min(64, 1 + int(rng.expovariate(1 / rng.choice([3, 20]))))
        for _ in range(rng.randrange(400))
    ]
    pack_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 64:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    planned_packs = [
        pattern
        for pattern in plan_patterns(Counter(lengths), 64)
        for _ in range(pattern.packs)
    ]
    assert sorted(pattern.used for pattern in planned_packs) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in planned_packs
        for length, count in pattern.runs
        for _ in range(count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_pattern_count_is_bounded_for_a_trillion_chunks():
    patterns = plan_patterns(
        {length: 10**9 + length**2 for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 3 * 1024


@pytest.mark.parametrize("by_word", [True, False])
def test_packing_round_trip_preserves_all_chunks(spark, tokenizer_file, by_word):
    rng = random.Random(4)
    edge_cases = [
        None,
        "",
        " \n",
        "It's 12 o'clock,\tΣΑΣ é ́x İ",
        "a\N{NO-BREAK SPACE}b\x1cc\1 <|endoftext|>d 🙂",
    ]
    rows = list(
        enumerate(
            [
                *edge_cases,
                generate_text(rng, 3_000),
                *(generate_text(rng, rng.randrange(30)) for _ in range(80)),
            ]
        )
    )
    rows += [rows[8], (8, "another text under a used id"), (None, "no id")]
    chunks_df = tokenize_pieces(
        documents(spark, rows), tokenizer_file, end_id=2, max_length=48, by_word=by_word
    )
    unpacked = []
    for _, token_ids, doc_ids, lengths in collect_sorted_rows(
        assemble_sequences(pack_pieces(chunks_df, 48), 48, pad_id=-1)
    ):
        *chunks, padding = np.split(token_ids, np.cumsum(lengths))
        assert set(padding) <= {-1} and len(token_ids) == (
            sum(lengths) if sum(lengths).bit_count() == 1 else 48
        )
        unpacked += [(doc_id, chunk.tolist()) for doc_id, chunk in zip(doc_ids, chunks)]
    assert_same_rows(
        unpacked,
        [
            (doc_id, token_ids)
            for doc_id, _, token_ids, _ in reference_chunks(tokenizer_file, rows, 48)
        ],
    )


def test_packs_sample_contiguously_with_little_padding(spark, sample, tokenizer_file):
    manifest = collect_sorted_rows(sequence_packing(spark, sample))
    chunks = reference_chunks(
        tokenizer_file,
        run_corpus_sql(sample, "SELECT doc_id, text FROM documents"),
        4096,
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total)
        for doc_id, start, ids, total in chunks
    ]
    assert_same_rows([row[:5] for row in manifest], expected)
    used_tokens = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[2]) for row in manifest
    ):
        assert offset == used_tokens[sequence_id] and offset + length <= 4096
        used_tokens[sequence_id] += length
    assert list(used_tokens) == list(range(len(used_tokens))) and sum(
        used_tokens.values()
    ) >= 0.98 * 4096 * len(used_tokens)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, start long, length long, offset string, rank string, row string, copies string"
    packed_df = pack_pieces(
        spark.createDataFrame([(1, 0, 3, "old", "a", "b", "c")] * 2, schema), 8
    )
    assert collect_sorted_rows(packed_df) == [
        (1, 0, 3, "a", "b", "c", 0, 0),
        (1, 0, 3, "a", "b", "c", 0, 3),
    ]
    assert collect_sorted_rows(pack_pieces(spark.createDataFrame([], schema), 8)) == []
    with pytest.raises(ConfigError):
        pack_pieces(spark.createDataFrame([(1, 0, 9, "", "", "", "")], schema), 8)
