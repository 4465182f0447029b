"""The corpus recipe: table locations, production parameters, and the pipeline stages from raw documents to batches.

Each stage takes a Spark session, the documents output by the previous stage, and the corpus directory.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfmark.errors import ConfigError
from shelfmark.llm.line_dedup import drop_repeated_lines
from shelfmark.llm.mixing import Mix, mix_sources
from shelfmark.llm.packing import assemble_sequences, pack_pieces
from shelfmark.llm.quality import drop_low_quality
from shelfmark.llm.simhash import drop_near_duplicates
from shelfmark.llm.tokenizing import tokenize_pieces

LINE_SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Weights are assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MAX_SEQUENCE_LENGTH = 4096


def read_corpus(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as proxies for the host and site section, since documents have no URL."""
    return col("source"), col("lang")


def build_mix(docs: DataFrame) -> Mix:
    """Build the data mix using the recipe's source weights."""
    return mix_sources(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        MIX_SIZE_RATIO,
        MAX_EPOCHS,
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with the recipe's tokenizer from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return tokenize_pieces(
        docs,
        os.path.join(resolved_dir, TOKENIZER_FILE),
        EOS_TOKEN_ID,
        MAX_SEQUENCE_LENGTH,
        by_word=True,
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert documents to packed and padded sequences of token ids."""
    return assemble_sequences(
        pack_pieces(tokenize_documents(docs, tokenizer_dir), MAX_SEQUENCE_LENGTH),
        MAX_SEQUENCE_LENGTH,
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts. See `drop_low_quality`."""
    return drop_low_quality(
        docs, read_corpus(spark, corpus, "labels"), *document_site()
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents with no other lines. See `drop_repeated_lines`."""
    return drop_repeated_lines(docs, LINE_SIMILARITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> DataFrame:
    """Keep the first document of each group of near-duplicates. See `drop_near_duplicates`."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Return each document once per epoch that uses it, truncated to the words used. See `mix_sources`."""
    return build_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Build the packing manifest: each piece's position and the CRC-32 of its token ids. See `pack_pieces`."""
    pieces = tokenize_documents(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, MAX_SEQUENCE_LENGTH)
