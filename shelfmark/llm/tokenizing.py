"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfmark.llm.arrays import slice_by_weight
from shelfmark.llm.encoders import TextEncoder, WordEncoder
from shelfmark.llm.rows import to_utf8_bytes

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_BYTES_PER_BATCH = 2**20


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append the EOS token `end_id`, and split into pieces of at most `max_length` tokens.

    Each piece has `doc_id`, `start` (token offset), `length`, `doc_tokens` and `ids` (`TOKEN_ID_DTYPE` bytes).
    `tokenizer_file` is a `tokenizers` library file on the driver. `by_word` caches token ids per word, which is
    several times faster but only correct for tokenizers that discard whitespace.

    A null or empty text produces only `end_id`, and long texts are not truncated. Every row is encoded, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no pieces.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast variable across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (WordEncoder if by_word else TextEncoder)(
                worker_state["tokenizer"]
            )
        for batch in batches:
            for sub_batch in slice_by_weight(
                batch, pc.binary_length(batch["text"]), _BYTES_PER_BATCH
            ):
                encoded = zip(
                    sub_batch["doc_id"].to_pylist(),
                    worker_state["encoder"].encode(sub_batch["text"]),
                )
                pieces = [
                    piece
                    for doc_id, ids in encoded
                    for piece in _split_into_pieces(doc_id, ids, end_id, max_length)
                ]
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _split_into_pieces(
    doc_id: int | None, token_ids: np.ndarray, end_id: int, max_length: int
) -> Iterator[tuple]:
    ids_with_eos = np.append(token_ids, end_id).astype(TOKEN_ID_DTYPE)
    for start in range(0, len(ids_with_eos), max_length):
        piece = ids_with_eos[start : start + max_length]
        yield doc_id, start, len(piece), len(ids_with_eos), piece.tobytes()
