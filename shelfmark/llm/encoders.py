"""Executor-side encoders that convert text to token ids, either whole or word by word with a cache."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from shelfmark.llm.arrays import offsets, concat_ranges

_CACHE_SLOTS = 2**21
_IDS_PER_SLOT = 8

# Uncached words are encoded in separator-delimited batches of this size, which is twice as fast as one by one.
_WORDS_PER_BATCH = 256
_SEPARATOR = b" \x01 "


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per word and encodes only cache misses. The tokenizer must discard whitespace.

    The cache is direct-mapped with a fixed size of about 50 MB. One half of a word's 128-bit hash selects the slot and
    the other is the tag used to check for a hit. On a collision, the new word evicts the existing entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        (self._separator,) = self._encode_each([_SEPARATOR])
        self._checks = np.zeros(_CACHE_SLOTS, np.int64)
        self._sizes = np.zeros(_CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(
            _CACHE_SLOTS * _IDS_PER_SLOT,
            np.min_scalar_type(max(tokenizer.get_vocab().values())),
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids, starts, sizes = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = dict_encoded.indices.to_numpy()
        return np.split(
            ids[concat_ranges(starts[indices], sizes[indices])],
            offsets(sizes[indices])[word_lists.offsets][1:-1],
        )

    def _look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids, start offsets and token counts for distinct words, encoding and caching misses."""
        slots, tags = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.int64)
            .reshape(-1, 2)
            .T
        )
        slots = slots & (_CACHE_SLOTS - 1)
        is_hit = self._checks[slots] == tags
        cached_sizes = self._sizes[slots[is_hit]]
        cached_ids = self._ids[
            concat_ranges(slots[is_hit] * _IDS_PER_SLOT, cached_sizes)
        ]
        new_ids, new_sizes = self._encode_together(words[~is_hit].tolist())
        self._remember(slots[~is_hit], tags[~is_hit], new_ids, new_sizes)

        starts, sizes = np.empty((2, len(words)), np.int64)
        starts[is_hit], starts[~is_hit] = (
            offsets(cached_sizes)[:-1],
            len(cached_ids) + offsets(new_sizes)[:-1],
        )
        sizes[is_hit], sizes[~is_hit] = cached_sizes, new_sizes
        return np.concatenate((cached_ids, new_ids)), starts, sizes

    def _remember(
        self, slots: np.ndarray, tags: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, insert_indices = np.unique(slots, return_index=True)
        insert_indices = insert_indices[sizes[insert_indices] <= _IDS_PER_SLOT]
        starts = offsets(sizes)[insert_indices]
        slots = slots[insert_indices]
        sizes = sizes[insert_indices]
        self._checks[slots], self._sizes[slots] = tags[insert_indices], sizes
        self._ids[concat_ranges(slots * _IDS_PER_SLOT, sizes)] = ids[
            concat_ranges(starts, sizes)
        ]

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches, returning flat token ids and per-word token counts.

        Falls back to per-word encoding if the separator is not a single token or a word contains that token.
        """
        ids = [np.zeros(0, np.uint32)]
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            (batch_ids,) = self._encode_each([_SEPARATOR.join([*batch, b""])])
            separator_indices = (
                np.flatnonzero(batch_ids == self._separator)
                if len(self._separator) == 1
                else []
            )
            if len(separator_indices) == len(batch):
                ids.append(np.delete(batch_ids, separator_indices))
                sizes.append(np.diff(separator_indices, prepend=-1) - 1)
            else:
                ids += (ids_per_word := self._encode_each(batch))
                sizes.append(list(map(len, ids_per_word)))
        return np.concatenate(ids), np.concatenate(sizes)
