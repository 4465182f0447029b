"""Vectorized kernels for the line similarity join: word hashing, line signatures and posting list filters.

The prefix, length and positional filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (2008). The parity sketch is the bitmap filter of Sandes, Teodoro and Melo (2017). Each filter
only prunes pairs that cannot reach the similarity threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmark.llm.arrays import (
    to_binary_array,
    columns,
    to_list_array,
    offsets,
    concat_ranges,
    splitmix64,
    slice_by_weight,
)

# Words are hashed into this many counters, so the frequency table has a fixed size for any corpus.
NUM_COUNTERS = 2**21

MAX_SKETCH_WORDS = 16

_CHUNK_BYTES = 2**19
_CHUNK_LINES = 2**15
_PAIRS_PER_BATCH = 2**17
_INITIAL_WINDOW_SIZE = 16
_POSTING_DTYPE = np.dtype(
    [
        ("token", "<i4"),
        ("position", "<i4"),
        ("doc", "<i8"),
        ("slot", "<i8"),
        ("size", "<i4"),
    ]
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Prevents floating-point error from tightening a bound that is exactly an integer.
EPSILON = 1e-6


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch with a `line` column into slices small enough for their words to fit in the CPU cache."""
    weights = pc.binary_length(batch["line"]).to_numpy() + _CHUNK_BYTES // _CHUNK_LINES
    return slice_by_weight(batch, weights, _CHUNK_BYTES)


def hash_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each line."""
    text = b" ".join([b"", *lines, b" " * 8]).lower()
    chars = np.frombuffer(text, np.uint8)
    in_word = (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D))
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_bounds[::2].copy()
    lengths = word_bounds[1::2] - word_bounds[::2]
    # Read words eight bytes at a time; the few longer than 32 bytes are hashed individually.
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + (lengths.view(np.uint64) << 32)
    long_words = np.flatnonzero(lengths > 8)
    for byte_offset in (8, 16, 24):
        remaining = lengths[long_words] - byte_offset
        next_bytes = (
            uint64_view[starts[long_words] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] = splitmix64(hashes[long_words] ^ next_bytes)
        long_words = long_words[remaining > 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : starts[i] + lengths[i]])
    line_bounds = offsets(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)
    return hashes, np.diff(np.searchsorted(starts, line_bounds))


def counter_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to the index of its frequency counter."""
    return hashes.view(np.int64) & (NUM_COUNTERS - 1)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale, with five levels per doubling."""
    return np.minimum(5 * np.log2(counts + 1), 255).astype(np.uint8)


def compute_line_signatures(
    lines: list[bytes], freq_levels: np.ndarray, threshold: float
) -> dict[str, pa.Array]:
    """Compute the `size`, `prefix` and `sketch` of each line's word set. Every line in the chunk must contain a word.

    The prefix holds enough of the rarest words to guarantee that the prefixes of two similar sets overlap.
    """
    hashes, word_counts = hash_words(lines)
    # A packed key orders all lines in one sort: 16 bits of line index, 8 of frequency, then 40 of word hash.
    line_keys = np.arange(len(lines) + 1, dtype=np.uint64) << 48
    keys = (
        np.repeat(line_keys[:-1], word_counts)
        | freq_levels[counter_indices(hashes)].astype(np.uint64) << 40
        | hashes >> 24
    )
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    bounds = np.searchsorted(keys, line_keys)
    sizes = np.diff(bounds)
    prefix_sizes = sizes - np.ceil(threshold * sizes - EPSILON).astype(np.int64) + 1
    prefixes = keys[concat_ranges(bounds[:-1], prefix_sizes)].astype(np.int32)
    return {
        "size": pa.array(sizes, pa.int32()),
        "prefix": to_list_array(prefixes, prefix_sizes),
        "sketch": _sketches(keys.view(np.int64), sizes),
    }


def _sketch_bits(sizes: np.ndarray) -> np.ndarray:
    return np.clip(
        1 << np.ceil(np.log2(sizes)).astype(np.int64), 64, 64 * MAX_SKETCH_WORDS
    )


def _sketches(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build parity bitmaps. Each word flips one bit, so Hamming distance is at most the symmetric difference size."""
    bits = _sketch_bits(sizes)
    bounds = offsets(bits)
    flips = np.bincount(
        np.repeat(bounds[:-1], sizes) + (keys & np.repeat(bits - 1, sizes)),
        minlength=bounds[-1],
    )
    return to_binary_array(np.packbits(flips.astype(np.uint8) & 1), bits // 8)


def bundle_postings(signatures: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Pack postings into one row per shard, since a row per posting costs more in Spark overhead than the search.

    Each bundle is keyed by the `token`, `doc` and `slot` of its first posting.
    """
    counts = pc.list_value_length(signatures["prefix"]).to_numpy()
    tokens = signatures["prefix"].flatten().to_numpy()
    order = np.argsort(tokens % num_shards)
    line_indices = np.repeat(np.arange(len(signatures)), counts)[order]
    postings = np.empty(len(order), _POSTING_DTYPE)
    postings["token"], postings["position"] = (
        tokens[order],
        order - offsets(counts)[line_indices],
    )
    for name in ("doc", "slot", "size"):
        postings[name] = signatures[name].to_numpy()[line_indices]
    starts = np.flatnonzero(np.diff(postings["token"] % num_shards, prepend=-1))
    sizes = np.diff(starts, append=len(postings))
    sketches = pc.binary_join(
        to_list_array(signatures["sketch"].cast(pa.binary()).take(line_indices), sizes),
        b"",
    )
    packed = {
        "postings": to_binary_array(
            postings.view(np.uint8), sizes * _POSTING_DTYPE.itemsize
        ),
        "sketches": sketches,
    }
    return pa.record_batch(
        {name: postings[name][starts] for name in ("token", "doc", "slot")} | packed
    )


def unbundle_postings(bundles: pa.Table) -> pa.Table:
    """Unpack bundles into one row per posting."""
    postings = np.frombuffer(b"".join(bundles["postings"].to_pylist()), _POSTING_DTYPE)
    sketches = to_binary_array(
        b"".join(bundles["sketches"].to_pylist()), _sketch_bits(postings["size"]) // 8
    )
    return pa.table(
        {name: postings[name].copy() for name in _POSTING_DTYPE.names}
        | {"sketch": sketches}
    )


class _Sketches:
    """Variable-width parity sketches. XOR-folding a wide sketch gives the same set's sketch at a narrower width."""

    def __init__(self, column: pa.ChunkedArray):
        sketches = column.combine_chunks().cast(pa.binary())
        bounds = (
            np.frombuffer(
                sketches.buffers()[1], np.int32, len(sketches) + 1, 4 * sketches.offset
            )
            // 8
        )
        self._words = np.frombuffer(sketches.buffers()[2], np.uint64, bounds[-1])
        self._starts = bounds[:-1]
        self._widths = np.diff(bounds)
        self.narrowest = np.bitwise_xor.reduceat(self._words, self._starts)

    def differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each pair of rows, compared at the smaller of their two widths."""
        bits = np.bitwise_count(self.narrowest[left] ^ self.narrowest[right]).astype(
            np.int32
        )
        min_widths = np.minimum(self._widths[left], self._widths[right])
        for width in np.unique(min_widths[min_widths > 1]):
            pairs = np.flatnonzero(min_widths == width)
            bits[pairs] = np.bitwise_count(
                self._folded(left[pairs], width) ^ self._folded(right[pairs], width)
            ).sum(1)
        return bits

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        folded = np.zeros((len(rows), width), np.uint64)
        for start in range(0, self._widths[rows].max(), width):
            has_segment = self._widths[rows] > start
            folded[has_segment] ^= self._words[
                self._starts[rows[has_segment], None] + np.arange(start, start + width)
            ]
        return folded


class PostingLists:
    """Inverted index sorted by token and then by set size, so the length filter selects a contiguous range.

    A posting holds its word's `token` and `position` in the prefix, and its line's `doc`, `slot`, `size` and `sketch`.
    """

    def __init__(self, postings: pa.Table, threshold: float):
        token, size = columns(postings, "token", "size")
        keys = (token.astype(np.int64) << 32) + size
        order = np.argsort(keys)
        self.postings = postings.take(order)
        self._keys = keys[order]
        self._threshold = threshold
        self._doc, self._slot, self._size, position = columns(
            self.postings, "doc", "slot", "size", "position"
        )
        self._unread = self._size - position
        self._sketches = _Sketches(self.postings["sketch"])

    def earlier_candidates(
        self, probes: np.ndarray, stop_at_first: bool
    ) -> list[np.ndarray]:
        """Return the probe rows, earlier-line rows and sketch distances of the candidate pairs that pass all filters.

        Each probe scans its range in growing windows, starting with sets of its own size. With `stop_at_first`, it
        returns only the closest candidate from the first window with a match, avoiding all pairs in a large cluster.
        """
        results, batch_size = [
            (probes[:0], probes[:0], np.zeros(0, np.int32))
        ], _PAIRS_PER_BATCH // _INITIAL_WINDOW_SIZE
        starts, lengths = self._stretches()
        for offset in range(0, len(probes), batch_size):
            results += self._read_windows(
                probes[offset : offset + batch_size], starts, lengths, stop_at_first
            )
        return [np.concatenate(parts) for parts in zip(*results)]

    def _read_windows(
        self,
        probes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        stop_at_first: bool,
    ) -> Iterator:
        scanned, window_size = 0, _INITIAL_WINDOW_SIZE
        while len(probes := probes[lengths[probes] > scanned]):
            counts = np.minimum(lengths[probes] - scanned, window_size)
            later = np.repeat(probes, counts)
            earlier = (
                starts[later]
                + concat_ranges(probes - starts[probes] + scanned, counts)
                % lengths[later]
            )
            later, earlier, distance = self._passing(later, earlier)
            if stop_at_first:
                by_distance = np.argsort(distance, kind="stable")
                closest = by_distance[
                    np.unique(later[by_distance], return_index=True)[1]
                ]
                later = later[closest]
                earlier = earlier[closest]
                distance = distance[closest]
                lengths[later] = 0
            yield later, earlier, distance
            scanned += window_size
            window_size = max(
                _INITIAL_WINDOW_SIZE,
                min(
                    8 * window_size,
                    _PAIRS_PER_BATCH // max(1, (lengths[probes] > scanned).sum()),
                ),
            )

    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's length-filter range as (start, length), capping set size by the words remaining."""
        token_key = self._keys - self._size
        min_size = np.ceil(self._threshold * self._size - EPSILON).astype(np.int64)
        max_size = np.clip(
            self._unread * (1 + 1 / self._threshold) - self._size + EPSILON, 0, 2**31
        ).astype(np.int64)
        starts = np.searchsorted(self._keys, token_key + min_size)
        return (
            starts,
            np.searchsorted(self._keys, token_key + max_size, side="right") - starts,
        )

    def _passing(
        self, later: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        threshold = self._threshold
        bitmaps = self._sketches.narrowest
        max_diff_ratio = (1 - threshold) / (1 + threshold)
        sizes = self._size[later] + self._size[earlier]
        passed = np.flatnonzero(
            np.bitwise_count(bitmaps[later] ^ bitmaps[earlier])
            <= max_diff_ratio * sizes + EPSILON
        )
        later, earlier, sizes = later[passed], earlier[passed], sizes[passed]

        # Positional filter: from the first shared word on, both sets need enough words to reach the required overlap.
        can_overlap = (
            np.minimum(self._unread[later], self._unread[earlier])
            >= sizes * threshold / (1 + threshold) - EPSILON
        )
        same_doc = self._doc[earlier] == self._doc[later]
        precedes = np.where(
            same_doc,
            self._slot[earlier] < self._slot[later],
            self._doc[earlier] < self._doc[later],
        )
        later, earlier, sizes = (
            values[can_overlap & precedes] for values in (later, earlier, sizes)
        )

        distance = self._sketches.differing_bits(later, earlier)
        passed = distance <= max_diff_ratio * sizes + EPSILON
        return later[passed], earlier[passed], distance[passed]
