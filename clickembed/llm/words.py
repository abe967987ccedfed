"""Vectorized word splitting and hashing, with words stored as offsets into one byte buffer. For use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickembed.functions.draws import mix64

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ASCII = bytes(range(0x80, 0x100))

# Longer text is processed in chunks of about this size, since its index arrays need roughly a dozen times the memory.
PIECE_BYTES = 1 << 20

# Split points are searched for in windows of this size, with a margin on both sides.
_SAMPLE_BYTES, _MARGIN_BYTES = 4096, 64

_GRAMS_AT_ONCE = 1 << 14

# 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~byte_set(WHITESPACE)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> "Words":
        """Split each text into maximal runs of ``word_bytes``."""
        data, offsets = text_bytes(texts)
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return owners(self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        windows_per_text = np.maximum(self.counts() - (width - 1), 0)
        return owners(windows_per_text), concat_ranges(
            self.first[:-1], windows_per_text
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = self.heads()
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_blocks = (lengths[long_words] - 1) // 8
            word_indices = long_words[owners(n_blocks)]
            byte_offsets = 8 * concat_ranges(1, n_blocks)
            blocks = self._read(
                self.starts[word_indices] + byte_offsets,
                np.minimum(lengths[word_indices] - byte_offsets, 8),
            )
            hashes[long_words] += np.add.reduceat(
                mix64(blocks + byte_offsets.view(np.uint64) * _GOLDEN_RATIO_64),
                lengths_to_offsets(n_blocks)[:-1],
            )
        return mix64(hashes + lengths.view(np.uint64) * _GOLDEN_RATIO_64)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, 8))

    def only(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which must be in ascending order."""
        first = np.searchsorted(indices, self.first)
        return Words(
            self.data,
            self.text_offsets,
            self.starts[indices],
            self.ends[indices],
            first,
        )

    def _read(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[positions]
            & _LOW_BYTE_MASKS[n_bytes]
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray | pa.Buffer | bytes, offsets: np.ndarray
) -> pa.Array:
    """Inverse of :func:`text_bytes`; the bytes are not copied."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def chunk_texts(
    texts: pa.Array, find_split_points: Callable[[pa.Array], np.ndarray]
) -> Iterator[pa.Array]:
    """Yield consecutive byte ranges of ``texts``, each as an array with the same number of rows.

    Input of up to twice ``PIECE_BYTES`` yields a single chunk. ``find_split_points`` takes a short sample and returns
    the ascending byte positions at which it can be split; positions near either end of the sample are ignored.
    A chunk is only oversized when the text has no split point.
    """
    data, offsets = text_bytes(texts)

    def next_split_point(min_position: int) -> int:
        for low in range(min_position, len(data), _SAMPLE_BYTES):
            sample_start = max(low - _MARGIN_BYTES, 0)
            high = low + _SAMPLE_BYTES
            positions = sample_start + find_split_points(
                _slice_text_bytes(data, offsets, sample_start, high + _MARGIN_BYTES)
            )
            if len(positions := positions[(positions >= low) & (positions < high)]):
                return int(positions[0])
        return len(data)

    start, end = 0, -1
    while end < len(data):
        end = (
            next_split_point(start + PIECE_BYTES)
            if len(data) - start > 2 * PIECE_BYTES
            else len(data)
        )
        yield _slice_text_bytes(data, offsets, start, end)
        start = end


def iter_text_chunks(
    texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE
) -> Iterator[pa.Array]:
    """Apply :func:`chunk_texts` without splitting inside a word."""
    return chunk_texts(
        texts, lambda sample: np.flatnonzero(~word_bytes.take(text_bytes(sample)[0]))
    )


def iter_overlapping_chunks(
    texts: pa.Array, width: int
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield overlapping chunks with per-text counts of preceding words; each ``width``-gram is in exactly one chunk."""
    data, offsets = text_bytes(texts)
    start = 0
    end = 0
    n_preceding = np.zeros(len(texts), np.int64)
    for chunk in iter_text_chunks(texts):
        end += len(text_bytes(chunk)[0])
        words = Words.of(_slice_text_bytes(data, offsets, start, end))
        yield words, n_preceding
        n_consumed = max(len(words.starts) - (width - 1), 0)
        n_preceding = n_preceding + np.diff(np.minimum(words.first, n_consumed))
        start = (
            start + int(words.starts[n_consumed])
            if n_consumed < len(words.starts)
            else end
        )


def concat_chunks(
    pieces: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-chunk ``(values, offsets)`` pairs into the values and offsets of the full texts."""
    values, offsets = zip(*pieces)
    return np.concatenate(values), sum(offsets)


def hash_words(pieces: Iterable[Words]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of consecutive chunks, and per-text offsets."""
    return concat_chunks((words.hashes(), words.first) for words in pieces)


def _slice_text_bytes(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> pa.Array:
    return to_string_array(data[start:end], offsets.clip(start, end) - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    columns = iter(columns)
    combined = next(columns).astype(np.uint64)
    for column in columns:
        combined *= _GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


def hash_ngrams(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each word, hash the n-gram formed by the words at ``offsets`` from it. Text boundaries are ignored."""
    offsets, ngram_hashes = list(offsets), np.empty_like(hashes)
    for start in range(0, len(hashes), _GRAMS_AT_ONCE):
        batch = ngram_hashes[start : start + _GRAMS_AT_ONCE]
        padded = np.concatenate(
            [
                hashes[start : start + len(batch) + max(offsets)],
                np.zeros(max(offsets), np.uint64),
            ]
        )
        batch[:] = combine_hashes(
            padded[offset : offset + len(batch)] for offset in offsets
        )
    return ngram_hashes


def build_key_prefilter(keys: np.ndarray) -> np.ndarray:
    """Build a lookup table of the leading bits of ``keys``, which lets :func:`find` skip most binary searches."""
    n_bits = min(len(keys).bit_length() + 5, 27)
    prefilter = np.zeros(1 << n_bits, bool)
    prefilter[keys >> np.uint64(64 - n_bits)] = True
    return prefilter


def find(
    hashes: np.ndarray, keys: np.ndarray, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hashes found in the sorted ``keys``, and the index of each one's first match."""
    candidates = np.flatnonzero(
        sieve.take((hashes >> np.uint64(65 - len(sieve).bit_length())).view(np.int64))
    )
    key_indices = np.minimum(np.searchsorted(keys, hashes[candidates]), len(keys) - 1)
    is_match = keys[key_indices] == hashes[candidates]
    return candidates[is_match], key_indices[is_match]
