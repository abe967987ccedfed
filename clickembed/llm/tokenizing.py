"""Apply a serialized tokenizer inside Spark tasks."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickembed.limits import MODEL_BYTES
from clickembed.llm.words import (
    Words,
    byte_set,
    concat_chunks,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)

# A task clears its word cache when the number of cached token ids, or four times the number of words, exceeds this.
MAX_REMEMBERED_IDS = 8 << 20

_WORDS_PER_CALL = 256
_WORD_DELIMITER = "~"
_CLOSING_MARKS = byte_set(b".,;:!?")
_LETTERS = byte_set(string.ascii_letters.encode())
_PROBE_TEXT = "Two words,  one\nline's end: 42."

# Maps texts to their concatenated token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file, applied without special tokens, truncation or padding.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across whitespace or between a letter and
    punctuation. A text's token ids are then the concatenated ids of its words, so each task tokenizes a distinct word
    once and caches it by 64-bit hash. This mode also processes very long texts in chunks; otherwise each text must be
    tokenized whole.
    """

    path: str
    by_word: bool = False

    def ship(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer so executors need no access to the file, and return a per-task encoder factory."""
        if Path(self.path).stat().st_size > MODEL_BYTES.of(spark):
            raise ValueError(f"{self.path} is larger than {MODEL_BYTES.key}")
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        by_word = self.by_word
        if by_word:
            tokenizer = _load_tokenizer(tokenizer_json)
            probe = pa.array([_PROBE_TEXT])
            if not np.array_equal(
                _CachingWordEncoder(tokenizer)(probe)[0],
                _make_text_encoder(tokenizer)(probe)[0],
            ):
                raise ValueError(
                    f"{self.path} keeps white space, so it cannot work by word"
                )
        broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
        return lambda: (_CachingWordEncoder if by_word else _make_text_encoder)(
            _load_tokenizer(broadcast_json.value)
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.fill_null("").to_pylist()
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in texts
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    return encode


class _CachingWordEncoder:
    """Encoder that caches each word's tokens as a range of ``ids``, with entries sorted by word hash."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.divider_ids = tokenizer.encode(
            _WORD_DELIMITER, add_special_tokens=False
        ).ids
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return concat_chunks(map(self._encode, iter_text_chunks(texts)))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if max(len(self.ids), 4 * len(self.hashes)) > MAX_REMEMBERED_IDS:
            self._forget()
        words = _split_trailing_punctuation(Words.of(texts))
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))

        positions = np.searchsorted(self.hashes, hashes)
        is_new = self.hashes[positions] != hashes
        ids, lengths = self._tokenize(words, word_indices[is_new])
        self.hashes = np.insert(self.hashes, positions[is_new], hashes[is_new])
        self.starts = np.insert(
            self.starts,
            positions[is_new],
            len(self.ids) + lengths_to_offsets(lengths)[:-1],
        )
        self.lengths = np.insert(self.lengths, positions[is_new], lengths)
        self.ids = np.concatenate([self.ids, ids])

        positions += lengths_to_offsets(is_new)[:-1]
        starts = self.starts[positions][inverse]
        lengths = self.lengths[positions][inverse]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.first],
        )

    def _forget(self) -> None:
        # The maximum hash is a sentinel, so searchsorted always returns a valid index.
        self.hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.starts, self.lengths, self.ids = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            np.empty(0, "<u4"),
        )

    def _tokenize(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words at ``indices``, and each word's token count."""
        data = words.data.tobytes()
        results = [(np.empty(0, "<u4"), np.empty(0, int))]
        raw_words = [
            data[start:end]
            for start, end in zip(
                words.starts[indices].tolist(), words.ends[indices].tolist()
            )
        ]
        for start in range(0, len(raw_words), _WORDS_PER_CALL):
            results.append(
                self._tokenize_together(raw_words[start : start + _WORDS_PER_CALL])
            )
        ids, lengths = map(np.concatenate, zip(*results))
        return ids, lengths

    def _tokenize_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words as one delimited string for speed, falling back if the delimiter's id is ambiguous."""
        text = f" {_WORD_DELIMITER} ".encode().join([*words, b""]).decode()
        ids = np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )
        delimiter_positions = np.flatnonzero(np.isin(ids, self.divider_ids))
        if len(self.divider_ids) == 1 and len(delimiter_positions) == len(words):
            return (
                np.delete(ids, delimiter_positions),
                np.diff(delimiter_positions, prepend=-1) - 1,
            )
        encoding = self.tokenizer.encode(
            list(map(bytes.decode, words)),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off a final punctuation mark that follows a letter, so "end" and "end." share a cache entry."""
    has_punct = (
        _CLOSING_MARKS[words.data[words.ends - 1]]
        & _LETTERS[words.data[np.maximum(words.ends - 2, words.starts)]]
    )
    indices = np.flatnonzero(has_punct)
    split_points = words.ends[has_punct] - 1
    starts = np.insert(words.starts, indices + 1, split_points)
    ends = np.insert(words.ends, indices, split_points)
    return Words(
        words.data,
        words.text_offsets,
        starts,
        ends,
        np.searchsorted(starts, words.text_offsets),
    )
