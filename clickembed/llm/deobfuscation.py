"""Noisy-channel deobfuscation of leetspeak, split or spaced-out words, and repeated letters.

Each suspicious span is expanded into a lattice in which a character can be a literal, a substitute for a letter, or
an insertion. Viterbi decoding finds the lowest-cost path under the channel model and a character language model
fitted on the corpus. Words with no lower-cost decoding are left unchanged.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.llm.columns import (
    iter_corpus_chunks,
    append_arrow_columns,
    map_text_batches,
)
from clickembed.llm.words import (
    NON_ASCII,
    Words,
    byte_set,
    chunk_texts,
    concat_chunks,
    lengths_to_offsets,
    mark_run_starts,
    text_bytes,
    to_string_array,
)

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}

# Separator characters inserted between letters.
SPACERS = " .-_*"

# Channel model: the cost of each corruption, as a negative log probability.
LEET_COST = 1.5
SPACING_COST = 0.5
REPEAT_COST = 2.0

# Cost of one isolated extra spacer or letter. Lookalikes are common in clean text, so far more evidence is required.
SINGLE_INSERTION_COST = 7.0

# Symbol ids: 0 is a word boundary, 1-26 are a to z, 27 is any other letter and 28 is any digit.
ORDER, N_SYMBOLS = 4, 29
_OTHER_LETTER, _DIGIT, _SILENT = 27, 28, 255
_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)

_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
_BYTE_TO_SYMBOL[list(string.digits.encode())] = _DIGIT
_BYTE_TO_SYMBOL[0x80:0xC0], _BYTE_TO_SYMBOL[0xC0:] = _SILENT, _OTHER_LETTER

_LETTERS = byte_set(string.ascii_lowercase.encode())
_LEET = byte_set("".join(LEETSPEAK).encode())
_SPACERS = byte_set(SPACERS.encode())
_TOKEN_BYTES = _LETTERS | _LEET | byte_set(NON_ASCII)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model, where ``costs[context * N_SYMBOLS + symbol]`` is ``-log P(symbol | context)``."""

    costs: np.ndarray

    def decode(self, observed: bytes) -> bytes:
        """Return the lowest-cost decoding of a lowercase span between two word boundaries."""
        costs = memoryview(self.costs)
        # Keep the best path per context, stored as a linked list of backpointers.
        paths = {0: (0.0, None)}
        for arcs in _build_lattice(observed):
            next_paths = {}
            for output, symbol, channel_cost in arcs:
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    if symbol != _SILENT and (symbol or context):
                        ngram = context * N_SYMBOLS + symbol
                        cost, context = cost + costs[ngram], (
                            ngram % _N_CONTEXTS if symbol else 0
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (output, path)
            paths = next_paths

        best_context = min(
            paths,
            key=lambda context: paths[context][0]
            + (context and costs[context * N_SYMBOLS]),
        )
        outputs, path = [], paths[best_context][1]
        while path:
            output, path = path
            outputs.append(output)
        return b"".join(reversed(outputs))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each suspicious span with its lowest-cost decoding."""
        return to_string_array(
            *concat_chunks(
                map(self._restore_piece, chunk_texts(pc.utf8_lower(texts), self._seams))
            )
        )

    def _seams(self, lowercased: pa.Array) -> np.ndarray:
        """Return safe split points: the start offsets of tokens that are not decoded with the previous token."""
        tokens = Words.of(lowercased, _TOKEN_BYTES)
        starts, ends = _find_suspicious_spans(tokens, self.costs)
        return tokens.starts[
            np.searchsorted(starts, tokens.starts)
            == np.searchsorted(ends, tokens.starts, "right")
        ]

    def _restore_piece(self, lowercased: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = Words.of(lowercased, _TOKEN_BYTES)
        data, (starts, ends) = tokens.data.tobytes(), _find_suspicious_spans(
            tokens, self.costs
        )
        spans = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        decoded = {span: self.decode(span) for span in set(spans)}
        gaps = [
            data[start:end]
            for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        ]
        restored = b"".join(
            [*(gap + decoded[span] for gap, span in zip(gaps, spans)), gaps[-1]]
        )
        bytes_removed = lengths_to_offsets(
            [len(span) - len(decoded[span]) for span in spans]
        )
        offsets = (
            tokens.text_offsets
            - bytes_removed[np.searchsorted(starts, tokens.text_offsets)]
        )
        return np.frombuffer(restored, np.uint8), offsets


def fit_character_model(corpus: DataFrame, text_col: str = "text") -> CharacterModel:
    """Fit a character model on within-word 4-gram counts, smoothed by Witten-Bell interpolation.

    Null texts are ignored, and an empty corpus yields a uniform distribution over symbols.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for chunk in iter_corpus_chunks(batches):
            counts += np.bincount(_ngram_indices(chunk), minlength=len(counts))
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ngram_counts = map_text_batches(
        corpus.select(F.col(text_col).alias("text")),
        count_ngrams,
        "gram long, count long",
    )
    ngram_counts = (
        ngram_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        ngram_counts["gram"], ngram_counts["count"], N_SYMBOLS**ORDER
    ).reshape([N_SYMBOLS] * ORDER)

    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        n_distinct = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return CharacterModel(-np.log(probs).astype(np.float32).ravel())


def deobfuscate(
    docs: DataFrame, model: CharacterModel, text_col: str = "text"
) -> DataFrame:
    """Append or replace ``restored_text``, which is empty for null texts. Rows are decoded independently."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(model.costs)

    def restore_batch(texts: pa.Array) -> dict:
        return {"restored_text": CharacterModel(broadcast_costs.value).restore(texts)}

    return append_arrow_columns(docs, [text_col], "restored_text string", restore_batch)


def _ngram_indices(texts: pa.Array) -> np.ndarray:
    """Return the n-gram index of each symbol in its context. A boundary ends each word and resets the context."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    symbols = np.insert(
        _BYTE_TO_SYMBOL.take(data), np.append([0] * (ORDER - 2), offsets), 0
    )
    symbols = symbols[symbols != _SILENT].astype(np.int32)
    n_ngrams = len(symbols) - (ORDER - 1)
    contexts = np.zeros(n_ngrams, np.int32)
    for offset in range(ORDER - 1):
        context_symbols = symbols[offset : offset + n_ngrams]
        contexts = (contexts * N_SYMBOLS + context_symbols) * (context_symbols > 0)
    ngrams = contexts * N_SYMBOLS + symbols[ORDER - 1 :]
    return ngrams[ngrams > 0]


def _build_lattice(observed: bytes) -> Iterator[list[tuple[bytes, int, float]]]:
    """Yield the arcs for each character as ``(output, symbol, channel_cost)`` tuples."""
    padded = f"\0\0{observed.decode()}\0\0"
    for position, char in enumerate(padded[2:-2], start=2):
        arcs = [(char.encode(), int(_BYTE_TO_SYMBOL[char.encode()[0]]), 0.0)]
        arcs += [
            (letter.encode(), int(_BYTE_TO_SYMBOL[ord(letter)]), LEET_COST)
            for letter in LEETSPEAK.get(char, "")
        ]
        if char in SPACERS:
            in_series = char in (padded[position - 2], padded[position + 2])
            arcs.append(
                (b"", _SILENT, SPACING_COST if in_series else SINGLE_INSERTION_COST)
            )
        elif char == padded[position - 1]:
            in_series = char in (padded[position - 2], padded[position + 1])
            arcs.append(
                (b"", _SILENT, REPEAT_COST if in_series else SINGLE_INSERTION_COST)
            )
        yield arcs


def _is_likely_insertion(
    data: np.ndarray, positions: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return whether deleting the character at each position saves more than ``SINGLE_INSERTION_COST``."""
    is_silent = _BYTE_TO_SYMBOL.take(data) == _SILENT
    symbols = np.pad(_BYTE_TO_SYMBOL.take(data[~is_silent]), ORDER - 1)
    positions = positions - np.searchsorted(np.flatnonzero(is_silent), positions)
    window = [
        symbols[offset:].take(positions).astype(np.int32)
        for offset in range(2 * ORDER - 1)
    ]

    def score_suffix(sequence: list[np.ndarray]) -> np.ndarray:
        context = total = 0
        for offset, symbol in enumerate(sequence):
            ngram = context * N_SYMBOLS + symbol
            if offset >= ORDER - 1:
                total = total + costs.take(ngram) * (ngram > 0)
            context = ngram % _N_CONTEXTS * (symbol > 0)
        return total

    return (
        score_suffix(window) - score_suffix(window[: ORDER - 1] + window[ORDER:])
        > SINGLE_INSERTION_COST
    )


def _find_suspicious_spans(
    tokens: Words, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the spans to decode: those with leetspeak next to a letter, a tripled
    letter, three spaced-out characters, or a doubled letter or single spacer that is likely an insertion.

    After a letter, an exclamation mark or a tripled leetspeak character is treated as punctuation.
    """
    data = np.pad(tokens.data, (0, 3))
    is_letter = _LETTERS.take(data)
    is_leet = _LEET.take(data)
    is_tripled = (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    next_is_leet = is_leet[1:-2] & (data[1:-2] != ord("!")) & ~is_tripled[1:]
    leet_positions = np.flatnonzero(
        (is_leet[:-3] & is_letter[1:-2]) | (is_letter[:-3] & next_is_leet)
    )

    def is_insertion(positions: np.ndarray) -> np.ndarray:
        # Pad with word boundaries so that a text's decoding does not depend on adjacent texts.
        padded = np.insert(tokens.data, np.repeat(tokens.text_offsets, ORDER - 1), 0)
        shifts = (ORDER - 1) * np.searchsorted(tokens.text_offsets, positions, "right")
        return _is_likely_insertion(padded, positions + shifts, costs)

    doubled = np.flatnonzero(is_letter[:-1] & (data[:-1] == data[1:]))
    signals = (
        (leet_positions, 2),
        (np.flatnonzero(is_letter[:-2] & is_tripled), 3),
        (doubled[is_insertion(doubled)], 2),
    )
    is_suspicious = np.zeros(len(tokens.starts), bool)
    for positions, width in signals:
        token_indices = np.searchsorted(tokens.starts, positions, "right") - 1
        is_suspicious[
            token_indices[positions + width <= tokens.ends[token_indices]]
        ] = True

    # is_joined[i] is true if token i is separated from the previous token by one spacer and is decoded with it.
    is_single_char = tokens.ends - tokens.starts == 1 + (data[tokens.starts] >= 0xC0)
    is_adjacent = (tokens.starts[1:] - tokens.ends[:-1] == 1) & _SPACERS.take(
        data[tokens.ends[:-1]]
    )
    is_adjacent &= ~mark_run_starts(tokens.owners())[1:]
    is_joined = np.zeros(len(tokens.starts) + 1, bool)
    is_joined[1:-1] = is_single_char[1:] & is_single_char[:-1] & is_adjacent
    is_joined &= np.roll(is_joined, 1) | np.roll(is_joined, -1)
    is_joined[1:-1][is_adjacent] |= is_insertion(tokens.ends[:-1][is_adjacent])
    is_suspicious |= is_joined[:-1] | is_joined[1:]
    return (
        tokens.starts[is_suspicious & ~is_joined[:-1]],
        tokens.ends[is_suspicious & ~is_joined[1:]],
    )
