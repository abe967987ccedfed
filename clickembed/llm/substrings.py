"""Exact substring deduplication of a corpus, using super-k-mer partitioning (Li et al., 2013).

A window's *minimiser* is its word n-gram with the smallest hash, so identical windows have the same minimiser.
Consecutive windows usually share one and are shuffled to its bucket as a single compressed string, a *super-k-mer*.
This shuffles about three times the text size instead of one copy per window. Each bucket sorts the strings and then
the windows themselves, so hashes are only used for partitioning; equality is checked on the actual words.

Bucket skew is avoided in two ways. Hot (very frequent) n-grams become minimisers only if a window has no other, and
such a window is partitioned by its own hash. Also, a task emits a given string only twice, which proves it a duplicate.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickembed.functions.arrays import unnest, with_columns
from clickembed.llm.columns import (
    row_join_key,
    iter_corpus_chunks,
    append_arrow_columns,
    map_text_batches,
    iter_text_slices,
    temp_column_name,
    join_results,
)
from clickembed.llm.groups import sample_by_hash
from clickembed.llm.words import (
    NOT_WHITESPACE,
    Words,
    combine_hashes,
    interval_mask,
    chunk_texts,
    find,
    hash_ngrams,
    concat_chunks,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    build_key_prefilter,
    to_string_array,
    iter_overlapping_chunks,
)
from clickembed.sources.staging import compute_stats, short_lived_shuffles, stage

MINIMISER_WORDS = 5

# An n-gram is hot if it occurs at least this often and makes up at least 1 / MAX_HOT_NGRAMS of all n-grams.
HOT_NGRAM_MIN_COUNT = 256
MAX_HOT_NGRAMS = 100_000

# A span is a sequence of consecutive windows in one row.
_SPAN_COLUMNS = ["id", "text_hash", "first", "n_windows"]

_MIN_COUNT_IN_SLICE = 4
_MAX_CACHED_STRINGS = 50_000
_STRINGS_PER_BATCH = 5000
_DICTIONARY_BYTES = 1 << 18
_DICTIONARY_SAMPLES = 10_000
_PACKING_LEVEL = 5
_SAMPLE_BYTES, _SAMPLES_PER_SLICE = 384, 64


@dataclass(frozen=True)
class _ShufflePlan:
    """Hot n-grams and a compression dictionary from a profiling pass. These tune the shuffle, never the result."""

    hot_runs: np.ndarray
    dictionary: bytes | None

    def codec_options(self) -> dict:
        return (
            {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)}
            if self.dictionary
            else {}
        )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    hot_run_count: int = HOT_NGRAM_MIN_COUNT,
) -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``kept_text``, the text with duplicate passages removed.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if the
    word is in a window of ``window_words`` words that also occurs at another position, in the same row or any other.
    All occurrences are removed, and duplicates are detected on the original input.

    A null text becomes an empty string, and a text shorter than a window is unchanged. Ids may be null or non-unique;
    identical rows count as duplicates of each other. Empty input produces empty output. Existing columns named like
    the output columns are replaced. Very long texts are processed in overlapping chunks, so no window is missed.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, got {window_words}")
    join_key = row_join_key(id_col, text_col)
    spans_col = temp_column_name()
    texts = docs.select(
        join_key.alias("address"), F.col(text_col).alias("text")
    ).select("address.*", "text")
    ngram_size = min(MINIMISER_WORDS, window_words)
    # Free the super-k-mer shuffle files before the texts are shuffled for the join with their spans.
    with short_lived_shuffles(docs.sparkSession):
        plan = _plan_shuffle(texts.select("text"), ngram_size, hot_run_count)
        duplicates = _find_repeated_windows(
            _extract_super_kmers(texts, window_words, ngram_size, plan),
            window_words,
            plan,
        )
        duplicates = duplicates.groupBy(F.struct("id", "text_hash").alias("address"))
        duplicates = stage(
            duplicates.agg(
                _merge_adjacent_intervals(
                    F.col("first"), F.col("first") + F.col("n_windows")
                ).alias(spans_col)
            )
        )

    joined = join_results(docs, join_key, duplicates.join_side())
    remove_spans = partial(_remove_spans, window_words=window_words)
    return append_arrow_columns(
        joined,
        [text_col, spans_col],
        "n_words long, n_removed long, kept_text string",
        remove_spans,
    ).drop(spans_col)


def _plan_shuffle(
    texts: DataFrame, ngram_size: int, hot_run_count: int
) -> _ShufflePlan:
    """Find the hot n-grams and train the compression dictionary on snippets sampled across the corpus."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in map(Words.of, iter_corpus_chunks(batches)):
            ngrams = np.sort(hash_ngrams(words.hashes(), range(ngram_size)))
            run_starts = np.flatnonzero(mark_run_starts(ngrams))
            counts = np.diff(run_starts, append=len(ngrams))
            is_frequent = counts >= _MIN_COUNT_IN_SLICE
            offsets = range(
                0,
                len(words.data),
                max(len(words.data) // _SAMPLES_PER_SLICE, _SAMPLE_BYTES),
            )
            row = {
                "n_runs": [len(ngrams)],
                "runs": [ngrams[run_starts[is_frequent]].view(np.int64)],
                "counts": [counts[is_frequent]],
                "snippets": [
                    [
                        words.data[offset : offset + _SAMPLE_BYTES].tobytes()
                        for offset in offsets
                    ]
                ],
            }
            yield pa.RecordBatch.from_pydict(row, arrow_schema)

    schema = StructType.fromDDL(
        "n_runs long, runs array<long>, counts array<long>, snippets array<binary>"
    )
    arrow_schema = to_arrow_schema(schema)
    profile = stage(
        map_text_batches(texts, profile_partition, schema),
        n_runs=F.coalesce(F.sum("n_runs"), F.lit(0)),
    )
    counts = (
        profile.frame.select(F.inline(F.arrays_zip("runs", "counts")))
        .groupBy("runs")
        .agg(F.sum("counts").alias("n"))
    )
    hot_ngrams = counts.where(
        F.col("n") >= max(hot_run_count, profile.stats["n_runs"] / MAX_HOT_NGRAMS)
    ).toArrow()["runs"]
    snippets = compute_stats(
        profile.frame.select(F.explode("snippets").alias("snippet"))
    )
    snippets = (
        sample_by_hash(snippets, F.xxhash64("snippet"), _DICTIONARY_SAMPLES)
        .toArrow()["snippet"]
        .to_pylist()
    )
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, snippets, k=200, d=6, level=_PACKING_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        dictionary = None
    return _ShufflePlan(
        np.sort(hot_ngrams.to_numpy().view(np.uint64)),
        dictionary and dictionary.as_bytes(),
    )


def _extract_super_kmers(
    texts: DataFrame, window_words: int, ngram_size: int, plan: _ShufflePlan
) -> DataFrame:
    """Return one row per super-k-mer. ``packed`` is null if the task already knows that the string is a duplicate."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            _PACKING_LEVEL, write_dict_id=False, **plan.codec_options()
        )
        prefilter, seen_counts = build_key_prefilter(plan.hot_runs), {}
        chunks = (
            (part, *chunk)
            for part in iter_text_slices(batches)
            for chunk in iter_overlapping_chunks(part["text"], window_words)
        )
        for batch, words, word_offsets in chunks:
            rows, first = words.windows(window_words)
            ngrams = hash_ngrams(words.hashes(), range(ngram_size))
            positions, all_hot = _find_minimisers(
                ngrams,
                find(ngrams, plan.hot_runs, prefilter)[0],
                window_words - ngram_size + 1,
            )
            span_starts = np.flatnonzero(
                mark_run_starts(positions[first]) | all_hot[first]
            )
            rows, first, n_windows = (
                rows[span_starts],
                first[span_starts],
                np.diff(span_starts, append=len(first)),
            )
            window_hashes = combine_hashes(
                ngrams[first + offset]
                for offset in range(window_words - ngram_size + 1)
            )

            normalized, starts = _normalize_whitespace(words)
            compressed = []
            for start, end in zip(
                starts[first].tolist(),
                starts[first + n_windows + window_words - 1].tolist(),
            ):
                string = normalized[start : end - 1]
                count = seen_counts[string] = seen_counts.get(string, 0) + 1
                compressed.append(compressor.compress(string) if count <= 2 else None)
            if len(seen_counts) > _MAX_CACHED_STRINGS:
                frequent = {
                    string: count for string, count in seen_counts.items() if count > 2
                }
                seen_counts = (
                    frequent if len(frequent) <= _MAX_CACHED_STRINGS // 2 else {}
                )

            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "minimiser": np.where(
                        all_hot[first], window_hashes, ngrams[positions[first]]
                    ).view(np.int64),
                    "first": (first - words.first[rows] + word_offsets[rows]).astype(
                        np.int32
                    ),
                    "n_windows": n_windows.astype(np.int32),
                    "packed": pa.array(compressed, pa.binary()),
                }
            )

    fields = StructType.fromDDL(
        "minimiser long, first int, n_windows int, packed binary"
    ).fields
    # Which occurrences carry a payload depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("text_hash", "id")
    super_kmers = map_text_batches(
        sorted_texts,
        extract_partition,
        StructType([*texts.drop("text").schema, *fields]),
    )
    # Known duplicates need not be co-located with their matches, so they are bucketed by row key and position.
    bucket = F.when(
        F.isnull("packed"), F.xxhash64("id", "text_hash", "first")
    ).otherwise(F.col("minimiser"))
    return super_kmers.withColumn("bucket", bucket).drop("minimiser")


def _find_minimisers(
    ngrams: np.ndarray, hot: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` n-grams, return the leftmost minimum's position and whether all n-grams are hot."""
    position_mask = np.uint64((1 << 32) - 1)
    hot_bit = np.uint64(1 << 63)
    ranks = (ngrams & ~(position_mask | hot_bit)) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    ranks[hot] |= hot_bit
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        current_width += step
    return (ranks & position_mask).view(np.int64), ranks >= hot_bit


def _normalize_whitespace(words: Words) -> tuple[bytes, np.ndarray]:
    """Return the concatenated words, each followed by a single space, and their start offsets."""
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = np.full(starts[-1], ord(" "), np.uint8)
    in_word = np.ones(starts[-1], bool)
    in_word[starts[1:] - 1] = False
    normalized[in_word] = words.data[NOT_WHITESPACE.take(words.data)]
    return normalized.tobytes(), starts


def _find_repeated_windows(
    super_kmers: DataFrame, window_words: int, plan: _ShufflePlan
) -> DataFrame:
    """Return the spans of windows that occur at least twice.

    All windows of identical strings are duplicates, and all windows of a string alone in its bucket are unique. Strings
    are decompressed and their windows sorted only if a bucket holds distinct strings. Buckets within one batch are
    resolved in the task. Windows of a bucket that crosses batches, however large, are shuffled for Spark to sort.
    """

    def count_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**plan.codec_options())
        batches = (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(_STRINGS_PER_BATCH)
        )
        for batch, (same_bucket, same_string) in _compare_adjacent_rows(
            batches, "bucket", "packed"
        ):
            is_duplicate = (
                same_string[:-1]
                | same_string[1:]
                | np.asarray(batch["packed"].is_null())
            )
            yield _build_span_batch(
                batch.filter(is_duplicate), pa.nulls(is_duplicate.sum(), pa.binary())
            )

            is_collision = same_bucket & ~same_string
            is_candidate = (is_collision[:-1] | is_collision[1:]) & np.asarray(
                batch["packed"].is_valid()
            )
            bucket_index = np.cumsum(~same_bucket)
            crosses_batch = (bucket_index[:-1] == 0) | (
                bucket_index[:-1] == bucket_index[-1]
            )
            candidates = batch.filter(is_candidate)
            words = Words.of(
                pa.array(
                    map(decompressor.decompress, candidates["packed"].to_pylist()),
                    pa.binary(),
                )
            )
            yield _count_windows(
                candidates.select(_SPAN_COLUMNS),
                words,
                window_words,
                is_duplicate[is_candidate],
                crosses_batch[is_candidate],
            )

    schema = StructType([*super_kmers.select(_SPAN_COLUMNS).schema]).add(
        "undecided", "binary"
    )
    buckets = super_kmers.repartition("bucket").sortWithinPartitions("bucket", "packed")
    counted = map_text_batches(buckets, count_within_batches, schema)
    window_spec = Window.partitionBy(
        F.nvl2("undecided", F.xxhash64("undecided"), F.xxhash64(*_SPAN_COLUMNS)),
        "undecided",
    )
    counted = counted.withColumn("count", F.count("*").over(window_spec))
    return counted.where("n_windows > 0 AND (undecided IS NULL OR count > 1)").select(
        _SPAN_COLUMNS
    )


def _count_windows(
    super_kmers: pa.RecordBatch,
    words: Words,
    window_words: int,
    is_duplicate: np.ndarray,
    crosses_batch: np.ndarray,
) -> pa.RecordBatch:
    """Sort decompressed windows. Return duplicates as spans, and windows of cross-batch buckets as one row each."""
    data, (rows, first) = words.data.tobytes(), words.windows(window_words)
    bounds = zip(
        words.starts[first].tolist(), words.ends[first + window_words - 1].tolist()
    )
    windows = pa.array([data[start:end] for start, end in bounds], pa.binary())
    ranks = pc.rank(windows, tiebreaker="dense").to_numpy().view(np.int64)

    selected = np.flatnonzero(
        crosses_batch[rows] | ((np.bincount(ranks)[ranks] > 1) & ~is_duplicate[rows])
    )
    span_starts = np.flatnonzero(
        mark_run_starts(rows[selected], selected - np.arange(len(selected)))
        | crosses_batch[rows[selected]]
    )
    lengths = np.diff(span_starts, append=len(selected))
    selected = selected[span_starts]
    rows, first = rows[selected], first[selected]
    # Duplicate strings were already emitted. Their windows become zero-length spans that only contribute to counts.
    spans = with_columns(
        super_kmers.take(rows),
        first=(
            super_kmers["first"].to_numpy()[rows] + first - words.first[rows]
        ).astype(np.int32),
        n_windows=np.where(is_duplicate[rows], 0, lengths).astype(np.int32),
    )
    return _build_span_batch(
        spans, windows.take(pa.array(selected, mask=~crosses_batch[rows]))
    )


def _build_span_batch(spans: pa.RecordBatch, undecided: pa.Array) -> pa.RecordBatch:
    """Build a batch of spans. ``undecided`` is null for confirmed duplicates, else the window still to be counted."""
    return with_columns(spans.select(_SPAN_COLUMNS), undecided=undecided)


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each batch with per-column flags for whether each row equals the previous one.

    The last flag is for the first row of the next batch. Nulls never compare equal.
    """
    prev_batch = None
    for batch, next_batch in itertools.pairwise(
        itertools.chain(filter(len, batches), [None])
    ):
        flags = []
        for column in columns:
            null = pa.nulls(1, batch[column].type)
            before = prev_batch[column][-1:] if prev_batch else null
            after = next_batch[column][:1] if next_batch else null
            values = pa.concat_arrays([before, batch[column], after])
            flags.append(np.asarray(pc.equal(values[:-1], values[1:]).fill_null(False)))
        yield batch, flags
        prev_batch = batch


def _merge_adjacent_intervals(start: Column, end: Column) -> Column:
    """Aggregate non-overlapping half-open intervals, merging adjacent ones."""
    starts = F.collect_set(start)
    ends = F.collect_set(end)
    return F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, window_words: int) -> dict:
    """Remove the words covered by each text's window spans."""
    rows, flat_spans = unnest(spans)
    bounds = np.stack([bound.to_numpy() for bound in flat_spans.flatten()]) + [
        [0],
        [window_words - 1],
    ]
    (n_words, n_removed), kept_chunks = np.zeros((2, len(texts)), np.int64), []
    # Split chunks at word starts, so that trailing whitespace stays in the same chunk as its word.
    for words in map(
        Words.of, chunk_texts(texts, lambda sample: Words.of(sample).starts)
    ):
        chunk_bounds = words.first[rows] + (bounds - n_words[rows]).clip(
            0, words.counts()[rows]
        )
        is_removed = interval_mask(*chunk_bounds, len(words.starts))
        n_words += words.counts()
        n_removed += np.diff(lengths_to_offsets(is_removed)[words.first])
        kept_chunks.append(_remove_words(words, is_removed))
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "kept_text": to_string_array(*concat_chunks(kept_chunks)),
    }


def _remove_words(
    words: Words, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts after removing the flagged words and their trailing whitespace."""
    ends = np.minimum(
        np.append(words.starts, len(words.data))[1:],
        words.text_offsets[words.owners() + 1],
    )
    lengths = np.where(is_removed, ends - words.starts, 0)
    data = np.delete(
        words.data, concat_ranges(words.starts[is_removed], lengths[is_removed])
    )
    return data, words.text_offsets - lengths_to_offsets(lengths)[words.first]
