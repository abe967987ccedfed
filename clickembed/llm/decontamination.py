"""Benchmark contamination detection that tolerates word substitutions, using spaced seeds (Ma et al., 2002).

A seed is the hash of the words selected by a mask such as ``1110100111``; words at its zeros are ignored. Training and
benchmark seeds are joined, and each hit is verified by comparing the surrounding words. For a small benchmark, the
seeds are broadcast. For a large one, only a Bloom filter is broadcast, and the training seeds that pass it are shuffled
along with their context words. Both strategies search the corpus in a single pass.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    to_contiguous_array,
    nest,
    to_list_array,
    to_matrix,
    with_columns,
)
from clickembed.limits import BROADCAST_BYTES
from clickembed.llm.columns import (
    append_arrow_columns,
    map_text_batches,
    iter_text_slices,
    temp_column_name,
)
from clickembed.llm.terms import TERM_BYTES
from clickembed.llm.words import (
    Words,
    bounded_slices,
    find,
    hash_ngrams,
    owners,
    concat_ranges,
    mark_run_starts,
    build_key_prefilter,
    iter_text_chunks,
    hash_words,
)
from clickembed.operators.joins import lookup_join
from clickembed.operators.sums import Batches
from clickembed.sources.staging import Sized, materialise, stage

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"

_HIT_BATCH_SIZE = 1 << 15

# Each shift extracts six bits of a seed, which select the bit to set in a 64-bit Bloom filter block.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

# Sentinel for positions before the start or past the end of a text.
_PADDING_HASH = 0


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask.strip("0")) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Match criteria: ``window_words`` aligned words, of which at most ``max_substitutions`` differ.

    A shorter benchmark item must match over its full length, with proportionally fewer substitutions. Words are runs of
    letters and digits, lowercased and compared by 64-bit hash. The masks are validated to be lossless: for any
    placement of the substitutions, at least one seed avoids them all.
    """

    window_words: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        seed_placements = [
            {shift + offset for offset in offsets}
            for offsets in map(_mask_offsets, self.masks)
            for shift in range(self.window_words - offsets[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window_words), self.max_substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in seed_placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    def tolerance(self, n_words: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in a window or shorter item of ``n_words`` words."""
        return n_words * self.max_substitutions // self.window_words

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return the masks to use. A short item with k allowed substitutions has k + 1 segments, so one is intact."""
        return (
            self.masks
            if n_words == self.window_words
            else ("1" * (n_words // (self.tolerance(n_words) + 1)),)
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Append each row's ``overlaps`` with a benchmark (``item_id``, ``text``) and a ``contaminated`` flag.

    An overlap is ``(first_word, n_words, item_id)``: a maximal, zero-indexed span of the document covered by
    overlapping matches with one item. Overlaps are sorted by those fields. A row is contaminated if it has an overlap
    of at least ``min_words``; shorter overlaps, which only come from shorter items, are likely to be coincidental.

    Null and empty texts on either side never match, and an empty benchmark flags no documents. Results depend only on
    the text, so duplicate rows get identical results. Benchmark items are deduplicated, and ``item_id`` may be null.
    Existing columns with the output names are replaced.
    Very long texts are tokenised in chunks, then searched as a single sequence of word hashes.
    """
    overlaps_col = temp_column_name()
    marked = _with_overlaps(docs, benchmark, seeds, text_col, overlaps_col).drop(
        "overlaps", "contaminated"
    )
    contaminated = F.exists("overlaps", lambda overlap: overlap["n_words"] >= min_words)
    return marked.withColumnRenamed(overlaps_col, "overlaps").withColumn(
        "contaminated", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag and return the rest unchanged."""
    overlaps_col = temp_column_name()
    is_clean = F.forall(overlaps_col, lambda overlap: overlap["n_words"] < min_words)
    return (
        _with_overlaps(docs, benchmark, seeds, text_col, overlaps_col)
        .filter(is_clean)
        .drop(overlaps_col)
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, text_col: str, name: str
) -> DataFrame:
    benchmark_seeds = _build_benchmark_seeds(benchmark, seeds)
    search = (
        _search_by_broadcast
        if benchmark_seeds.fits(BROADCAST_BYTES)
        else _search_by_join
    )
    return search(docs, benchmark_seeds, seeds, text_col, name)


class _HashedTexts:
    """Concatenated word ``hashes`` for a batch of texts; text ``t`` spans ``first[t]`` to ``first[t + 1]``."""

    def __init__(self, texts: pa.Array):
        lowercased = map(pc.utf8_lower, iter_text_chunks(texts, TERM_BYTES))
        normalised = (
            pc.replace_substring_regex(chunk, _NON_ASCII_SEPARATORS, " ")
            for chunk in lowercased
        )
        self.hashes, self.first = hash_words(
            Words.of(chunk, TERM_BYTES) for chunk in normalised
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def seeds(self, mask: str) -> np.ndarray:
        """Return the seed starting at each word, salted with the mask so that seeds of different masks differ."""
        return hash_ngrams(self.hashes, _mask_offsets(mask)) ^ np.uint64(
            int(mask, 2) % 2**64
        )

    def around(self, positions: np.ndarray, window_words: int) -> np.ndarray:
        """Return one context row per position: the hashes of all words that can share a window with it."""
        rows = self.text_of(positions)[:, None]
        indices = positions[:, None] + np.arange(1 - window_words, window_words)
        in_bounds = (indices >= self.first[rows]) & (indices < self.first[rows + 1])
        return np.where(
            in_bounds,
            self.hashes.view(np.int64).take(indices, mode="clip"),
            _PADDING_HASH,
        )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> Sized:
    """Stage each ``seed`` of each distinct ``item``, with its context (``around``) and required match ``width``."""

    def extract_seeds(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            texts = _HashedTexts(batch["text"])
            item_indices = owners(np.diff(texts.first))
            widths = np.minimum(np.diff(texts.first), seeds.window_words)[item_indices]
            words_left = texts.first[item_indices + 1] - np.arange(len(item_indices))
            for width, mask in (
                (width, mask)
                for width in set(widths.tolist())
                for mask in seeds.masks_for(width)
            ):
                keys = texts.seeds(mask)
                is_seed = (widths == width) & (words_left > _mask_offsets(mask)[-1])
                for positions in _iter_hit_batches(np.flatnonzero(is_seed)):
                    yield with_columns(
                        batch.drop_columns("text").take(item_indices[positions]),
                        mask=pa.repeat(mask, len(positions)),
                        seed=keys[positions].view(np.int64),
                        width=widths[positions],
                        around=to_list_array(
                            texts.around(positions, seeds.window_words)
                        ),
                    )

    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    schema = f"item_id {items.dtypes[0][1]}, item long, mask string, seed long, width long, around array<long>"
    return stage(
        map_text_batches(items, extract_seeds, schema),
        masks=F.array_join(F.collect_set("mask"), " "),
    )


def _search_by_broadcast(
    docs: DataFrame, test: Sized, seeds: SpacedSeeds, text_col: str, name: str
) -> DataFrame:
    table = test.frame.drop("mask").toArrow()
    masks = test.stats["masks"].split()
    table = table.take(np.argsort(table["seed"].to_numpy().view(np.uint64)))
    _, first_rows, item_indices = np.unique(
        table["item"], return_index=True, return_inverse=True
    )
    sorted_seeds = table["seed"].to_numpy().view(np.uint64)
    index = {
        "seeds": sorted_seeds,
        "sieve": build_key_prefilter(sorted_seeds),
        "around": to_matrix(table["around"], None),
    }
    index |= {
        "items": item_indices,
        "ids": to_contiguous_array(table["item_id"].take(first_rows)),
    }
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        index | {"widths": table["width"].to_numpy()}
    )

    def find_overlaps(raw_texts: pa.Array) -> dict:
        texts = _HashedTexts(raw_texts)
        lookup = broadcast_index.value
        spans = np.empty((3, 0), np.int64)
        for mask in masks:
            hit_positions, first = find(
                texts.seeds(mask), lookup["seeds"], lookup["sieve"]
            )
            counts = (
                np.searchsorted(lookup["seeds"], lookup["seeds"][first], "right")
                - first
            )
            for part in bounded_slices(counts, _HIT_BATCH_SIZE):
                positions = hit_positions[part][owners(counts[part])]
                hits = concat_ranges(first[part], counts[part])
                doc_context = texts.around(positions, seeds.window_words)
                matches, bounds = _verify_hits(
                    doc_context, lookup["around"][hits], lookup["widths"][hits], seeds
                )
                spans = _merge_spans(
                    np.hstack(
                        [
                            spans,
                            np.vstack([lookup["items"][hits], positions + bounds])[
                                :, matches
                            ],
                        ]
                    )
                )
        item, start, end = spans[:, np.argsort(spans[1])]
        rows = texts.text_of(start)
        fields = {
            "first_word": start - texts.first[rows],
            "n_words": end - start,
            "item_id": lookup["ids"].take(item),
        }
        return {
            name: nest(rows, pa.record_batch(fields).to_struct_array(), len(raw_texts))
        }

    schema = f"{name} array<struct<first_word: long, n_words: long, item_id: {test.frame.dtypes[0][1]}>>"
    return append_arrow_columns(docs, [text_col], schema, find_overlaps).withColumn(
        name, F.sort_array(name)
    )


def _search_by_join(
    docs: DataFrame, test: Sized, seeds: SpacedSeeds, text_col: str, name: str
) -> DataFrame:
    masks = test.stats["masks"].split()
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(test))

    def filter_seeds(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            texts = _HashedTexts(batch["text"])
            for keys in (texts.seeds(mask).view(np.int64) for mask in masks):
                blocks = bloom.value[keys % len(bloom.value)]
                in_filter = np.all(
                    [
                        blocks >> (keys >> shift & 63) & 1
                        for shift in _BLOOM_FILTER_SHIFTS
                    ],
                    axis=0,
                )
                for positions in _iter_hit_batches(np.flatnonzero(in_filter)):
                    rows = texts.text_of(positions)
                    context = to_list_array(texts.around(positions, seeds.window_words))
                    hits = {
                        "seed": keys[positions],
                        "place": positions - texts.first[rows],
                        "ours": context,
                    }
                    yield pa.record_batch(
                        {"digest": batch["digest"].take(rows), **hits}
                    )

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            doc_context, item_context = (
                to_matrix(batch[column], None) for column in ("ours", "around")
            )
            matches, bounds = _verify_hits(
                doc_context, item_context, batch["width"].to_numpy(), seeds
            )
            start, end = batch["place"].to_numpy() + bounds
            yield with_columns(
                batch.select(["digest", "item", "item_id"]), start=start, end=end
            ).filter(matches)

    digest = F.unhex(F.md5(text_col)).alias("digest")
    texts = docs.select(digest, F.col(text_col).alias("text"))
    hits = materialise(
        map_text_batches(
            texts,
            filter_seeds,
            "digest binary, seed long, place long, ours array<long>",
        )
    )
    schema = f"digest binary, item long, item_id {test.frame.dtypes[0][1]}, start long, end long"
    spans = map_text_batches(lookup_join(hits, test, "seed"), verify, schema).distinct()
    rows = docs.select(digest, F.struct("*").alias("row"))
    overlaps = stage(_merge_span_rows(spans).toDF("digest", name))
    return lookup_join(rows, overlaps, "digest", "left").select(
        "row.*", F.coalesce(name, F.array()).alias(name)
    )


def _build_bloom_filter(test: Sized) -> np.ndarray:
    """Build a Bloom filter of all benchmark seeds, with 32 bits per seed, capped at the broadcast limit."""
    n_blocks = max(
        1, min(test.rows // 2, BROADCAST_BYTES.of(test.frame.sparkSession) // 8)
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(seed >> {shift} & 63 AS INT))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    indices, values = (
        test.frame.groupBy(F.pmod("seed", F.lit(n_blocks)))
        .agg(F.bit_or(bits))
        .toArrow()
        .columns
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[indices] = values
    return blocks


def _iter_hit_batches(positions: np.ndarray) -> Iterator[np.ndarray]:
    return (
        positions[start : start + _HIT_BATCH_SIZE]
        for start in range(0, len(positions), _HIT_BATCH_SIZE)
    )


def _verify_hits(
    doc_context: np.ndarray,
    item_context: np.ndarray,
    widths: np.ndarray,
    seeds: SpacedSeeds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return which hits lie in a matching window, and the start and end of those windows relative to each hit."""
    # A position outside either text costs more than the substitution budget, so windows with padding never match.
    costs = np.where(
        (doc_context == _PADDING_HASH) | (item_context == _PADDING_HASH),
        seeds.max_substitutions + 1,
        doc_context != item_context,
    )
    prefix_sums = np.cumsum(np.pad(costs, [(0, 0), (1, 0)]), axis=1)
    starts = np.arange(seeds.window_words)
    window_costs = (
        np.take_along_axis(prefix_sums, starts + widths[:, None], 1)
        - prefix_sums[:, starts]
    )
    matches = window_costs <= seeds.tolerance(widths)[:, None]
    first = matches.argmax(axis=1) + 1 - seeds.window_words
    last = -matches[:, ::-1].argmax(axis=1)
    return matches.any(axis=1), np.stack([first, last + widths])


def _merge_span_rows(spans: DataFrame) -> DataFrame:
    """Merge spans like :func:`_merge_spans`, but in a DataFrame, and collect the overlaps per text ``digest``."""
    window = Window.partitionBy("digest", "item").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("opens", F.col("start") >= prev_max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    span_aggregates = F.min("start").alias("first_word"), (
        F.max("end") - F.min("start")
    ).alias("n_words")
    overlaps = runs.groupBy("digest", "item", "item_id", "run").agg(*span_aggregates)
    return overlaps.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words", "item_id")))
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping ``(item, start, end)`` spans within each item."""
    if not spans.size:
        return spans
    item, start, end = spans[:, np.lexsort(spans[1::-1])]
    # Offset each item past the previous one so that a single running maximum works across all items.
    item_offset = item * (end.max() + 1)
    is_run_start = mark_run_starts(item)
    is_run_start[1:] |= (start + item_offset)[1:] >= np.maximum.accumulate(
        end + item_offset
    )[:-1]
    return np.stack(
        [
            item[is_run_start],
            start[is_run_start],
            np.maximum.reduceat(end, np.flatnonzero(is_run_start)),
        ]
    )
