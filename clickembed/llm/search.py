"""Ranked lexical search: exact top-k BM25 retrieval, pruned with term presence bitmasks.

The index is partitioned by document, so frequent terms cannot skew postings onto one task, and no text is shuffled.
Within a segment, the bitmaps of a query's terms give every document a *mask* of the terms it contains. Documents
with the same mask form a group, and the mask alone gives an upper bound on their scores. Groups are scored in
descending order of that bound, until the next bound falls below the current k-th best score.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.arrays import MAX_SLICE_CELLS, to_contiguous_array
from clickembed.functions.draws import hash_bucket
from clickembed.limits import BROADCAST_BYTES
from clickembed.llm.columns import map_text_batches
from clickembed.llm.postings import Segment, invert, segment_schema
from clickembed.llm.terms import extract_terms
from clickembed.llm.words import bounded_slices, lengths_to_offsets
from clickembed.operators.joins import lookup_join
from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.sums import Batches
from clickembed.operators.tiles import cogroup_tiles, compute_tile_count
from clickembed.sources.folders import new_staging_path
from clickembed.sources.staging import Sized, materialise, stage

# A mask has one bit per query term, packed into machine words of this size.
_WORD_BITS = 64

# Number of query terms whose postings and bitmaps are held in memory at once.
_TERM_BATCH_SIZE = 1 << 13

# Each row is a segment of several megabytes, so the Parquet writer must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties are reproducible across machines."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalisation factors, in percent. A document of average length gets 100."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturation(
        self, frequencies: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency (TF) scores that scale a term's weight, in millionths."""
        return (
            10**9
            * frequencies
            // (1000 * frequencies + self.k1_tenths * length_factors)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index of ``n_documents`` with at least one term, and ``n_terms`` term occurrences in all."""

    segments: DataFrame
    n_segments: int
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "LexicalIndex":
        """Index all terms in a single pass and write the index to a new ``folder``, by default under the shared root.

        Each row is a document, so duplicate rows are all counted and may all be returned. Null and empty texts never
        match. Very long texts are processed in chunks. Other columns are ignored, regardless of their names.
        """
        input_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        folder = folder or new_staging_path(docs.sparkSession, "lexical-index")
        segments = map_text_batches(
            input_df, invert, segment_schema(dict(input_df.dtypes)["id"])
        )
        segments.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            folder, compression="zstd"
        )
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> "LexicalIndex":
        """Load indexes as one. Segments store no corpus statistics, so separate builds rank like a single build."""
        segments = spark.read.parquet(*folders)
        totals = [F.zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms")]
        return cls(segments, *segments.agg(F.count("*"), *totals).first())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        id_col: str = "item_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents scoring above 0.

        Ties are broken by ascending id, nulls first. A term repeated in a query counts once per occurrence. Query rows
        are deduplicated, and different texts with the same id, including null, form one query. A query with no indexed
        term returns no rows, as does an empty input on either side. If the queries are too large to broadcast, they
        are cogrouped with the segments in blocks.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        query_df = queries.select(
            F.col(id_col).alias("item_id"), F.col(text_col).alias("text")
        )
        weighted = self._weigh(query_df, bm25)
        schema = f"item_id {dict(query_df.dtypes)['item_id']}, doc_id {self._id_type()}, score bigint"
        search = partial(
            _search_segments, k=k, bm25=bm25, totals=(self.n_documents, self.n_terms)
        )

        if weighted.fits(BROADCAST_BYTES):
            broadcast_queries = queries.sparkSession.sparkContext.broadcast(
                weighted.frame.toArrow()
            )
            hits = map_text_batches(
                self.segments,
                lambda batches: search(batches, broadcast_queries.value),
                schema,
            )
        else:
            n_lanes = F.lit(self.n_segments)
            n_blocks = F.lit(compute_tile_count(weighted))
            lanes_df = self.segments.withColumn(
                "lane",
                hash_bucket(n_lanes, "_metadata.file_path", "_metadata.row_index"),
            )
            blocks_df = weighted.frame.withColumn(
                "block", hash_bucket(n_blocks, "item_id")
            )
            hits = cogroup_tiles(
                lanes_df,
                blocks_df,
                n_lanes,
                n_blocks,
                lambda lane, block: search(lane.to_batches(), block),
                schema,
            )
        top_hits = top_k_per_group(hits, ["item_id"], [F.desc("score"), "doc_id"], k)
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _weigh(self, queries: DataFrame, bm25: Bm25) -> Sized:
        """Return each query's ``terms`` with a positive IDF and their ``weights`` (IDF times count in the query)."""
        query_terms = queries.distinct().select(
            "item_id", F.explode(extract_terms("text")).alias("term")
        )
        query_terms = materialise(query_terms.groupBy("item_id", "term").count())
        doc_freqs = self.segments.select(
            F.inline(F.arrays_zip("terms", "n_holders")).alias("term", "n_holders")
        )
        doc_freqs = lookup_join(
            doc_freqs, stage(query_terms.select("term").distinct()), "term", "left_semi"
        )
        weights = doc_freqs.groupBy("term").agg(
            bm25.weight(F.sum("n_holders"), self.n_documents).alias("weight")
        )
        query_terms = lookup_join(
            query_terms, stage(weights.filter(F.col("weight") > 0)), "term"
        )
        entries = F.collect_list(
            F.struct("term", (F.col("weight") * F.col("count")).alias("weight"))
        )
        grouped = query_terms.groupBy("item_id").agg(entries.alias("entries"))
        return stage(
            grouped.selectExpr(
                "item_id", "entries.term AS terms", "entries.weight AS weights"
            )
        )

    def _id_type(self) -> str:
        return self.segments.schema["ids"].dataType.elementType.simpleString()


def _search_segments(
    batches: Batches, queries: pa.Table, k: int, bm25: Bm25, totals: tuple[int, int]
) -> Batches:
    """Yield each query's top documents per segment, carrying its k-th best score forward as a pruning threshold."""
    terms = to_contiguous_array(queries["terms"])
    weights = to_contiguous_array(queries["weights"])
    query_lengths = terms.value_lengths().to_numpy()
    top_scores = np.ones((len(queries), k), np.int64)
    for segment in Segment.read(batches):
        length_factors = bm25.length_factors(segment.lengths, *totals)
        for chunk in bounded_slices(query_lengths, _TERM_BATCH_SIZE):
            encoded = terms[chunk].flatten().dictionary_encode()
            postings = segment.look_up(encoded.dictionary)
            tf_scores = bm25.saturation(
                postings.frequencies, length_factors[postings.documents()]
            )
            scorer = _SegmentScorer(
                len(segment.ids),
                postings.greatest(tf_scores),
                cache(postings.bitmap),
                partial(postings.matrix, tf_scores),
            )
            results = []
            query_terms = np.split(
                encoded.indices.to_numpy(),
                lengths_to_offsets(query_lengths[chunk])[1:-1],
            )
            for query_idx, term_ids in enumerate(query_terms, chunk.start):
                doc_indices, scores = scorer.best(
                    term_ids,
                    weights[query_idx].values.to_numpy(),
                    top_scores[query_idx],
                )
                top_scores[query_idx] = _merge_top_scores(top_scores[query_idx], scores)
                results.append((np.full(len(scores), query_idx), doc_indices, scores))
            query_indices, doc_indices, scores = map(np.concatenate, zip(*results))
            hits = {
                "item_id": queries["item_id"].take(query_indices),
                "doc_id": segment.ids.take(doc_indices),
                "score": scores,
            }
            yield from pa.table(hits).to_batches()


@dataclass(frozen=True)
class _SegmentScorer:
    """Scores the documents of one segment from each term's maximum TF score, bitmap and exact TF scores."""

    n_documents: int
    greatest_shares: np.ndarray
    bitmap: Callable[[int], np.ndarray]
    shares: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of documents that can enter ``top_scores``, which is sorted ascending."""
        term_bounds = weights * self.greatest_shares[terms]
        present = np.argsort(-term_bounds)[: np.count_nonzero(term_bounds)]
        terms, weights = terms[present], weights[present]
        doc_order, bounds = self._by_descending_bound(terms, term_bounds[present])

        scores = np.zeros(self.n_documents, np.int64)
        n_scored, batch_size = 0, 4 * len(top_scores)
        # A document whose bound equals the k-th score must still be scored, as it may win the tie with a lower id.
        while n_scored < (n_candidates := np.count_nonzero(bounds >= top_scores[0])):
            batch_size = min(
                2 * batch_size,
                max(1, MAX_SLICE_CELLS // len(terms)),
                n_candidates - n_scored,
            )
            doc_indices = np.sort(doc_order[n_scored : n_scored + batch_size])
            scores[doc_indices] = weights @ self.shares(terms, doc_indices)
            n_scored = n_scored + batch_size
            top_scores = _merge_top_scores(top_scores, scores[doc_indices])
        candidates = np.flatnonzero(scores >= top_scores[0])
        top_docs = candidates[
            np.argsort(-scores[candidates], kind="stable")[: len(top_scores)]
        ]
        return top_docs, scores[top_docs]

    def _by_descending_bound(
        self, terms: np.ndarray, term_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all documents, grouped by mask in descending order of score upper bound, and the bound of each."""
        groups, bounds = self._groups(terms[:_WORD_BITS], term_bounds[:_WORD_BITS])
        # Each additional mask word subdivides the existing groups.
        for start in range(_WORD_BITS, len(terms), _WORD_BITS):
            subgroups, sub_bounds = self._groups(
                terms[start : start + _WORD_BITS],
                term_bounds[start : start + _WORD_BITS],
            )
            pairs, groups = np.unique(
                groups * len(sub_bounds) + subgroups, return_inverse=True
            )
            bounds = (
                bounds[pairs // len(sub_bounds)] + sub_bounds[pairs % len(sub_bounds)]
            )
        group_ranks = np.argsort(np.argsort(-bounds))
        doc_order = np.argsort(group_ranks[groups])
        return doc_order, bounds[groups[doc_order]]

    def _groups(
        self, terms: np.ndarray, term_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's group for one mask word of terms, and those terms' maximum score per group."""
        masks = np.zeros(self.n_documents, np.uint64)
        for bit, term in enumerate(terms):
            masks |= np.left_shift(
                np.unpackbits(self.bitmap(term), count=self.n_documents),
                bit,
                dtype=np.uint64,
            )
        unique_masks, groups = np.unique(masks, return_inverse=True)
        bits = np.unpackbits(
            unique_masks[:, None].view(np.uint8), axis=1, bitorder="little"
        )[:, : len(terms)]
        return groups, bits @ term_bounds


def _merge_top_scores(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sort(np.concatenate([top_scores, scores]))[-len(top_scores) :]
