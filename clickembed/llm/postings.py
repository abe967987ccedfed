"""Inverted index segments: posting lists and term frequencies for a bounded number of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickembed.llm.columns import iter_text_slices
from clickembed.llm.terms import LOWER_CASE, TERM_BYTES
from clickembed.llm.words import (
    Words,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mark_run_starts,
    iter_text_chunks,
    to_string_array,
)
from clickembed.operators.sums import Batches

# A segment is flushed once it reaches either limit. Documents get 16-bit segment-local indices.
SEGMENT_DOCUMENTS = 1 << 14
SEGMENT_POSTINGS = 1 << 21
_DOCUMENT_BITS = 16


def segment_schema(id_type: str) -> str:
    """Return the DDL schema of a segment row.

    ``documents`` and ``frequencies`` store the postings grouped by term; ``n_holders`` is each term's posting count.
    """
    return (
        f"ids array<{id_type}>, lengths array<bigint>, terms array<string>, n_holders array<int>, "
        "documents binary, frequencies binary, n_documents bigint, n_terms bigint"
    )


class _TermCounts(NamedTuple):
    """Postings for one chunk of texts. ``terms`` holds indices into ``dictionary``."""

    dictionary: pa.Array
    terms: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray


def invert(batches: Batches) -> Batches:
    """Build an inverted index from ``id`` and ``text`` rows, yielding one row per segment."""
    ids, counts = [], []
    for batch in iter_text_slices(batches):
        counts += _count_terms(batch["text"], sum(map(len, ids)))
        ids.append(batch["id"].take(np.arange(len(batch))))
        if (
            sum(map(len, ids)) >= SEGMENT_DOCUMENTS
            or sum(len(chunk.terms) for chunk in counts) >= SEGMENT_POSTINGS
        ):
            yield _build_segment_row(pa.concat_arrays(ids), counts)
            ids, counts = [], []
    if ids:
        yield _build_segment_row(pa.concat_arrays(ids), counts)


def _count_terms(texts: pa.Array, doc_offset: int) -> Iterator[_TermCounts]:
    for chunk in iter_text_chunks(texts, TERM_BYTES):
        words = Words.of(chunk, TERM_BYTES)
        lowercase_bytes = LOWER_CASE.take(words.data[TERM_BYTES.take(words.data)])
        encoded = to_string_array(
            lowercase_bytes, lengths_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        keys, frequencies = np.unique(
            _pack_posting_keys(encoded.indices.to_numpy(), words.owners()),
            return_counts=True,
        )
        terms = (keys >> _DOCUMENT_BITS).astype(np.int32)
        documents = keys.astype(np.uint16) + doc_offset
        yield _TermCounts(
            encoded.dictionary, terms, documents, frequencies.astype(np.uint32)
        )


def _build_segment_row(ids: pa.Array, counts: list[_TermCounts]) -> pa.RecordBatch:
    """Merge per-chunk term counts under a shared dictionary, renumbering documents by ascending id."""
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in counts]
    ).dictionary_encode()
    term_mappings = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(chunk.dictionary) for chunk in counts]),
    )
    terms = np.concatenate(
        [mapping[chunk.terms] for mapping, chunk in zip(term_mappings, counts)]
    )
    id_order = pc.array_sort_indices(ids, null_placement="at_start").to_numpy()
    documents = np.argsort(id_order).astype(np.uint16)[
        np.concatenate([chunk.documents for chunk in counts])
    ]
    frequencies = np.concatenate([chunk.frequencies for chunk in counts])
    lengths = np.bincount(documents, frequencies, len(ids)).astype(np.int64)

    # A long text can produce a posting for the same term in several chunks, so sum the duplicates.
    order = np.argsort(keys := _pack_posting_keys(terms, documents))
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    frequencies = np.add.reduceat(frequencies[order], starts)
    unique_indices = order[starts]
    doc_frequencies = np.bincount(
        terms[unique_indices], minlength=len(merged.dictionary)
    ).astype(np.int32)
    list_columns = {
        "ids": ids.take(id_order),
        "lengths": lengths,
        "terms": merged.dictionary,
        "n_holders": doc_frequencies,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            "documents": [documents[unique_indices].tobytes()],
            "frequencies": [
                frequencies.astype(
                    np.min_scalar_type(frequencies.max(initial=0))
                ).tobytes()
            ],
            "n_documents": [np.count_nonzero(lengths)],
            "n_terms": [lengths.sum()],
        }
    )


@dataclass(frozen=True)
class Segment:
    """A decoded segment. Postings of ``dictionary[t]`` span ``first[t]:first[t + 1]``, sorted by document."""

    ids: pa.Array
    lengths: np.ndarray
    dictionary: pa.Array
    first: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def read(cls, batches: Batches) -> Iterator["Segment"]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            documents = np.frombuffer(row["documents"].as_buffer(), np.uint16)
            if len(documents):
                packed = row["frequencies"].as_buffer()
                frequencies = np.frombuffer(packed, f"u{len(packed) // len(documents)}")
                lengths = row["lengths"].values.to_numpy()
                offsets = lengths_to_offsets(row["n_holders"].values.to_numpy())
                yield cls(
                    row["ids"].values,
                    lengths,
                    row["terms"].values,
                    offsets,
                    documents,
                    frequencies,
                )

    def look_up(self, terms: pa.Array) -> "Postings":
        """Return the postings of distinct ``terms``, indexed by position in that array. Unknown terms have none."""
        positions = pc.index_in(self.dictionary, terms)
        term_ids = np.flatnonzero(positions.is_valid().to_numpy(zero_copy_only=False))
        starts, sizes = np.zeros((2, len(terms)), np.int64)
        matched_positions = positions.drop_null().to_numpy()
        starts[matched_positions], sizes[matched_positions] = (
            self.first[term_ids],
            self.first[term_ids + 1] - self.first[term_ids],
        )
        posting_indices = concat_ranges(starts, sizes)
        keys = _pack_posting_keys(owners(sizes), self.documents[posting_indices])
        return Postings(
            len(self.ids),
            lengths_to_offsets(sizes),
            keys,
            self.frequencies[posting_indices].astype(np.int64),
        )


@dataclass(frozen=True)
class Postings:
    """Posting lists for selected terms in one segment. ``keys`` holds packed (term, document) pairs, ascending."""

    n_documents: int
    first: np.ndarray
    keys: np.ndarray
    frequencies: np.ndarray

    def documents(self) -> np.ndarray:
        return self.keys.astype(np.uint16)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return each term's maximum over the per-posting ``values``, with a floor of zero."""
        maxima = np.zeros(len(self.first) - 1, values.dtype)
        np.maximum.at(maxima, self.keys >> _DOCUMENT_BITS, values)
        return maxima

    def bitmap(self, term: int) -> np.ndarray:
        """Return a packed bitmap with one bit per document, set if the document contains the term."""
        has_term = np.zeros(self.n_documents, bool)
        has_term[
            self.keys[self.first[term] : self.first[term + 1]].astype(np.uint16)
        ] = True
        return np.packbits(has_term)

    def matrix(
        self, values: np.ndarray, terms: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the per-posting ``values`` as a dense term-document matrix, with zero for missing postings."""
        lookup_keys = _pack_posting_keys(terms[:, None], documents)
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(self.keys[positions] == lookup_keys, values[positions], 0)


def _pack_posting_keys(terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
    return terms.astype(np.int64) << _DOCUMENT_BITS | documents
