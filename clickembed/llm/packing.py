"""Pack tokenized documents into training sequences with sum-of-squares online bin packing (Csirik et al., 2006).

A histogram counts the open sequences at each fill level. Each incoming document is placed at the level that
minimises the sum of squared counts, which keeps gaps of every size available. Each task packs its own stream of
documents, so tokens are never shuffled.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickembed.llm.columns import map_text_batches, iter_text_slices
from clickembed.llm.tokenizing import TokenizerFile

ID_BYTES = 4

# Maximum number of open (partially filled) sequences per stream.
MAX_OPEN_SEQUENCES = 4096

# Number of input partitions that one task may pack as a single stream. A longer stream encounters fewer unseen words
# per token, and ends with a smaller fraction of its sequences still open.
PARTITIONS_PER_STREAM = 8

_SLICE_BYTES, _TOKENS_PER_BATCH = 2 << 20, 1 << 20


class _Piece(NamedTuple):
    doc_id: Any
    start: int
    doc_tokens: int
    ids: bytes

    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, start: int, length: int) -> "_Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 2048,
    tolerated_gap: int = 16,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence: ``sequence_id, n_tokens, token_ids, pieces``.

    ``token_ids`` holds little-endian 32-bit ids, padded to ``capacity`` unless the token count is a power of two.
    ``pieces`` lists ``(doc_id, start, length, doc_tokens, offset)``, mapping each document span to its offset in the
    sequence. Sequence ids are unique but not consecutive.

    Each document's tokens are followed by ``end_id``. A document longer than ``capacity`` is tokenized in full and
    split into full sequences, and the remainder is placed like any other document. While ``MAX_OPEN_SEQUENCES`` are
    open, only those are considered, and a document that does not fit is split. At the end of a stream, the emptiest
    open sequences are split to fill any gap larger than ``tolerated_gap`` in the others; set ``tolerated_gap=capacity``
    to disable this.

    A null or empty text produces only ``end_id``. Every row is packed, even if its id is null or duplicated. Other
    columns are ignored, and empty input gives empty output. The result depends on the order and partitioning of
    ``docs``, so it is deterministic for a stored table on the same cluster.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    piece_ddl = f"doc_id: {texts.dtypes[0][1]}, start: long, length: long, doc_tokens: long, offset: long"
    schema = StructType.fromDDL(
        f"n_tokens long, token_ids binary, pieces array<struct<{piece_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    encoder_factory = tokenizer.ship(docs.sparkSession)

    def to_record_batch(sequences: list[list[_Piece]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [_build_sequence_row(pieces, capacity, pad_id) for pieces in sequences],
            arrow_schema,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_factory()
        open_sequences = _OpenSequences(capacity)
        eos_bytes = end_id.to_bytes(ID_BYTES, "little")
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            ids, offsets = encode(batch["text"])
            closed = []
            for doc_id, doc_start, doc_end in zip(
                batch["id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                document = _Piece(
                    doc_id,
                    0,
                    doc_end - doc_start + 1,
                    b"".join([ids[doc_start:doc_end], eos_bytes]),
                )
                for start in range(0, document.doc_tokens, capacity):
                    closed += open_sequences.place(document.cut(start, capacity))
                    if len(closed) * capacity >= _TOKENS_PER_BATCH:
                        yield to_record_batch(closed)
                        closed = []
            yield to_record_batch(closed)
        yield to_record_batch(open_sequences.close_all(tolerated_gap))

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    coalesced = texts.coalesce(
        max(parallelism, texts.rdd.getNumPartitions() // PARTITIONS_PER_STREAM)
    )
    return map_text_batches(coalesced, pack_partition, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    start = (F.col("offset") * ID_BYTES + 1).cast("int")
    length = (F.col("length") * ID_BYTES).cast("int")
    return pieces.withColumn("token_ids", F.substring("token_ids", start, length))


def choose_fill_level(counts: np.ndarray, length: int, may_open: bool = True) -> int:
    """Return the fill level where adding ``length`` tokens minimises the sum of squared counts; ties go to the fullest.

    ``counts[h]`` is the number of sequences holding ``h`` tokens, excluding empty and full ones. If ``may_open`` is
    false, no new sequence is opened, and levels with room for only some of the tokens are considered as well.
    """
    if not may_open:
        insertion_cost = np.pad(2 * counts[length:-1] + 1, (0, length + 1))
        return (
            len(counts)
            - 1
            - int(
                np.where(counts > 0, 1 - 2 * counts + insertion_cost, math.inf)[
                    ::-1
                ].argmin()
            )
        )
    source_counts = counts[: len(counts) - length]
    target_counts = counts[length:]
    removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, math.inf)
    insertion_cost = 2 * target_counts + 1
    removal_cost[0] = insertion_cost[-1] = 0
    return len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())


class _OpenSequences:
    """The partially filled sequences of one stream, indexed by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1)
        self.sequences = defaultdict(list)
        self.n_open = 0

    def place(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Add a piece and yield any sequences that become full."""
        while piece.ids:
            may_open = (
                self.n_open < MAX_OPEN_SEQUENCES or piece.length() == self.capacity
            )
            level = choose_fill_level(self.counts, piece.length(), may_open)
            sequence = []
            if level:
                self._count(level, -1)
                sequence = self.sequences[level].pop()
            sequence.append(piece.cut(0, self.capacity - level))
            piece = piece.cut(self.capacity - level, self.capacity)
            level = level + sequence[-1].length()
            if level == self.capacity:
                yield sequence
            else:
                self._count(level, 1)
                self.sequences[level].append(sequence)

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.n_open += delta

    def close_all(self, tolerated_gap: int) -> list[list[_Piece]]:
        """Flush all open sequences at the end of the stream, filling the fullest with pieces split off the emptiest."""
        by_level = deque(
            sequence
            for _, level_sequences in sorted(self.sequences.items())
            for sequence in level_sequences
        )
        closed = []
        while by_level:
            fullest = by_level.pop()
            gap = self.capacity - sum(piece.length() for piece in fullest)
            while gap > tolerated_gap and by_level:
                piece = by_level[0].pop()
                fullest.append(piece.cut(0, gap))
                if piece.length() > gap:
                    by_level[0].append(piece.cut(gap, piece.length() - gap))
                elif not by_level[0]:
                    by_level.popleft()
                gap -= fullest[-1].length()
            closed.append(fullest)
        return closed


def _build_sequence_row(pieces: list[_Piece], capacity: int, pad_id: int) -> dict:
    piece_metadata, n_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length(), piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length()
    padding = pad_id.to_bytes(ID_BYTES, "little") * (
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    )
    return {
        "n_tokens": n_tokens,
        "token_ids": b"".join(piece.ids for piece in pieces) + padding,
        "pieces": piece_metadata,
    }
