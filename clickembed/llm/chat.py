"""Format conversations as training text with a loss mask.

To avoid building a string per turn, each task computes the length of every header and content segment, converts
the lengths to offsets, and scatters the bytes of each column into one preallocated Arrow buffer.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickembed.functions.arrays import nest
from clickembed.llm.columns import SLICE_BYTES, map_text_batches, iter_text_slices
from clickembed.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    text_bytes,
    to_string_array,
)
from clickembed.operators.joins import lookup_join
from clickembed.operators.ordering import add_running_totals
from clickembed.operators.sums import Batches
from clickembed.sources.staging import stage

# Conversations are split into parts of about this size to bound row and task sizes.
PART_BYTES = 4 << 20

_TURN_OVERHEAD_BYTES = 64
_FORMATTED_SCHEMA = "part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start + role + role_end + text + turn_end``.

    In roles and texts, backslashes are doubled and each marker or ``reserved`` string gets a backslash after
    its first character. This prevents control token injection; :meth:`unescape` restores the original.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in itertools.product(controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[start:]) for start in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    def controls(self) -> list[str]:
        return list(
            dict.fromkeys(
                [self.turn_start, self.role_end, self.turn_end, *self.reserved]
            )
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls():
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(escaped: str) -> str:
        return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turn_pattern = "(.*?)".join(
            map(re.escape, [self.turn_start, self.role_end, self.turn_end])
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(turn_pattern, formatted, re.DOTALL)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, whole, n_turns, text, loss_spans``.

    ``loss_spans`` holds the half-open code point range ``(start, end)`` of each escaped text from ``loss_roles``.
    Each turn is assigned a ``part``, numbered consecutively from 0, by the cumulative size of the preceding turns.
    A conversation of up to ``part_bytes`` produces one row with ``whole`` set to true. A turn is never split.

    Turns are ordered by ``turn`` (nulls first), then role and text; duplicates are kept. A null role or text is treated
    as empty, and a null ``conv_id`` as a regular id. Other columns are ignored. Empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", "turn", role, text, F.struct("conv_id").alias("key")
    )
    turn_bytes = (
        F.octet_length("role")
        + F.octet_length("text").cast("long")
        + _TURN_OVERHEAD_BYTES
    )
    turn_bytes = F.least(turn_bytes, F.lit(part_bytes))
    oversized_keys = stage(
        turns.groupBy("key")
        .agg(F.sum(turn_bytes).alias("size"))
        .where(F.col("size") > part_bytes)
    )

    def format_partition(batches: Batches) -> Batches:
        return (
            _format_batch(batch, template, loss_roles)
            for batch in _align_batches_to_parts(iter_text_slices(batches))
        )

    def format_parts(rows: DataFrame, whole: bool) -> DataFrame:
        ordered = rows.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", "turn", "role", "text"
        )
        parts = map_text_batches(
            ordered.select("conv_id", "part", "role", "text"),
            format_partition,
            _schema_with_conv_id(turns, _FORMATTED_SCHEMA),
        )
        return parts.select(
            "conv_id",
            "part",
            F.lit(whole).alias("whole"),
            "n_turns",
            "text",
            "loss_spans",
        )

    unsplit_turns = lookup_join(turns, oversized_keys, "key", "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if not oversized_keys.rows:
        return format_parts(unsplit_turns, whole=True)
    # Break ties by source partition id so that large numbers of identical turns do not cause skew.
    split_turns = lookup_join(turns, oversized_keys, "key", "left_semi").withColumn(
        "source", F.spark_partition_id()
    )
    split_turns = add_running_totals(
        split_turns, ["conv_id", "turn", "role", "text", "source"], end=turn_bytes
    )
    start_offsets = stage(
        split_turns.groupBy("key").agg(F.min(F.col("end") - turn_bytes).alias("start"))
    )
    part = F.call_function(
        "div", F.col("end") - turn_bytes - F.col("start"), F.lit(part_bytes)
    )
    split_turns = lookup_join(split_turns, start_offsets, "key").withColumn(
        "part", part
    )
    return format_parts(unsplit_turns, whole=True).union(
        format_parts(split_turns, whole=False)
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return one row of content hashes for each, for auditing a training set.

    ``turns_sha256`` covers each role and text, both followed by a newline; ``loss_sha256`` covers the unescaped text under
    the loss mask. Hashing is sequential, so the parts of a long conversation are streamed in order through one task.
    """
    schema = _schema_with_conv_id(formatted, _DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            parsed = template.parse(part["text"])
            spans = [
                part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
            ]
            loss_text = "".join(map(template.unescape, spans))
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(parsed)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars += len(part["text"])
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(arrow_schema.names, values))

    def hash_partition(batches: Batches) -> Batches:
        parts = (
            part for batch in iter_text_slices(batches) for part in batch.to_pylist()
        )
        rows = itertools.starmap(
            hash_conversation, itertools.groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(itertools.islice(rows, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    split_conversations = (
        formatted.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_text_batches(
        formatted.where("whole").union(split_conversations), hash_partition, schema
    )


def _schema_with_conv_id(rows: DataFrame, fields: str) -> StructType:
    return StructType([rows.schema["conv_id"], *StructType.fromDDL(fields)])


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    conv_codes = turns["conv_id"].dictionary_encode("encode").indices
    return np.flatnonzero(
        mark_run_starts(conv_codes.to_numpy(), turns["part"].to_numpy())
    )


def _align_batches_to_parts(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no part spans two batches, by carrying each batch's last part over to the next."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_part_start = _find_part_starts(batch)[-1]
        carryover = [batch[last_part_start:]]
        if last_part_start:
            yield batch[:last_part_start]
    yield from carryover


def _format_batch(
    turns: pa.RecordBatch, template: ChatTemplate, loss_roles: Sequence[str]
) -> pa.RecordBatch:
    markers = template.turn_start, template.role_end, template.turn_end
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(turns)) for marker in markers
    )
    segments = [
        turn_start,
        template.escape(turns["role"]),
        role_end,
        template.escape(turns["text"]),
        turn_end,
    ]
    segments_per_turn = len(segments)
    content_index = 3

    sources = [text_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for segment_index, (data, offsets) in enumerate(sources):
        shifts = byte_offsets[segment_index:-1:segments_per_turn] - offsets[:-1]
        for start in range(0, len(data), SLICE_BYTES):
            clipped_offsets = offsets.clip(start, start + SLICE_BYTES)
            target[
                concat_ranges(clipped_offsets[:-1] + shifts, np.diff(clipped_offsets))
            ] = data[start : start + SLICE_BYTES]

    part_starts = _find_part_starts(turns)
    part_boundaries = np.append(part_starts, len(turns))
    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(loss_roles, turns["role"].type))
    )
    rows = np.searchsorted(part_starts, loss_turns, "right") - 1
    part_offsets = char_offsets[part_starts[rows] * segments_per_turn]
    loss_segments = loss_turns * segments_per_turn + content_index
    spans = pa.record_batch(
        {
            "start": char_offsets[loss_segments] - part_offsets,
            "end": char_offsets[loss_segments + 1] - part_offsets,
        }
    )
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_starts),
            "part": turns["part"].take(part_starts),
            "n_turns": np.diff(part_boundaries),
            "text": to_string_array(
                buffer, byte_offsets[part_boundaries * segments_per_turn]
            ),
            "loss_spans": nest(rows, spans.to_struct_array(), len(part_starts)),
        }
    )
