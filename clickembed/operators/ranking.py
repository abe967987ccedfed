"""Ranking all candidates for each row, with any model that can score them.

Rows carry an array ``excluded`` of candidate ids to leave out. Ties go to the lower id.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    MAX_SLICE_CELLS,
    ListColumn,
    to_matrix,
    unit_rows,
    unnest,
    with_columns,
    iter_row_slices,
)
from clickembed.operators.joins import shuffle_join
from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.tiles import PartialResults, map_tiles
from clickembed.sources.staging import Sized, stage


class ScoreMatrix(NamedTuple):
    """``values[i, j]`` is the score of candidate ``ids[j]`` for ``rows[i]``; the ids ascend."""

    rows: pa.RecordBatch
    values: np.ndarray
    ids: np.ndarray

    def locate(self, id_lists: ListColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every listed id: its row, the column where it is or would be, and whether it is there."""
        rows, ids = unnest(id_lists)
        ids = ids.to_numpy(zero_copy_only=False)
        columns = np.searchsorted(self.ids, ids)
        return rows, columns, self.ids[np.minimum(columns, len(self.ids) - 1)] == ids

    def cells(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``values`` of the candidates that a list column names."""
        rows, columns, present = self.locate(self.rows[column])
        return rows[present], columns[present]


ScoreReducer = Callable[[ScoreMatrix], pa.RecordBatch]


class Scorer(Protocol):
    id_type: str

    def map_scores(
        self, rows: DataFrame, summarise: ScoreReducer, schema: str
    ) -> PartialResults:
        """Score every candidate for every row, and hand the scores to ``summarise`` piece by piece."""


@dataclass(frozen=True)
class VectorScorer:
    """Scores a row's ``vector`` against a table of ``id`` and ``vector``, by cosine or dot product.

    Scores are rounded to ``decimals``, if given. With a zero vector on either side they are ``undefined``.
    """

    candidates: Sized
    cosine: bool = True
    decimals: int | None = None
    undefined: float = 0.0

    @property
    def id_type(self) -> str:
        return dict(self.candidates.frame.dtypes)["id"]

    def map_scores(
        self, rows: DataFrame, summarise: ScoreReducer, schema: str
    ) -> PartialResults:
        scale = unit_rows if self.cosine else np.asarray
        decimals = self.decimals
        undefined = self.undefined

        def kernel(lane: pa.Table, block: pa.Table) -> Iterator[pa.RecordBatch]:
            block = block.sort_by("id")
            ids = block["id"].to_numpy()
            candidates = scale(to_matrix(block["vector"]))
            blank_candidates = np.flatnonzero(~candidates.any(axis=1))
            for batch in iter_row_slices(lane.to_batches(), len(ids)):
                vectors = scale(to_matrix(batch["vector"]))
                values = vectors @ candidates.T
                values[~vectors.any(axis=1)] = values[:, blank_candidates] = undefined
                yield summarise(
                    ScoreMatrix(
                        batch,
                        values if decimals is None else values.round(decimals),
                        ids,
                    )
                )

        return map_tiles(stage(rows), self.candidates, kernel, schema)


def build_keyed_schema(rows: DataFrame, keys: Sequence[str], fields: str) -> str:
    """The schema of a summary that passes ``keys`` through and adds ``fields``."""
    types = dict(rows.dtypes)
    return ", ".join([*(f"{key} {types[key]}" for key in keys), fields])


def top_k_indices(
    values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank of the ``k`` greatest finite values of each row."""
    place = max(values.shape[1] - k, 0)
    cutoff = np.maximum(
        np.partition(values, place, axis=1)[:, [place]], np.finfo(values.dtype).min
    )
    return masked_top_k_indices(values, values >= cutoff, k)


def masked_top_k_indices(
    values: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`best_cells`, looking only at the eligible cells."""
    rows, columns = np.divmod(np.flatnonzero(eligible), values.shape[1])
    columns = columns[np.lexsort((-values[rows, columns], rows))]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    kept = ranks <= k
    return rows[kept], columns[kept], ranks[kept]


def get_top_candidates(
    scorer: Scorer,
    rows: DataFrame,
    keys: Sequence[str],
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Each row's exact top ``k`` as ``rank``, ``candidate`` and ``score``.

    With ``decimals`` the order is that of the rounded scores, so rounding noise cannot break a tie.
    """

    def summarise(scores: ScoreMatrix) -> pa.RecordBatch:
        scores.values[scores.cells("excluded")] = -np.inf
        merit = scores.values if decimals is None else scores.values.round(decimals)
        owners, columns, ranks = top_k_indices(merit, k)
        return with_columns(
            scores.rows.select(keys).take(owners),
            rank=ranks,
            candidate=pa.array(
                scores.ids[columns], scores.rows["excluded"].type.value_type
            ),
            score=scores.values[owners, columns],
            merit=merit[owners, columns],
        )

    fields = f"rank int, candidate {scorer.id_type}, score double, merit double"
    best, whole = scorer.map_scores(
        rows, summarise, build_keyed_schema(rows, keys, fields)
    )
    if not whole:
        best = top_k_per_group(best, keys, [F.desc("merit"), "candidate"], k)
    return best.drop("merit")


def rank_targets(scorer: Scorer, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target``, ``score`` and exact ``rank`` for each id in a row's ``targets`` that is a candidate.

    When candidates come in blocks, a first pass finds each target's score and a second one counts
    the candidates that beat it in every block.
    """

    def summarise(scores: ScoreMatrix) -> pa.RecordBatch:
        scores.values[scores.cells("excluded")] = -np.inf
        owners, columns, present = scores.locate(scores.rows["targets"])
        targets = scores.rows["targets"].flatten()
        if "target_scores" in scores.rows.schema.names:
            levels = scores.rows["target_scores"].flatten().to_numpy()
        else:
            targets = targets.filter(present)
            owners, columns, present = (
                owners[present],
                columns[present],
                present[present],
            )
            levels = scores.values[owners, columns]
        ahead = np.zeros(len(owners), np.int64)
        step = max(1, MAX_SLICE_CELLS // len(scores.ids))
        for part in (
            slice(start, start + step) for start in range(0, len(owners), step)
        ):
            rivals = scores.values[owners[part]]
            level = levels[part, None]
            after = np.arange(len(scores.ids)) - columns[part, None]
            beaten = np.where(
                after < 0,
                rivals >= level,
                (rivals > level) & (after >= present[part, None]),
            )
            ahead[part] = np.count_nonzero(beaten, axis=1)
        return with_columns(
            scores.rows.select(keys).take(owners),
            target=targets,
            score=levels,
            ahead=ahead,
        )

    schema = build_keyed_schema(
        rows, keys, f"target {scorer.id_type}, score double, ahead bigint"
    )
    counted, whole = scorer.map_scores(rows, summarise, schema)
    if not whole:
        found = counted.groupBy(*keys).agg(
            F.collect_list(F.struct("target", "score")).alias("found")
        )
        scored = {
            "targets": F.col("found.target"),
            "target_scores": F.col("found.score"),
        }
        found = found.select(F.struct(*keys).alias("key"), "found")
        rows = (
            shuffle_join(rows, found, F.struct(*keys) == F.col("key"))
            .withColumns(scored)
            .drop("key", "found")
        )
        per_block = scorer.map_scores(rows, summarise, schema).frame
        counted = per_block.groupBy(*keys, "target", "score").agg(
            F.sum("ahead").alias("ahead")
        )
    return counted.select(
        *keys, "target", "score", (F.col("ahead") + 1).cast("int").alias("rank")
    )
