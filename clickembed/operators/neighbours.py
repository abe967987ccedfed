"""Exact nearest neighbour search by cosine similarity, over tables with ``id`` and ``vector`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.operators.ranking import VectorScorer, get_top_candidates
from clickembed.sources.staging import Sized

# Similarities are rounded to this many decimals for ranking. Ties are broken by ascending id.
TIE_DECIMALS = 9


def find_nearest_neighbours(queries: DataFrame, candidates: Sized, k: int) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbour_id`` and ``cosine`` for each query's ``k`` nearest candidates.

    Self-matches are excluded. The cost is O(queries * candidates), so when both tables are large, use
    :mod:`clickembed.operators.approximate_neighbours`.
    """
    query_rows = queries.select("id", "vector", F.array("id").alias("excluded"))
    neighbours = get_top_candidates(
        VectorScorer(candidates), query_rows, ["id"], k, TIE_DECIMALS
    )
    return neighbours.withColumnsRenamed(
        {"candidate": "neighbour_id", "score": "cosine"}
    )
