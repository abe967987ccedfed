"""Skip-gram token embeddings (Mikolov et al., 2013), used as the behaviour-only baseline."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.models.huffman import CodeTree
from clickembed.models.skipgram_training import (
    CELL_SCHEMA,
    SkipGramSettings,
    compute_log_likelihoods,
    train_vectors,
)
from clickembed.operators.coviews import (
    DEFAULT_WINDOW_SIZE,
    count_cooccurrences,
    generate_token_pairs,
)
from clickembed.operators.examples import index_narratives
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.operators.narratives import count_token_occurrences
from clickembed.operators.neighbours import TIE_DECIMALS, find_nearest_neighbours
from clickembed.operators.ordering import add_row_numbers
from clickembed.operators.pooling import mean_pool_vectors, merge_segment_means
from clickembed.operators.ranking import VectorScorer, rank_targets
from clickembed.operators.sums import Batches
from clickembed.sources.staging import Sized, materialise, stage

# Nearly any token can follow a popular one, so successors are ranked in chunks of this size to limit skew.
MAX_TARGETS_PER_ROW = 4096

# Approximate number of pairs a task buffers before aggregating their counts up the tree.
_PAIRS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class TokenVectors:
    """Fitted token embeddings, stored as a table of ``token``, ``occurrences`` and ``vector``."""

    table: Sized
    width: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenVectors":
        table = stage(spark.read.parquet(path), width=F.max(F.size("vector")))
        return cls(table, table.stats["width"] or SkipGramSettings.width)

    def save(self, path: str) -> None:
        self.table.frame.write.mode("overwrite").parquet(path)

    def by_id(self) -> Sized:
        return self.table.narrowed(
            self.table.frame.select(F.col("token").alias("id"), "vector")
        )

    def embed(self, narratives: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and ``embedding``, the mean of each narrative's token vectors.

        If the input may be segmented, return one row per session with the session key and these three columns.
        """
        return merge_segment_means(
            mean_pool_vectors(narratives, "narrative", self.by_id(), self.width)
        )

    def similar_tokens(self, k: int) -> DataFrame:
        """Return ``token``, ``rank``, ``neighbour`` and ``cosine`` for each token's ``k`` nearest other tokens."""
        vectors = self.by_id()
        neighbours_df = find_nearest_neighbours(vectors.frame, vectors, k).toDF(
            "token", "rank", "neighbour", "cosine"
        )
        return neighbours_df.withColumn("cosine", F.round("cosine", TIE_DECIMALS))

    def rank_transitions(self, narratives: DataFrame) -> DataFrame:
        """Rank each transition between in-vocabulary tokens, both by the model and by a popularity baseline."""
        popularity_df = add_row_numbers(
            self.table.frame.drop("vector"), [F.desc("occurrences"), "token"], "place"
        )
        token_ranks = stage(popularity_df.select("token", "place"))
        transitions_df = (
            generate_token_pairs(narratives, 1)
            .groupBy("token", "next_token")
            .agg(F.count("*").alias("n_transitions"))
        )
        transitions_df = lookup_join(transitions_df, token_ranks, "token")
        transitions_df = lookup_join(
            transitions_df,
            token_ranks.narrowed(token_ranks.frame.toDF("next_token", "next_place")),
            "next_token",
        )
        transitions_df = materialise(transitions_df)

        chunk_id = F.floor(F.col("next_place") / MAX_TARGETS_PER_ROW).alias("part")
        targets_df = transitions_df.groupBy("token", chunk_id).agg(
            F.collect_list("next_token").alias("targets")
        )
        queries_df = targets_df.join(self.table.join_side(), "token").withColumn(
            "excluded", F.array("token")
        )
        model_ranks_df = rank_targets(
            VectorScorer(self.by_id()), queries_df, ["token", "part"]
        )
        model_ranks_df = model_ranks_df.withColumnsRenamed(
            {"target": "next_token", "rank": "model_rank"}
        )
        # A token is excluded from its own candidates, so every token ranked below it moves up by one.
        popularity_rank = F.col("next_place") - (
            F.col("place") < F.col("next_place")
        ).cast("int")
        return transitions_df.join(model_ranks_df, ["token", "next_token"]).select(
            "token",
            "next_token",
            "n_transitions",
            "model_rank",
            popularity_rank.alias("popularity_rank"),
        )


@dataclass(frozen=True)
class ContextModel:
    """The full hierarchical softmax model: a Huffman ``tree`` and a ``vector`` for each of its ``nodes``.

    A node is either a ``leaf`` with its ``token`` or an internal ``node``; its ``occurrences`` are summed over its
    leaves. The probability of b in the context of a is the product, over b's ancestors, of sigmoid(d) for branch 0 and
    sigmoid(-d) for branch 1, where d is the dot product of the ancestor's vector and a's vector.
    """

    tree: CodeTree
    nodes: Sized
    width: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContextModel":
        nodes = stage(spark.read.parquet(path), width=F.max(F.size("vector")))
        tree = _build_code_tree(nodes.frame.filter(F.isnotnull("leaf")))
        return cls(tree, nodes, nodes.stats["width"] or SkipGramSettings.width)

    def save(self, path: str) -> None:
        self.nodes.frame.write.mode("overwrite").parquet(path)

    def tokens(self) -> TokenVectors:
        """Return the leaf vectors, which are sufficient for embedding and similarity search."""
        leaves = self.nodes.subset(F.isnotnull("leaf"), (self.nodes.rows + 1) // 2)
        return TokenVectors(
            leaves.narrowed(leaves.frame.select("token", "occurrences", "vector")),
            self.width,
        )

    def coded_nodes(self) -> DataFrame:
        """Return each node with its ``code`` (path from the root). Fewer than two tokens give no branches, so no rows."""
        code = self.tree.code(F.col("leaf"), F.col("node")).alias("code")
        return self.nodes.frame.filter(F.lit(self.nodes.rows > 1)).select(
            code, "token", "occurrences", "vector"
        )

    def gains(
        self, narratives: DataFrame, window: int = DEFAULT_WINDOW_SIZE
    ) -> DataFrame:
        """Evaluate how well each ``token`` predicts its ``n_pairs`` context tokens in held-out narratives.

        Only in-vocabulary tokens count. ``log_likelihood`` is the mean log probability of a context token, and
        ``gain`` is its improvement over a popularity baseline.
        """
        leaves = self.nodes.frame.filter(F.isnotnull("leaf")).select(
            "leaf", "token", "occurrences"
        )
        leaves = stage(leaves, total=F.sum("occurrences"))
        pairs_df = materialise(_count_leaf_pairs(narratives, leaves, window))
        likelihoods_df = compute_log_likelihoods(
            self.nodes, self.width, _aggregate_path_counts(pairs_df, self.tree)
        )

        log_prior = F.ln(F.col("occurrences") / leaves.stats["total"]).alias(
            "log_share"
        )
        log_priors = leaves.narrowed(
            leaves.frame.select(F.col("leaf").alias("partner"), log_prior)
        )
        aggregations = F.sum("n_pairs").alias("n_pairs"), F.sum(
            F.col("n_pairs") * F.col("log_share")
        ).alias("guessed")
        baseline_df = (
            lookup_join(pairs_df, log_priors, "partner")
            .groupBy("leaf")
            .agg(*aggregations)
        )
        return lookup_join(
            shuffle_join(baseline_df, likelihoods_df, "leaf"), leaves, "leaf"
        ).selectExpr(
            "token",
            "n_pairs",
            "log_likelihood / n_pairs AS log_likelihood",
            "(log_likelihood - guessed) / n_pairs AS gain",
        )


def fit_context_model(
    narratives: DataFrame, settings: SkipGramSettings = SkipGramSettings()
) -> ContextModel:
    """Train on all occurrences of the tokens that meet ``min_occurrences``; if none do, the model is empty.

    Rarer tokens and nulls are removed first. Any two remaining tokens within the window form a training pair,
    including identical tokens, regardless of narrative length or segment boundaries.
    """
    frequent_df = materialise(
        count_token_occurrences(narratives).filter(
            F.col("occurrences") >= settings.min_occurrences
        )
    )
    leaves = stage(
        add_row_numbers(frequent_df, [F.desc("occurrences"), "token"], "leaf", 0)
    )
    tree = _build_code_tree(frequent_df)
    internal_nodes_df = (
        tree.with_ancestors(leaves.frame, "leaf")
        .groupBy("node")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    nodes_df = leaves.frame.unionByName(internal_nodes_df, allowMissingColumns=True)
    path_counts = _aggregate_path_counts(
        _count_leaf_pairs(narratives, leaves, settings.window), tree
    )
    return ContextModel(
        tree,
        train_vectors(nodes_df, leaves.rows, path_counts, settings),
        settings.width,
    )


def fit_skipgram(
    narratives: DataFrame, settings: SkipGramSettings = SkipGramSettings()
) -> TokenVectors:
    """Fit a model with :func:`fit_context_model` and return its token vectors."""
    return fit_context_model(narratives, settings).tokens()


def _build_code_tree(tokens: DataFrame) -> CodeTree:
    return CodeTree.of(tokens.groupBy("occurrences").count().collect())


def _count_leaf_pairs(narratives: DataFrame, leaves: Sized, window: int) -> DataFrame:
    """Return the co-occurrence count ``n_pairs`` for each ``leaf`` and context leaf (``partner``)."""
    vocabulary = leaves.narrowed(
        leaves.frame.selectExpr("token AS item_token", "leaf + 1 AS item_index")
    )
    indexed_df = index_narratives(narratives, vocabulary).withColumn(
        "narrative", F.col("indices")
    )
    pairs_df = count_cooccurrences(indexed_df, window, with_repeats=True)
    return pairs_df.selectExpr("token - 1 AS leaf", "partner - 1 AS partner", "n_pairs")


def _aggregate_path_counts(pairs_df: DataFrame, tree: CodeTree) -> Sized:
    def sum_paths(batches: Batches) -> Batches:
        for chunk in _chunk_by_leaf(batches):
            for level in tree.sum_upwards(
                *(column.to_numpy() for column in chunk.columns)
            ):
                yield pa.record_batch(level, names=CELL_SCHEMA.names).cast(CELL_SCHEMA)

    # Pairs are expanded into tree paths only after this shuffle. Each leaf has at most one pair per token.
    sorted_df = (
        pairs_df.select("leaf", "partner", "n_pairs")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    return stage(
        sorted_df.mapInArrow(
            sum_paths, "leaf int, node int, n_pairs bigint, n_zeros bigint"
        )
    )


def _chunk_by_leaf(batches: Batches) -> Iterator[pa.Table]:
    """Group pairs sorted by ``leaf`` into bounded chunks, never splitting a leaf across chunks."""
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= _PAIRS_PER_CHUNK:
            leaves = batch["leaf"].to_numpy()
            if split_index := np.searchsorted(leaves, leaves[-1]):
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
