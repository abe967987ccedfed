"""Incrementally update session narratives and embeddings as views arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickembed.models.autoencoder.model import Autoencoder
from clickembed.operators.examples import build_examples_from_clicks
from clickembed.operators.narratives import MIN_TOKENS
from clickembed.plans.session_table import SessionTable
from clickembed.sources.schemas import SESSION_KEY_SCHEMA, SESSION_KEY
from clickembed.sources.staging import materialise
from clickembed.sources.upsert_table import UpsertTable
from clickembed.streaming.runtime import StreamOptions, for_each_batch, start


def grow_narratives(
    clicks: DataFrame,
    table_path: str,
    options: StreamOptions,
    min_tokens: int = MIN_TOKENS,
) -> StreamingQuery:
    """Maintain the table from :func:`get_narratives_table`: one row per session with at least ``min_tokens`` tokens.

    The views of all sessions are stored in a separate session table rather than in streaming state, where each
    session would be a single value that grows without bound.
    """
    session_table = SessionTable(clicks.sparkSession, f"{table_path}/sessions")
    narratives_table = get_narratives_table(clicks.sparkSession, table_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_table.merge(batch_id, batch_df)
        updated_narratives = session_table.last_merged_narratives(min_tokens).drop(
            "first_date", "last_date"
        )
        narratives_table.upsert(batch_id, materialise(updated_narratives))

    return start(
        clicks.sparkSession, clicks.writeStream.foreachBatch(upsert_batch), options
    )


def get_narratives_table(spark: SparkSession, table_path: str) -> UpsertTable:
    schema = f"{SESSION_KEY_SCHEMA}, narrative array<string>, last_seen timestamp_ntz"
    return UpsertTable(
        spark,
        f"{table_path}/narratives",
        SESSION_KEY,
        schema,
        recency="to_date(last_seen)",
    )


def embed_sessions(
    clicks: DataFrame,
    model: Autoencoder,
    table_path: str,
    options: StreamOptions,
    min_tokens: int = MIN_TOKENS,
) -> StreamingQuery:
    """Maintain the latent mean of every session with at least ``min_tokens`` tokens.

    Each micro-batch encodes only the sessions it updated. Per-session state is a count and a set of vocabulary
    slots, so it is bounded by the vocabulary size.
    """
    embeddings_table = get_session_embeddings_table(clicks.sparkSession, table_path)

    def upsert_batch(batch_id: int, examples: DataFrame) -> None:
        embeddings_table.upsert(
            batch_id, model.encode(examples).select(*SESSION_KEY, "n_tokens", "mu")
        )

    return for_each_batch(
        build_examples_from_clicks(clicks, model.vocabulary, min_tokens),
        upsert_batch,
        options,
    )


def get_session_embeddings_table(spark: SparkSession, table_path: str) -> UpsertTable:
    return UpsertTable(
        spark,
        table_path,
        SESSION_KEY,
        f"{SESSION_KEY_SCHEMA}, n_tokens bigint, mu array<double>",
    )
