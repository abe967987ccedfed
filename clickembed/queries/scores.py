"""Inference and evaluation queries for the saved autoencoder checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.vectors import squared_distance
from clickembed.models.autoencoder import checkpoint, latents, scoring
from clickembed.models.autoencoder.model import Autoencoder, project_item_embeddings
from clickembed.models.autoencoder.network import PER_ITEM
from clickembed.models.evaluation import TOP_K, hide_last_item
from clickembed.operators.content import (
    get_items_with_vectors,
    deduplicate_item_vectors,
)
from clickembed.operators.examples import build_examples_from_clicks, encode_multi_hot
from clickembed.operators.joins import lookup_join
from clickembed.operators.ranking import rank_targets
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.queries.tables import NARRATIVE_KEY
from clickembed.sources.folders import new_staging_path
from clickembed.sources.schemas import SESSION_KEY

# Distances below this are floating-point error and are treated as zero.
SHIFT_TOLERANCE = 1e-9

_WITH_ENCODED_SQL = f"WITH {sql.ARCHIVE_EXAMPLES_CTE}, {sql.ENCODED_CTE}"
_WITH_SLOT_SCORES_SQL = f"WITH {sql.ARCHIVE_EXAMPLES_CTE}, {sql.SLOT_SCORES_CTE}"
_VALIDATION_SCORES_SQL = (
    "(FROM cells JOIN examples USING (id) WHERE fold = 'validation')"
)
_LATENT_DIMENSIONS_SQL = """(
    SELECT id, generate_subscripts(mu, 1) - 1 AS dimension, unnest(mu) AS m, unnest(logvar) AS l FROM encoded)"""
_KL_DIVERGENCE_SQL = "(m * m + exp(l) - l - 1) / 2"


def _precision_recall_sql(threshold: str) -> str:
    return f"""count(*) FILTER (is_active) AS n_active, count(*) FILTER (y >= {threshold}) AS n_predicted,
    count(*) FILTER (is_active AND y >= {threshold}) AS n_correct,
    if(n_predicted = 0, 0, n_correct / n_predicted) AS "precision",
    if(n_active = 0, 0, n_correct / n_active) AS recall"""


def load_model_and_examples(
    spark: SparkSession, data_dir: str, fold: str | None = None
) -> tuple[Autoencoder, DataFrame]:
    model = tables.model(spark, data_dir)
    return model, encode_multi_hot(
        tables.read_archived_narratives(spark, data_dir, fold), model.vocabulary
    )


def project_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projected embedding and content score of each item that has a description embedding."""
    weights_df = tables.read(spark, data_dir, "model_weights")
    vectors_df = deduplicate_item_vectors(
        tables.content(spark, data_dir),
        width=checkpoint.check_shapes(weights_df).content,
    )
    return project_item_embeddings(
        vectors_df, checkpoint.collect_core_parameters(weights_df)
    )


PROJECTED_CONTENT_SQL = f"""
WITH {sql.VECTORS_CTE}, embedded AS {sql.layer("content1", "(SELECT item_id AS id, v FROM vectors)")}
SELECT id AS item_id, embedded.v AS embedding, scored.v[1] AS score
FROM embedded JOIN {sql.layer("content2", "embedded")} scored USING (id)"""


def encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each narrative into its latent mean and log-variance."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    return model.encode(examples_df).select(
        "narrative_id", F.size("active").alias("n_active"), "mu", "logvar"
    )


ENCODED_SESSIONS_SQL = f"""{_WITH_ENCODED_SQL}
SELECT id AS narrative_id, len(active)::INT AS n_active, mu, logvar FROM encoded JOIN examples USING (id)"""


def encode_sessions_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode narratives with per-item content lookup and measure the latent mean's shift from the default encoding."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    baseline_df = model.encode(examples_df).select(
        "narrative_id", "active", F.col("mu").alias("shared_mu")
    )
    per_item_df = model.with_lookup(PER_ITEM).encode(baseline_df)
    with_shift_df = per_item_df.withColumn(
        "shift", F.sqrt(squared_distance(F.col("mu"), F.col("shared_mu")))
    )
    shift_col = F.when(F.col("shift") < SHIFT_TOLERANCE, 0.0).otherwise(F.col("shift"))
    return with_shift_df.select(
        "narrative_id", "mu", "logvar", shift_col.alias("shift")
    )


PER_ITEM_ENCODING_SQL = f"""{_WITH_ENCODED_SQL}, {sql.build_encoder_cte("own", shown_slot="j")}
SELECT id AS narrative_id, own.mu, own.logvar,
    if(list_distance(own.mu, encoded.mu) < 1e-9, 0, list_distance(own.mu, encoded.mu)) AS shift
FROM own JOIN encoded USING (id)"""


def sample_session_latents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one deterministic sample from each narrative's latent distribution."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    encoded_df = model.encode(examples_df).select("narrative_id", "mu", "logvar")
    return latents.sample_latents(encoded_df, F.col("narrative_id"))


def decode_stored_latents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sampled latent per narrative to Parquet, then decode it into predicted slots and training loss."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    key_cols = ["narrative_id", "mu", "logvar", "z"]
    staging_path = new_staging_path(spark, "latents")
    sampled_df = latents.sample_latents(
        model.encode(examples_df), F.col("narrative_id")
    ).select(*key_cols, "active")
    sampled_df.write.parquet(staging_path)
    return scoring.decode_latents(
        model, spark.read.schema(sampled_df.schema).parquet(staging_path), key_cols
    )


def visitor_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each visitor's latent means over their narratives with at least one in-vocabulary item."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    valid_df = examples_df.filter(F.isnotnull("visitor_id") & (F.size("active") > 0))
    return latents.mean_latents(
        model.encode(valid_df), "visitor_id", model.latent_width
    )


VISITOR_EMBEDDINGS_SQL = f"""{_WITH_ENCODED_SQL}
SELECT visitor_id, n_narratives, list(mean ORDER BY dimension) AS embedding
FROM (SELECT visitor_id, dimension, count(*) AS n_narratives, avg(m) AS mean FROM {_LATENT_DIMENSIONS_SQL} JOIN examples USING (id)
      WHERE visitor_id IS NOT NULL AND len(active) > 0 GROUP BY ALL)
GROUP BY ALL"""


def latent_dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per latent dimension to detect posterior collapse."""
    model, examples_df = load_model_and_examples(spark, data_dir)
    return latents.compute_dimension_stats(model.encode(examples_df))


DIMENSION_USAGE_SQL = f"""{_WITH_ENCODED_SQL}
SELECT dimension::INT AS dimension, avg(m) AS mean_mu, var_pop(m) AS var_mu, avg(exp(l / 2)) AS mean_sigma,
    avg({_KL_DIVERGENCE_SQL}) AS mean_kld
FROM {_LATENT_DIMENSIONS_SQL} GROUP BY ALL"""


def score_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of every slot for each narrative."""
    return scoring.score_slots(*load_model_and_examples(spark, data_dir), NARRATIVE_KEY)


SLOT_SCORES_SQL = (
    f"{_WITH_SLOT_SCORES_SQL} SELECT id AS narrative_id, v AS scores FROM decoded"
)


def vae_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each narrative's reconstruction loss and KL divergence."""
    return scoring.compute_losses(
        *load_model_and_examples(spark, data_dir), NARRATIVE_KEY
    )


LOSSES_SQL = f"""{_WITH_SLOT_SCORES_SQL}
SELECT id AS narrative_id, bce, kld, bce + kld AS loss
FROM (SELECT id, -sum(ln(greatest(if(is_active, y, 1 - y), exp(-100)))) AS bce FROM cells GROUP BY id)
JOIN (SELECT id, sum({_KL_DIVERGENCE_SQL}) AS kld FROM {_LATENT_DIMENSIONS_SQL} GROUP BY id) USING (id)"""


def predict_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each narrative's predicted and ground-truth slots."""
    return scoring.predict_slots(
        *load_model_and_examples(spark, data_dir), NARRATIVE_KEY
    )


PREDICTED_SLOTS_SQL = f"""{_WITH_SLOT_SCORES_SQL}
SELECT id AS narrative_id, coalesce(list(slot ORDER BY slot) FILTER (is_active), []) AS active,
    coalesce(list(slot ORDER BY slot) FILTER (y >= 0.5), []) AS predicted
FROM cells GROUP BY id"""


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged precision and recall per fold."""
    return scoring.compute_precision_recall(
        *load_model_and_examples(spark, data_dir), by=["fold"]
    )


PRECISION_RECALL_SQL = f"""{_WITH_SLOT_SCORES_SQL}
SELECT fold, count(DISTINCT id) AS n_narratives, {_precision_recall_sql("0.5")}
FROM cells JOIN examples USING (id) GROUP BY fold"""


def vae_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation precision and recall at decision thresholds from 5% to 95%."""
    return scoring.sweep_thresholds(
        *load_model_and_examples(spark, data_dir, "validation"), range(5, 100, 5)
    )


THRESHOLD_SWEEP_SQL = f"""{_WITH_SLOT_SCORES_SQL}
SELECT threshold_pct::INT AS threshold_pct, {_precision_recall_sql("threshold_pct / 100")}
FROM (SELECT y, is_active, unnest(range(5, 100, 5)) AS threshold_pct
      FROM (SELECT y, is_active FROM {_VALIDATION_SCORES_SQL} UNION ALL SELECT NULL, NULL))
GROUP BY threshold_pct"""


def vae_metrics_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation precision, recall and mean score per item, flagging items with a description embedding."""
    metrics_df = scoring.compute_item_metrics(
        *load_model_and_examples(spark, data_dir, "validation")
    )
    items_with_vectors_df = get_items_with_vectors(
        tables.content(spark, data_dir), "item_token"
    )
    flagged_df = metrics_df.join(items_with_vectors_df, "item_token", "left").fillna(
        {"has_vector": False}
    )
    return flagged_df.select(
        "item_token",
        "has_vector",
        *scoring.CONFUSION_COUNT_COLUMNS,
        "precision",
        "recall",
        "mean_score",
    )


METRICS_BY_ITEM_SQL = f"""{_WITH_SLOT_SCORES_SQL}
SELECT item_token, item_token IN (SELECT item_token FROM vectors) AS has_vector, {_precision_recall_sql("0.5")},
    avg(y) AS mean_score
FROM model_vocab LEFT JOIN {_VALIDATION_SCORES_SQL} ON slot = item_index GROUP BY item_token"""


def vae_last_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each validation narrative's last item and return its rank in the model's predictions."""
    model, examples_df = load_model_and_examples(spark, data_dir, "validation")
    ranks_df = rank_targets(
        model, hide_last_item(examples_df, NARRATIVE_KEY), NARRATIVE_KEY
    )
    with_tokens_df = lookup_join(
        ranks_df.withColumnRenamed("target", "item_index"),
        model.vocabulary,
        "item_index",
    )
    hit_col = (F.col("rank") <= TOP_K).alias("hit")
    return with_tokens_df.select(
        "narrative_id",
        F.col("item_token").alias("hidden_token"),
        "rank",
        "score",
        hit_col,
    )


LAST_ITEM_RANKS_SQL = f"""
WITH {sql.ARCHIVE_TOKENS_CTE},
examples AS (
    SELECT id, hidden, hidden_token, list_filter(slots, lambda slot: slot <> hidden) AS active
    FROM (SELECT narrative_id AS id, arg_max(item_index, position) AS hidden, arg_max(token, position) AS hidden_token,
              list_sort(list(DISTINCT item_index)) AS slots
          FROM archive_tokens WHERE fold = 'validation' AND item_index IS NOT NULL GROUP BY 1)
    WHERE len(slots) >= 2),
{sql.SLOT_SCORES_CTE}
SELECT id AS narrative_id, hidden_token, (row_number() OVER (PARTITION BY id ORDER BY y DESC, slot))::INT AS rank,
    y AS score, rank <= 10 AS hit
FROM cells JOIN examples USING (id) WHERE slot > 0 AND NOT is_active QUALIFY slot = hidden"""


def recommend_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items for each session in the raw log that meets the minimum length."""
    model = tables.model(spark, data_dir)
    examples_df = build_examples_from_clicks(
        tables.read_clicks(spark, data_dir), model.vocabulary
    )
    return scoring.recommend(model, examples_df, SESSION_KEY, TOP_K)


RECOMMENDATIONS_SQL = f"""
WITH {sql.SESSION_EXAMPLES_CTE}, {sql.SLOT_SCORES_CTE}
SELECT {sql.SESSION_KEY_COLUMNS}, (row_number() OVER (PARTITION BY id ORDER BY y DESC, slot))::INT AS rank, item_token, y AS score
FROM cells JOIN examples USING (id) JOIN model_vocab ON slot = item_index WHERE NOT is_active QUALIFY rank <= 10"""
