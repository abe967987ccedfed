"""Queries for model inputs: description embeddings, stored narratives and multi-hot examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.operators import content, examples, profiles
from clickembed.operators.pooling import mean_pool_vectors
from clickembed.operators.vocabulary import stage_and_validate_vocabulary
from clickembed.plans.audits import load_examples
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.queries.vocabularies import VOCABULARY_SQL, build_vocab
from clickembed.sources.folders import new_staging_path
from clickembed.sources.narrative_lines import parse_lines
from clickembed.sources.staging import stage


def scan_content_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's description embeddings, keyed by item token."""
    return tables.content(spark, data_dir).drop("item_id")


CONTENT_BY_TOKEN_SQL = (
    "SELECT 't' || item_id AS item_token, description_embeddings FROM item_content"
)


def join_content_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw description embeddings to the model vocabulary to add item indices."""
    indexed_df = content.add_item_indices(
        tables.content(spark, data_dir), tables.vocabulary(spark, data_dir)
    )
    return indexed_df.select("item_index", "item_token", "description_embeddings")


INDEXED_CONTENT_SQL = f"""
SELECT item_index::INT AS item_index, item_token, description_embeddings
FROM ({CONTENT_BY_TOKEN_SQL}) JOIN model_vocab USING (item_token)"""


def check_embedding_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item has exactly one valid description embedding."""
    return content.validate_vectors(
        tables.content(spark, data_dir), tables.read(spark, data_dir, "model_vocab")
    )


VECTOR_STATUS_SQL = f"""
SELECT item_token, item_index::INT AS item_index, count(v) AS n_vectors,
    CASE WHEN n_vectors = 0 THEN 'missing' WHEN n_vectors > 1 THEN 'duplicate'
         WHEN max(len(v)) <> 768 THEN 'wrong_width'
         WHEN max(len(list_filter(v, lambda x: isfinite(x)))) < 768 THEN 'bad_value' ELSE 'ok' END AS status
FROM ({CONTENT_BY_TOKEN_SQL} WHERE item_id IS NOT NULL) content(item_token, v) FULL JOIN model_vocab USING (item_token)
GROUP BY item_token, item_index"""


def _content_matrix_sql(vocabulary_sql: str) -> str:
    return f"""
WITH {sql.VECTORS_CTE}
SELECT item_index, item_token, v IS NOT NULL AS has_vector, coalesce(v, {sql.ZERO_VECTOR})::FLOAT[] AS embedding
FROM (({vocabulary_sql}) UNION ALL SELECT NULL, 0) LEFT JOIN vectors USING (item_token)"""


def build_content_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and stage a new vocabulary, then return one description embedding per slot."""
    vocabulary = stage_and_validate_vocabulary(build_vocab(spark, data_dir))
    return content.content_matrix(tables.content(spark, data_dir), vocabulary).frame


FRESH_CONTENT_MATRIX_SQL = _content_matrix_sql(VOCABULARY_SQL)


def complete_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description embedding per slot of the saved model's vocabulary."""
    return content.content_matrix(
        tables.content(spark, data_dir), tables.vocabulary(spark, data_dir)
    ).frame


MODEL_CONTENT_MATRIX_SQL = _content_matrix_sql(
    "SELECT item_token, item_index::INT AS item_index FROM model_vocab"
)


def content_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewed items and clicks per locale that would fall back to a zero vector."""
    return profiles.content_coverage(
        tables.read_clicks(spark, data_dir), tables.content(spark, data_dir)
    )


CONTENT_COVERAGE_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}, {sql.VECTORS_CTE}
SELECT locale_code, n_visitors >= 500 AS is_popular, count(DISTINCT item_id) AS n_items,
    count(DISTINCT item_id) FILTER (item_token IS NULL) AS n_items_missing, count(*) AS n_clicks,
    count(*) FILTER (item_token IS NULL) AS n_clicks_missing, n_clicks_missing / count(*) AS missing_share
FROM clicks JOIN audiences USING (item_id) LEFT JOIN vectors USING (item_id) GROUP BY 1, 2"""


def session_content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each narrative's description embeddings, as a baseline that needs no training."""
    vectors_df = content.deduplicate_item_vectors(
        tables.content(spark, data_dir), "item_token"
    ).toDF("id", "vector")
    pooled_df = mean_pool_vectors(
        tables.read_archived_narratives(spark, data_dir),
        "narrative",
        stage(vectors_df),
        content.CONTENT_WIDTH,
    )
    return pooled_df.select(
        "narrative_id", "n_tokens", F.col("n_known").alias("n_with_vector"), "embedding"
    )


SESSION_CONTENT_VECTORS_SQL = f"""
WITH {sql.VECTORS_CTE}, {sql.ARCHIVE_TOKENS_CTE},
sums AS (
    SELECT narrative_id, dimension, sum(value) AS total, count(*) AS n
    FROM (SELECT narrative_id, unnest(v) AS value, generate_subscripts(v, 1) AS dimension
          FROM archive_tokens JOIN vectors ON token = item_token)
    GROUP BY ALL)
SELECT narrative_id, n_tokens, coalesce(max(n), 0)::INT AS n_with_vector,
    coalesce(list(total / n_tokens ORDER BY dimension) FILTER (n > 0), {sql.ZERO_VECTOR}) AS embedding
FROM (SELECT narrative_id, len(narrative)::INT AS n_tokens FROM archived_narratives) LEFT JOIN sums USING (narrative_id)
GROUP BY narrative_id, n_tokens"""


def read_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse narrative JSON lines into typed rows, flagging malformed and blank lines."""
    return parse_lines(tables.read_narrative_lines(spark, data_dir)).drop("file_path")


PARSED_LINES_SQL = r"""
WITH documents AS (
    SELECT line_id, line_text, try_cast(line_text AS JSON) AS document
    FROM narrative_lines WHERE contains(file_path, '.json')),
judged AS (
    SELECT *, CASE WHEN json_type(document, '$.narrative') = 'ARRAY' THEN 'ok'
                   WHEN regexp_matches(line_text, '\S') THEN 'malformed' ELSE 'blank' END AS status
    FROM documents)
SELECT line_id, status, unnest(json_transform(if(status = 'ok', document, NULL), '{
    "platform": "VARCHAR", "locale_code": "VARCHAR", "visitor_id": "VARCHAR", "session_id": "VARCHAR",
    "events": [{"item_id": "BIGINT", "location_id": "BIGINT", "location_type": "VARCHAR", "event_name": "VARCHAR"}],
    "narrative": ["VARCHAR"]}'))
FROM judged"""


def load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multi-hot example for each valid line with no out-of-vocabulary tokens; quarantine the rest."""
    lines_df = tables.read_narrative_lines(spark, data_dir)
    vocabulary = tables.vocabulary(spark, data_dir)
    valid_df, _ = load_examples(
        lines_df, vocabulary, new_staging_path(spark, "judged-lines")
    )
    return valid_df.drop("file_path")


TRAINING_EXAMPLES_SQL = f"""
SELECT line_id, (SELECT count(*) + 1 FROM model_vocab)::INT AS width,
    list_sort(list(DISTINCT item_index::INT)) AS active
FROM (SELECT line_id, unnest(narrative) AS item_token FROM ({PARSED_LINES_SQL}))
LEFT JOIN model_vocab USING (item_token)
GROUP BY line_id HAVING count(item_index) = count(*)"""


def index_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each narrative's vocabulary indices in view order, along with its out-of-vocabulary tokens."""
    indexed_df = examples.index_narratives(
        tables.read_archived_narratives(spark, data_dir),
        tables.vocabulary(spark, data_dir),
    )
    return indexed_df.select("narrative_id", "indices", "unknown_tokens")


INDEXED_NARRATIVES_SQL = f"""
WITH {sql.ARCHIVE_TOKENS_CTE}
SELECT narrative_id, coalesce(list(item_index ORDER BY position) FILTER (item_index IS NOT NULL), []) AS indices,
    coalesce(list(token ORDER BY position) FILTER (item_index IS NULL AND position > 0), []) AS unknown_tokens
FROM archived_narratives LEFT JOIN archive_tokens USING (narrative_id) GROUP BY narrative_id"""


def multi_hot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each narrative in both sparse (active slots) and dense (0/1 vector) form."""
    vocabulary = tables.vocabulary(spark, data_dir)
    dense_col = examples.to_dense_multi_hot(F.col("active"), vocabulary.rows + 1).alias(
        "multi_hot"
    )
    return examples.encode_multi_hot(
        tables.read_archived_narratives(spark, data_dir), vocabulary
    ).select("narrative_id", "active", dense_col)


MULTI_HOT_SQL = f"""
WITH {sql.ARCHIVE_EXAMPLES_CTE}
SELECT id AS narrative_id, active, list_transform(range(width), lambda j: list_contains(active, j)::FLOAT) AS multi_hot
FROM (SELECT *, (SELECT count(*) + 1 FROM model_vocab) AS width FROM examples)"""
