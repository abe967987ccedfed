"""DuckDB common table expressions (CTEs) and SQL fragments shared by the report queries."""

from clickembed.functions.tokens import ITEM_VIEW, LOCATION_VIEW
from clickembed.queries.tables import END, START

SESSION_KEY_COLUMNS = "platform, locale_code, visitor_id, session_id"
IS_ITEM_VIEW = f"event_name = '{ITEM_VIEW}'"
IS_LOCATION_VIEW = f"event_name = '{LOCATION_VIEW}'"
IN_MONTH = f"date BETWEEN DATE '{START}' AND DATE '{END}'"
TOKEN_LIST_EXPR = "list('t' || item_id ORDER BY timestamp NULLS FIRST, item_id)"

ENVELOPE_COLUMNS = """event_properties.timestamp AS timestamp, header.platform AS platform,
    "user".visitor_id AS visitor_id, "user".session_id AS session_id, "user".locale_code AS locale_code,
    date, event_name"""

ITEM_EVENTS_CTE = f"""item_events AS (
    SELECT {ENVELOPE_COLUMNS}, item_id, NULL::VARCHAR AS location_type, NULL::BIGINT AS location_id FROM item_views)"""

LOCATION_EVENTS_CTE = f"""location_events AS (
    SELECT {ENVELOPE_COLUMNS}, NULL::BIGINT AS item_id, location_type, location_id FROM location_views),
location_clicks AS (FROM location_events WHERE location_type IS NOT NULL AND location_id IS NOT NULL)"""

CLICKS_CTE = (
    f"{ITEM_EVENTS_CTE}, clicks AS (FROM item_events WHERE {IN_MONTH} AND item_id > 0)"
)

POPULAR_CLICKS_CTE = """audiences AS (
    SELECT item_id, count(*) AS n_clicks, count(DISTINCT visitor_id) AS n_visitors FROM clicks GROUP BY 1),
popular AS (FROM audiences WHERE n_visitors >= 500),
popular_clicks AS (SELECT clicks.*, n_visitors FROM clicks JOIN popular USING (item_id)),
vocabulary AS (
    SELECT item_id, 't' || item_id AS item_token, (row_number() OVER (ORDER BY item_id))::INT AS item_index
    FROM popular)"""

NARRATIVES_CTE = f"""narratives AS (
    SELECT {SESSION_KEY_COLUMNS}, {TOKEN_LIST_EXPR} AS narrative FROM popular_clicks WHERE {IS_ITEM_VIEW}
    GROUP BY ALL HAVING count(*) >= 20)"""

VECTORS_CTE = """vectors AS (
    SELECT item_id, 't' || item_id AS item_token, max(description_embeddings)::DOUBLE[] AS v FROM item_content
    WHERE item_id IS NOT NULL AND len(description_embeddings) = 768
        AND len(list_filter(description_embeddings, lambda x: isfinite(x))) = 768
    GROUP BY ALL)"""

ZERO_VECTOR = "list_resize([]::DOUBLE[], 768, 0)"

ARCHIVE_TOKENS_CTE = """archive_tokens AS (
    SELECT narrative_id, fold, token, position, item_index::INT AS item_index
    FROM (SELECT *, unnest(narrative) AS token, generate_subscripts(narrative, 1) AS position
          FROM archived_narratives)
    LEFT JOIN model_vocab ON token = item_token)"""

ARCHIVE_EXAMPLES_CTE = f"""{ARCHIVE_TOKENS_CTE},
examples AS (
    SELECT narrative_id AS id, fold, visitor_id, coalesce(active, []) AS active FROM archived_narratives
    LEFT JOIN (SELECT narrative_id, list_sort(list_distinct(list(item_index))) AS active
               FROM archive_tokens GROUP BY 1) USING (narrative_id))"""

SESSION_EXAMPLES_CTE = f"""{CLICKS_CTE},
examples AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT {SESSION_KEY_COLUMNS}, count(*) AS n_tokens, list_sort(list(DISTINCT item_index)) AS active
        FROM clicks JOIN model_vocab ON item_token = 't' || item_id WHERE {IS_ITEM_VIEW}
        GROUP BY ALL HAVING count(*) >= 20))"""


def side(entity_type: str, key: str) -> str:
    """Build a SQL expression that assigns a visitor or item to train or test using the default hash split."""
    hash_expr = f"('0x' || md5('42:' || {entity_type} || ':' || {key})[:8])::BIGINT"
    return f"CASE WHEN {hash_expr} < floor(0.1 * 2 ** 32) THEN 'test' WHEN {key} IS NOT NULL THEN 'train' END"


def layer(name: str, source: str, activation: str = "{}") -> str:
    """Build a subquery that applies the checkpoint layer ``name`` to each vector ``v`` in ``source``."""
    output_expr = activation.format("bias + list_dot_product(weights, v)")
    weights_sql = f"SELECT unit, weights::DOUBLE[] AS weights, bias::DOUBLE AS bias FROM model_weights WHERE layer = '{name}'"
    return f"(SELECT id, (SELECT list({output_expr} ORDER BY unit) FROM ({weights_sql})) AS v FROM {source})"


def build_encoder_cte(name: str, shown_slot: str = "active[1]") -> str:
    """Build the CTE ``name(id, mu, logvar)`` that encodes ``examples``.

    Each active slot ``j`` takes the content score of ``shown_slot`` as its encoder input.
    """
    return f"""{name}_input AS (
    SELECT id, list_transform(range(len(c)), lambda j: c[if(list_contains(active, j), {shown_slot}, 0) + 1]) AS v
    FROM (SELECT *, (FROM slot_scores) AS c FROM examples)),
{name}_hidden AS {layer("encoder", f"{name}_input", "greatest({}, 0)")},
{name} AS (
    SELECT id, a.v AS mu, b.v AS logvar
    FROM {layer("enc_mu", f"{name}_hidden")} a JOIN {layer("enc_logvar", f"{name}_hidden")} b USING (id))"""


SPLIT_CLICKS_CTE = f"""sided_clicks AS (
    SELECT *, {side("'visitor'", "visitor_id")} AS visitor_side, {side("'item'", "item_id")} AS item_side
    FROM popular_clicks),
side_narratives AS (
    SELECT {SESSION_KEY_COLUMNS}, item_side AS side, {TOKEN_LIST_EXPR} AS side_narrative FROM sided_clicks
    WHERE {IS_ITEM_VIEW} AND visitor_side = item_side GROUP BY ALL HAVING count(*) >= 20)"""

ENCODED_CTE = f"""{VECTORS_CTE},
slots AS (
    SELECT item_index AS id, coalesce(v, {ZERO_VECTOR}) AS v
    FROM (FROM model_vocab UNION ALL BY NAME SELECT 0 AS item_index) LEFT JOIN vectors USING (item_token)),
slot_scores AS (SELECT list(v[1] ORDER BY id) FROM {layer("content2", layer("content1", "slots"))}),
{build_encoder_cte("encoded")}"""

SLOT_SCORES_CTE = f"""{ENCODED_CTE},
decoder_hidden AS {layer("decoder1", "(SELECT id, mu AS v FROM encoded)", "greatest({}, 0)")},
decoded AS {layer("decoder2", "decoder_hidden", "1 / (1 + exp(-({})))")},
cells AS (
    SELECT id, slot::INT AS slot, y, list_contains(active, slot) AS is_active
    FROM (SELECT id, unnest(v) AS y, generate_subscripts(v, 1) - 1 AS slot FROM decoded) JOIN examples USING (id))"""
