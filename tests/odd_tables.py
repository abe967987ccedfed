"""Copy the input tables and append edge-case rows. All appended rows are synthetic test data."""

import duckdb

from clickembed.functions.tokens import ITEM_VIEW, LOCATION_VIEW

LARGEST_ID = 2**63 - 1
SPECIAL_CHARS_VISITOR_SQL = """'😀"\\' || chr(10) || chr(0) || 'é '"""

EDGE_CASE_ROWS_SQL = {
    "item_views": [
        # One anonymous session with a third of all rows, many without a timestamp.
        """SELECT * REPLACE (if(rowid % 3 = 0, NULL, event_properties) AS event_properties, NULL AS header,
            NULL AS "user") FROM item_views WHERE rowid % 2 = 0""",
        f"SELECT * REPLACE ({LARGEST_ID} AS item_id) FROM item_views WHERE rowid % 5 = 0",
        f"""SELECT * REPLACE (
            {{'platform': ''}} AS header,
            {{'visitor_id': {SPECIAL_CHARS_VISITOR_SQL}, 'session_id': '', 'locale_code': 'null'}} AS "user",
            if(rowid % 7 = 0, '{LOCATION_VIEW}', event_name) AS event_name)
            FROM item_views WHERE rowid % 100 = 0""",
    ],
    "location_views": [
        f"""SELECT * REPLACE (
            ['ÎLE', 't', '', ' '][1 + rowid % 4] AS location_type, NULL AS header, NULL AS "user", NULL AS date,
            if(rowid % 3 = 0, '{ITEM_VIEW}', event_name) AS event_name)
            FROM location_views"""
    ],
    "archived_narratives": [
        f"""BY NAME FROM (VALUES
            (-1, 'train', NULL, [NULL]),
            (-2, 'validation', '', []),
            (-3, 'validation', '', [NULL, 't48213', '', 't048213', 'T48213']),
            ({LARGEST_ID}, 'train', NULL, repeat(['😀', '～', '', NULL], 30))
        ) AS odd(narrative_id, fold, visitor_id, narrative)"""
    ],
    "item_content": [
        "SELECT -item_id, description_embeddings FROM item_content",
        f"SELECT {LARGEST_ID}, list_transform(description_embeddings, lambda x: x * 1e-30) FROM item_content",
        "VALUES (77, list_resize(['inf'::FLOAT], 768, 1)), (78, list_resize([0], 768, 0))",
    ],
    "legacy_item_views": [],
    "narrative_lines": [],
    "model_vocab": [],
    "model_weights": [],
}


def copy_with_edge_case_rows(source_dir: str, target_dir: str) -> str:
    with duckdb.connect() as connection:
        for table, edge_case_queries in EDGE_CASE_ROWS_SQL.items():
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{source_dir}/{table}.parquet'"
            )
            for query in edge_case_queries:
                connection.execute(f"INSERT INTO {table} {query}")
            connection.execute(f"COPY {table} TO '{target_dir}/{table}.parquet'")
    return target_dir
