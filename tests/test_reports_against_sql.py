"""Compare each SQL-expressible report with its DuckDB reference query on the smallest dataset plus edge-case rows."""

import pytest

from clickembed.queries import (
    datasets,
    features,
    logs,
    scores,
    similarity,
    sizing,
    streams,
    vocabularies,
)
from tests.comparison import assert_matches_sql, run_sql

REPORTS = [
    (logs.load_clicks, logs.CLICKS_SQL),
    (logs.load_clicks_with_locations, logs.CLICKS_WITH_LOCATIONS_SQL),
    (logs.scan_event_log, logs.MERGED_LOG_SQL),
    (logs.flatten_events, logs.FLAT_EVENTS_SQL),
    (logs.pad_location_columns, logs.PADDED_EVENTS_SQL),
    (logs.filter_date_range, logs.EVENTS_OF_MONTH_SQL),
    (logs.filter_valid_items, logs.VALID_ITEM_EVENTS_SQL),
    (logs.filter_valid_locations, logs.VALID_LOCATION_EVENTS_SQL),
    (logs.union_event_logs, logs.ALL_VALID_EVENTS_SQL),
    (logs.item_tokens, logs.ITEM_TOKENS_SQL),
    (logs.location_tokens, logs.LOCATION_TOKENS_SQL),
    (logs.validate_events, logs.EVENT_VERDICTS_SQL),
    (logs.daily_log_quality, logs.DAILY_LOG_QUALITY_SQL),
    (vocabularies.visitors_per_item, vocabularies.VISITORS_PER_ITEM_SQL),
    (vocabularies.filter_popular_items, vocabularies.POPULAR_CLICKS_SQL),
    (vocabularies.order_items, vocabularies.ORDERED_ITEMS_SQL),
    (vocabularies.dense_item_index, vocabularies.DENSE_ITEM_INDEX_SQL),
    (vocabularies.build_vocab, vocabularies.VOCABULARY_SQL),
    (vocabularies.write_vocab, vocabularies.FULL_VOCABULARY_SQL),
    (vocabularies.read_vocab, vocabularies.ITEM_INDICES_SQL),
    (vocabularies.extend_vocab, vocabularies.EXTENDED_VOCABULARY_SQL),
    (vocabularies.vocab_drift, vocabularies.VOCABULARY_DRIFT_SQL),
    (vocabularies.token_frequencies, vocabularies.TOKEN_FREQUENCIES_SQL),
    (datasets.prepare_datasets, datasets.SESSIONS_WITH_SIDES_SQL),
    (datasets.backfill_datasets, datasets.BACKFILLED_VOCABULARY_SQL),
    (datasets.publish_rolling_datasets, datasets.ROLLING_VOCABULARIES_SQL),
    (datasets.preparation_counts, datasets.PREPARATION_COUNTS_SQL),
    (datasets.funnel_counts, datasets.FUNNEL_COUNTS_SQL),
    (datasets.output_counts, datasets.OUTPUT_COUNTS_SQL),
    (datasets.collect_session_events, datasets.SESSION_EVENTS_SQL),
    (datasets.tokenize_sessions, datasets.SESSION_TOKENS_SQL),
    (datasets.tokenize_logs_strictly, datasets.STRICT_NARRATIVES_SQL),
    (datasets.filter_min_length, datasets.LONG_NARRATIVES_SQL),
    (datasets.build_narratives, datasets.NARRATIVES_WITH_EVENTS_SQL),
    (datasets.build_mixed_narratives, datasets.MIXED_NARRATIVES_SQL),
    (datasets.write_narratives, datasets.MIXED_NARRATIVES_WITH_EVENTS_SQL),
    (datasets.upsert_daily_sessions, datasets.DATED_SESSIONS_SQL),
    (datasets.distinct_entities, datasets.DISTINCT_ENTITIES_SQL),
    (datasets.split_entities, datasets.ENTITY_SIDES_SQL),
    (datasets.split_train_test, datasets.SPLIT_OUTCOMES_SQL),
    (sizing.popularity_threshold_sweep, sizing.POPULARITY_SWEEP_SQL),
    (sizing.session_length_profile, sizing.SESSION_LENGTH_PROFILE_SQL),
    (features.scan_content_table, features.CONTENT_BY_TOKEN_SQL),
    (features.join_content_embeddings, features.INDEXED_CONTENT_SQL),
    (features.check_embedding_shape, features.VECTOR_STATUS_SQL),
    (features.build_content_matrix, features.FRESH_CONTENT_MATRIX_SQL),
    (features.complete_embedding_table, features.MODEL_CONTENT_MATRIX_SQL),
    (features.content_coverage, features.CONTENT_COVERAGE_SQL),
    (features.session_content_vectors, features.SESSION_CONTENT_VECTORS_SQL),
    (features.read_narratives, features.PARSED_LINES_SQL),
    (features.load_training_examples, features.TRAINING_EXAMPLES_SQL),
    (features.index_narratives, features.INDEXED_NARRATIVES_SQL),
    (features.multi_hot_sessions, features.MULTI_HOT_SQL),
    (scores.project_content, scores.PROJECTED_CONTENT_SQL),
    (scores.encode_sessions, scores.ENCODED_SESSIONS_SQL),
    (scores.encode_sessions_per_item, scores.PER_ITEM_ENCODING_SQL),
    (scores.visitor_embeddings, scores.VISITOR_EMBEDDINGS_SQL),
    (scores.latent_dimension_usage, scores.DIMENSION_USAGE_SQL),
    (scores.score_session_items, scores.SLOT_SCORES_SQL),
    (scores.vae_loss, scores.LOSSES_SQL),
    (scores.predict_session_items, scores.PREDICTED_SLOTS_SQL),
    (scores.precision_recall, scores.PRECISION_RECALL_SQL),
    (scores.vae_threshold_sweep, scores.THRESHOLD_SWEEP_SQL),
    (scores.vae_metrics_by_item, scores.METRICS_BY_ITEM_SQL),
    (scores.vae_last_item_ranking, scores.LAST_ITEM_RANKS_SQL),
    (scores.recommend_from_logs, scores.RECOMMENDATIONS_SQL),
    (similarity.similar_items_by_content, similarity.SIMILAR_ITEMS_SQL),
    (similarity.cold_item_neighbours, similarity.COLD_ITEM_NEIGHBOURS_SQL),
    (similarity.coviewed_items, similarity.COVIEWED_ITEMS_SQL),
    (streams.stream_clicks, streams.INGESTED_CLICKS_SQL),
    (streams.stream_popular_items, streams.POPULAR_SINCE_SQL),
    (streams.stream_narratives, streams.LONG_SESSIONS_SQL),
    (streams.stream_vocab_coverage, streams.HOURLY_COVERAGE_SQL),
    (streams.stream_session_embeddings, streams.SESSION_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize(
    ("report", "statement"), REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
def test_report_matches_reference_sql(spark, odd_data_dir, report, statement):
    assert_matches_sql(report(spark, odd_data_dir), statement, odd_data_dir)


def test_order_items_returns_vocabulary_order(spark, odd_data_dir):
    expected = run_sql(vocabularies.ORDERED_ITEMS_SQL, odd_data_dir).to_pylist()
    assert [
        row.asDict() for row in vocabularies.order_items(spark, odd_data_dir).collect()
    ] == expected
