import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickembed.functions.tokens import LOCATION_VIEW, EventNames
from clickembed.limits import BROADCAST_BYTES, SEGMENT_EVENTS
from clickembed.operators.coviews import count_cooccurrences
from clickembed.operators.examples import build_session_examples
from clickembed.operators.narratives import build_narratives, compute_token_statistics
from clickembed.operators.sessions import merge_segments, get_distinct_session_keys
from clickembed.operators.validation import DataError
from clickembed.plans.audits import tokenize_with_validation
from clickembed.queries import datasets
from clickembed.sources.datasets import read_narratives, write_narratives
from clickembed.sources.schemas import LOCATION_LOG_SCHEMA, SESSION_KEY
from tests.builders import (
    collect_by_session,
    make_clicks_df,
    location_view,
    make_messy_views,
    reference_narratives,
    view,
    make_vocabulary,
    write_log,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.spying import capture_shuffles

VIEWS = make_messy_views(300)
EXPECTED = reference_narratives(VIEWS, min_tokens=6)

LAYOUTS = {
    "whole": {},
    "one hot session cut": {SEGMENT_EVENTS: 30, BROADCAST_BYTES: 0},
    "segments shorter than the window": {SEGMENT_EVENTS: 2},
}


@pytest.fixture(params=LAYOUTS)
def narratives(request, spark, set_limits):
    set_limits(LAYOUTS[request.param])
    return build_narratives(make_clicks_df(spark, VIEWS), min_tokens=6)


def test_tokens_are_ordered_by_timestamp_then_payload(spark):
    clicks = [
        view("a", 2, 2),
        view("a", 10, 0),
        view("a", 10, 2),
        view("a", 7, None),
        location_view("a", "City", 5, 2),
    ]
    clicks += [
        view("a", 8, 1, event_name="Prefetch"),
        view("a", 9, 1, event_name=LOCATION_VIEW),
    ]
    clicks += [
        view("a", 1, platform="ios"),
        view("a", 1, platform="ios", event_name=None),
    ]
    (session,) = build_narratives(make_clicks_df(spark, clicks), min_tokens=2).collect()
    assert session.narrative == ["t7", "t10", "city;l5", "t2", "t10"]
    assert [event.item_id for event in session.events] == [7, 10, 8, 9, None, 2, 10]


def test_narratives_round_trip_through_storage(spark, narratives, tmp_path):
    write_narratives(narratives, str(tmp_path))
    stored_df = read_narratives(spark, str(tmp_path))
    assert collect_by_session(merge_segments(stored_df, "narrative")) == EXPECTED
    assert get_distinct_session_keys(stored_df).count() == len(EXPECTED)


def test_counts_are_unaffected_by_segmentation(narratives):
    token_counts = Counter(token for tokens in EXPECTED.values() for token in tokens)
    session_counts = Counter(
        token for tokens in EXPECTED.values() for token in set(tokens)
    )
    expected_stats = [
        (token, count, session_counts[token]) for token, count in token_counts.items()
    ]
    assert_same_rows(compute_token_statistics(narratives).collect(), expected_stats)

    pair_counts = Counter(
        (center_token, context_token)
        for tokens in EXPECTED.values()
        for position, center_token in enumerate(tokens)
        for context_token in tokens[max(position - 5, 0) : position + 6]
        if center_token != context_token
    )
    assert {
        (row.token, row.partner): row.n_pairs
        for row in count_cooccurrences(narratives).collect()
    } == pair_counts


def test_examples_are_unaffected_by_segmentation(spark, narratives):
    token_to_index = {"t3": 1, "t7": 2}
    indices_by_session = {
        key: [token_to_index[token] for token in tokens if token in token_to_index]
        for key, tokens in EXPECTED.items()
    }
    expected = [
        (*key, sorted(set(indices)), indices[-1] if indices else None)
        for key, indices in indices_by_session.items()
    ]
    assert_same_rows(
        build_session_examples(narratives, make_vocabulary(spark, [3, 7])).collect(),
        expected,
    )


def test_segment_size_limit_holds_for_duplicate_clicks(spark, set_limits):
    set_limits({SEGMENT_EVENTS: 25})
    segments_df = build_narratives(make_clicks_df(spark, [view(None, 1, None)] * 500))
    assert segments_df.agg(
        F.max(F.size("events")), F.sum(F.size("narrative"))
    ).first() == (25, 500)


def test_empty_dataset_round_trips_with_schema(spark, tmp_path):
    empty_df = build_narratives(make_clicks_df(spark, []))
    assert write_narratives(empty_df, str(tmp_path)) == 0
    stored_df = read_narratives(spark, str(tmp_path), segmented=False)
    assert (stored_df.count(), stored_df.dtypes) == (0, empty_df.dtypes)


def test_every_stored_line_has_its_segment_number_and_count(narratives, tmp_path):
    assert write_narratives(narratives, str(tmp_path)) == len(EXPECTED)
    segments_by_session = {}
    for record in (
        json.loads(line)
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ):
        segments_by_session.setdefault(tuple(map(record.get, SESSION_KEY)), []).append(
            (record["segment"], record["n_segments"])
        )
    assert all(
        sorted(segments) == [(i, len(segments)) for i in range(len(segments))]
        for segments in segments_by_session.values()
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (datasets.collect_session_events, datasets.SESSION_EVENTS_SQL),
        (datasets.tokenize_sessions, datasets.SESSION_TOKENS_SQL),
        (datasets.write_narratives, datasets.MIXED_NARRATIVES_WITH_EVENTS_SQL),
    ],
    ids=["events", "tokens", "stored"],
)
def test_reports_split_oversized_session_into_bounded_segments(
    spark, tmp_path, set_limits, report, statement
):
    set_limits({SEGMENT_EVENTS: 30})
    write_log(tmp_path / "item_views.parquet", VIEWS)
    write_log(
        tmp_path / "location_views.parquet",
        [location_view("a", "City", 5)],
        LOCATION_LOG_SCHEMA,
    )
    result_df = report(spark, str(tmp_path))
    assert result_df.agg(F.max(F.size(result_df.columns[-1]))).first()[0] <= 30
    assert_matches_sql(
        result_df, statement.replace(str(SEGMENT_EVENTS.default), "30"), str(tmp_path)
    )


def test_event_names_are_configurable_and_strict_mode_reports_missing_field(spark):
    event_names = EventNames("ProductPage", "PlacePage")
    views = [
        view("a", 1, event_name="ProductPage"),
        view("a", 2),
        view("a", None, event_name="PlacePage"),
    ]
    assert build_narratives(
        make_clicks_df(spark, views), 1, event_names
    ).first().narrative == ["t1"]
    with pytest.raises(DataError, match="PlacePage lacks its location_type"):
        build_narratives(make_clicks_df(spark, views), 1, event_names, strict=True)


def test_rejecting_many_sessions_does_not_shuffle_full_log(spark, tmp_path, set_limits):
    set_limits({BROADCAST_BYTES: 1000, SEGMENT_EVENTS: 25})
    short_session_views = [
        view(f"v{visitor}", item_id, minute)
        for visitor in range(50)
        for minute, item_id in enumerate([None] + [7] * 9)
    ]
    valid_views = [
        view(visitor, 3, minute)
        for visitor, length in [("long", 20), ("cut", 30)]
        for minute in range(length)
    ]
    invalid_session_views = [
        click | {"session_id": "s2"}
        for click in [*valid_views, view("long", None), view("cut", None)]
    ]
    log_path = write_log(
        tmp_path / "log.parquet",
        short_session_views + valid_views + invalid_session_views,
    )
    results = []
    shuffles = capture_shuffles(
        spark,
        lambda: results.extend(
            tokenize_with_validation(spark, log_path, str(tmp_path / "out"))
        ),
    )
    assert 0 < max(count for _, count in shuffles) < len(short_session_views) / 2
    assert (
        collect_by_session(merge_segments(results[0], "narrative"))
        == reference_narratives(valid_views)
        and results[1].count() == 52
    )
