from datetime import date

import pytest
from pyspark.sql import functions as F

from clickembed.functions.tokens import LOCATION_VIEW, location_token, token_item_id
from clickembed.limits import DISTINCT_ROWS
from clickembed.operators.clicks import clean_clicks, flatten_log
from clickembed.operators.popularity import count_item_visitors, filter_popular_clicks
from clickembed.operators.validation import DataError, compute_daily_log_quality
from clickembed.plans.audits import audit_events
from clickembed.plans.datasets import load_clicks
from clickembed.sources.event_logs import read_event_log
from clickembed.sources.schemas import LOCATION_LOG_SCHEMA
from clickembed.sources.staging import create_local_df
from tests.builders import make_clicks_df, location_view, view, write_log
from tests.comparison import assert_same_rows
from tests.spying import capture_shuffles

MINUTES_PER_DAY = 24 * 60
LEGACY_ITEM_LOG_SCHEMA = "referrer string, item_id bigint, user struct<session_id: string, visitor_id: string>, date date"


def test_date_range_is_inclusive_and_uses_date_column(spark, tmp_path):
    included_rows = [
        view("a", 1),
        view("a", 1),
        view("a", 2, MINUTES_PER_DAY),
        view(None, 3, None, event_name=None),
    ]
    included_rows += [view("a", 4, -MINUTES_PER_DAY, date=date(2024, 5, 1))]
    excluded_rows = [
        view("a", 5, -1),
        view("a", 6, 2 * MINUTES_PER_DAY),
        view("a", 7, date=None),
    ]
    excluded_rows += [view("a", item_id) for item_id in (0, -1, None)]
    clicks_df = load_clicks(
        spark,
        "2024-05-01",
        "2024-05-02",
        write_log(tmp_path / "log.parquet", included_rows + excluded_rows),
    )
    assert_same_rows([row.asDict() for row in clicks_df.collect()], included_rows)


def test_location_date_filter_is_opt_in(spark, tmp_path):
    items_df = read_event_log(spark, write_log(tmp_path / "items.parquet", []))
    rows = [
        location_view("a", "", 0),
        location_view("a", "POI", -1, 9 * MINUTES_PER_DAY),
    ]
    rows += [location_view("a", None, 6), location_view("a", "City", None)]
    locations_df = read_event_log(
        spark, write_log(tmp_path / "locations.parquet", rows, LOCATION_LOG_SCHEMA)
    )

    default_df = clean_clicks(items_df, "2024-05-01", "2024-05-02", locations_df)
    date_filtered_df = clean_clicks(
        items_df, "2024-05-01", "2024-05-02", locations_df, filter_location_dates=True
    )
    assert sorted(row.location_id for row in default_df.collect()) == [-1, 0]
    assert [row.location_id for row in date_filtered_df.collect()] == [0]
    assert (
        default_df.dtypes == clean_clicks(items_df, "2024-05-01", "2024-05-02").dtypes
    )


def test_different_file_schemas_are_merged_by_column_name(spark, tmp_path):
    legacy_path = write_log(
        tmp_path / "old.parquet",
        [view("a", 1, referrer="/home")],
        LEGACY_ITEM_LOG_SCHEMA,
    )
    current_path = write_log(tmp_path / "new.parquet", [view("b", 2)])
    merged_df = flatten_log(read_event_log(spark, [legacy_path, current_path])).select(
        "visitor_id", "locale_code", "referrer"
    )
    assert_same_rows(merged_df.collect(), [("a", None, "/home"), ("b", "en-US", None)])
    assert (
        load_clicks(spark, "2024-05-01", "2024-05-01", legacy_path).first().locale_code
        is None
    )


def test_item_token_parsing_and_location_token_formatting(spark):
    tokens = [
        "t42",
        "t-1",
        "t042",
        "t 42",
        "T42",
        "t",
        "t4.2",
        "city;l5",
        "t" + "9" * 30,
        None,
    ]
    tokens_df = create_local_df(spark, [(token,) for token in tokens], "token string")
    assert [
        row[0] for row in tokens_df.select(token_item_id(F.col("token"))).collect()
    ] == [42, -1] + [None] * 8
    assert (
        tokens_df.select(location_token(F.lit("RÉGION "), F.lit(5))).first()[0]
        == "région ;l5"
    )


def test_popularity_counts_exact_distinct_non_null_visitors(spark):
    views = [view(visitor, 1) for visitor in ("a", "a", "A", "", None)] + [
        view(None, 2),
        view("a", 3),
    ]
    clicks_df = make_clicks_df(spark, [*views, location_view("a", "City", 5)])
    assert_same_rows(
        count_item_visitors(clicks_df).collect(), [(1, 5, 3), (2, 1, 0), (3, 1, 1)]
    )
    popular_df = filter_popular_clicks(clicks_df, min_visitors=3).select(
        "item_id", "location_id", "n_visitors"
    )
    assert_same_rows(popular_df.collect(), [(1, None, 3)] * 5 + [(None, 5, None)])


def test_untokenizable_events_are_quarantined(spark, tmp_path):
    item_views = [
        view("a", 0),
        view("a", None),
        view("a", None, event_name=None),
        view("a", 1, event_name=LOCATION_VIEW),
    ]
    location_views = [
        location_view("a", "", 0),
        location_view("a", None, None),
        location_view("a", "City", None),
    ]
    log_paths = {
        "items": write_log(tmp_path / "items.parquet", item_views),
        "places": write_log(
            tmp_path / "places.parquet", location_views, LOCATION_LOG_SCHEMA
        ),
    }
    violations = [("items", "missing_item_id"), ("items", "missing_location_type")]
    violations += [
        ("places", "missing_location_type"),
        ("places", "missing_location_id"),
    ]

    report_df = audit_events(spark, log_paths, str(tmp_path / "aside")).select(
        "log_name", "verdict"
    )
    assert_same_rows(
        report_df.collect(),
        [*violations, ("items", "ok"), ("items", "ignored"), ("places", "ok")],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "aside")).select(report_df.columns).collect(),
        violations,
    )


def test_strict_audit_reports_missing_field(spark, tmp_path):
    log_paths = {
        "places": write_log(
            tmp_path / "log.parquet",
            [location_view("a", "City", None)],
            LOCATION_LOG_SCHEMA,
        )
    }
    with pytest.raises(DataError, match="lacks its location_id"):
        audit_events(spark, log_paths, str(tmp_path / "aside"), strict=True)


def test_duplicate_counting_scales_partitions_with_log_size(spark, set_limits):
    set_limits({DISTINCT_ROWS: 20})
    clicks_df = make_clicks_df(
        spark,
        [view("a", 1, minute % 150) for minute in range(200)]
        + [view("a", 1, None)] * 60,
    )
    report_rows = []
    shuffles = capture_shuffles(
        spark,
        lambda: report_rows.extend(compute_daily_log_quality(clicks_df).collect()),
    )
    assert [count for description, count in shuffles if ", 13)" in description] == [200]
    assert [(row.n_rows, row.n_no_time, row.n_repeats) for row in report_rows] == [
        (260, 60, 50 + 59)
    ]
