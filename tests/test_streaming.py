"""Test streaming queries by replaying the log in three micro-batches, newest dates first, with a restart in between."""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest

from clickembed.limits import BROADCAST_BYTES, SEGMENT_EVENTS, TILE_BYTES
from clickembed.models.autoencoder.loading import autoencoder_from_checkpoint
from clickembed.models.autoencoder.network import LayerWidths
from clickembed.sources.schemas import LOCATION_LOG_SCHEMA
from clickembed.streaming.clicks import ingest_clicks, read_clicks
from clickembed.streaming.coverage import get_coverage_table, track_coverage
from clickembed.streaming.popularity import read_popular_items, track_popular_items
from clickembed.streaming.runtime import StreamOptions, read_click_stream
from clickembed.streaming.sessions import (
    embed_sessions,
    grow_narratives,
    get_narratives_table,
    get_session_embeddings_table,
)
from tests import builders
from tests.comparison import assert_same_rows
from tests.dense_autoencoder import DenseAutoencoder
from tests.spying import capture_shuffles

VIEWS = sorted(
    builders.make_messy_views(300), key=lambda click: click["date"], reverse=True
)


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"), max_files_per_batch=1)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def replay(spark, tmp_path, options) -> Callable:
    def run(start_query: Callable) -> None:
        def process_available() -> None:
            start_query(
                read_click_stream(
                    spark, str(tmp_path / "log"), "2024-05-01", "2024-05-31", options
                )
            ).awaitTermination()

        builders.write_log(tmp_path / "log/0.parquet", VIEWS[:150])
        builders.write_log(tmp_path / "log/1.parquet", VIEWS[150:280])
        process_available()
        # Simulate a crash after the last batch is written to the sink but before it is committed to the checkpoint.
        for name in ("1", ".1.crc", "1.crc"):
            (tmp_path / "checkpoint/commits" / name).unlink(missing_ok=name != "1")
        builders.write_log(tmp_path / "log/2.parquet", VIEWS[280:])
        process_available()

    return run


def test_clicks_are_ingested_exactly_once(spark, tmp_path, replay, table, options):
    locations = [builders.location_view("a", "City", 5) | {"date": None}]
    builders.write_log(
        tmp_path / "places/0.parquet",
        [*locations, builders.location_view("a", None, 6)],
        LOCATION_LOG_SCHEMA,
    )
    replay(
        lambda _: ingest_clicks(
            spark, str(tmp_path / "log"), str(tmp_path / "places"), table, options
        )
    )
    assert_same_rows(
        [row.asDict() for row in read_clicks(spark, table).collect()], VIEWS + locations
    )


def test_late_events_update_the_date_an_item_became_popular(
    spark, replay, table, options
):
    replay(lambda clicks: track_popular_items(clicks, table, options, min_visitors=8))
    first_dates = {}
    for click in VIEWS:
        if click["visitor_id"] is not None:
            first_dates.setdefault(click["item_id"], {})[click["visitor_id"]] = click[
                "date"
            ]
    expected = [
        (item, len(dates), sorted(dates.values())[7])
        for item, dates in first_dates.items()
        if len(dates) >= 8
    ]
    assert_same_rows(read_popular_items(spark, table).collect(), expected)


@pytest.mark.parametrize(
    "limits", [{}, {SEGMENT_EVENTS: 30}], ids=["whole", "segmented"]
)
def test_late_views_are_merged_in_order_into_existing_session_row(
    spark, replay, table, options, set_limits, limits
):
    set_limits(limits)
    replay(lambda clicks: grow_narratives(clicks, table, options, min_tokens=8))
    assert builders.collect_by_session(
        get_narratives_table(spark, table).read()
    ) == builders.reference_narratives(VIEWS, min_tokens=8)


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES: 0}], ids=["broadcast", "salted"]
)
def test_coverage_counts_each_timestamped_click_once(
    spark, replay, table, options, set_limits, limits
):
    set_limits(limits)
    replay(
        lambda clicks: track_coverage(
            clicks, builders.make_vocabulary(spark, [2, 3]), table, options
        )
    )
    in_vocab = Counter(
        click["item_id"] in (2, 3) for click in VIEWS if click["timestamp"]
    )
    expected = (
        builders.MAY_1,
        in_vocab.total(),
        in_vocab[False],
        in_vocab[False] / in_vocab.total(),
    )
    assert get_coverage_table(spark, table).read().collect() == [expected]


def test_embeddings_are_updated_when_sessions_change(spark, replay, table, options):
    content = np.array([[0, 0], [1, 2], [-1, 0.5], [3, 1]])
    reference = DenseAutoencoder.random(
        LayerWidths(content=2, item=3, hidden=5, latent=2), content
    )
    catalog = builders.make_content_df(spark, enumerate(content.tolist()))
    model = autoencoder_from_checkpoint(
        reference.checkpoint(spark), builders.make_vocabulary(spark, [1, 2, 3]), catalog
    )
    replay(lambda clicks: embed_sessions(clicks, model, table, options, min_tokens=4))

    sessions = builders.reference_narratives(
        [click for click in VIEWS if click["item_id"] <= 3], min_tokens=4
    )
    means = reference.forward(
        [sorted({int(token[1:]) for token in tokens}) for tokens in sessions.values()]
    )["mu"]
    expected = [
        (*key, len(tokens), mu)
        for (key, tokens), mu in zip(sessions.items(), means.tolist())
    ]
    assert_same_rows(
        get_session_embeddings_table(spark, table).read().collect(), expected
    )


def test_short_sessions_are_not_looked_up_again_after_merge(
    spark, tmp_path, table, options
):
    views = [builders.view(f"v{visitor}", 1) for visitor in range(1000)] + [
        builders.view("v0", 2, 5)
    ]
    builders.write_log(tmp_path / "log/0.parquet", views)
    clicks = read_click_stream(
        spark, str(tmp_path / "log"), "2024-05-01", "2024-05-31", options
    )
    shuffles = capture_shuffles(
        spark,
        lambda: grow_narratives(
            clicks, table, options, min_tokens=2
        ).awaitTermination(),
    )
    assert 0 < sum(count for _, count in shuffles) < 3100
    assert list(
        builders.collect_by_session(get_narratives_table(spark, table).read()).values()
    ) == [["t1", "t2"]]


@pytest.mark.parametrize(
    ("task_bytes", "n_files"),
    [("100b", range(9, 100)), ("64m", [1])],
    ids=["large", "small"],
)
def test_ingestion_task_count_scales_with_batch_size(
    spark, tmp_path, table, options, configure, set_limits, task_bytes, n_files
):
    set_limits({TILE_BYTES: 4000})
    size_configs = "advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"
    configure({f"spark.sql.adaptive.{name}": task_bytes for name in size_configs})
    item_log = builders.write_log(
        tmp_path / "log.parquet",
        [builders.view("a", 1, minute) for minute in range(1400)],
    )
    location_log = builders.write_log(
        tmp_path / "places.parquet", [], LOCATION_LOG_SCHEMA
    )
    ingest_clicks(spark, item_log, location_log, table, options).awaitTermination()
    assert (
        len(read_clicks(spark, table).inputFiles()) in n_files
        and read_clicks(spark, table).count() == 1400
    )
