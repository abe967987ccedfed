"""Tests that training jobs avoid recomputation, skip unused items and overlap other work with training."""

import threading
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from clickembed.models import skipgram_training
from clickembed.models.skipgram import SkipGramSettings
from clickembed.operators.splits import Split, get_test_clicks, split_clicks
from clickembed.plans.datasets import (
    DatasetPaths,
    PreparationSettings,
    load_clicks,
    prepare_datasets,
)
from clickembed.sources.staging import materialise, stage
from tests.builders import (
    make_clicks_df,
    make_content_df,
    make_messy_views,
    view,
    make_vocabulary,
    write_log,
)
from tests.spying import capture_shuffles

MAY_DATE_RANGE = "2024-05-01", "2024-05-31"
PREPARATION_SETTINGS = PreparationSettings(
    min_visitors=2, min_tokens=2, split=Split(test_ratio=0.5)
)
SKIPGRAM_SETTINGS = SkipGramSettings(width=4, min_occurrences=1, blocks=1)
VIEWED_ITEM_IDS = set(range(1, 31))
TIMEOUT_SECONDS = 120


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    views = [
        view(f"v{visitor}", 1 + (visitor + minute) % 30, minute)
        for visitor in range(30)
        for minute in range(12)
    ]
    return write_log(tmp_path_factory.mktemp("log") / "views.parquet", views)


@pytest.fixture(scope="module")
def datasets(spark, log, tmp_path_factory):
    return prepare_datasets(
        spark,
        *MAY_DATE_RANGE,
        log,
        DatasetPaths.under(str(tmp_path_factory.mktemp("sets"))),
        PREPARATION_SETTINGS,
    )[0]


@pytest.fixture(scope="module")
def catalog(spark):
    """Return a content catalog in which most items are never viewed."""
    return make_content_df(
        spark,
        [(item_id, [1.0, item_id % 7 / 7, item_id / 100]) for item_id in range(1, 100)],
    )


def record_calls(monkeypatch, target: object, name: str, callback: Callable) -> list:
    """Patch a function to run ``callback`` on its arguments before each call; return the list that collects the callback results."""
    records, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: records.append(callback(*args)) or original(*args)
    )
    return records


def block_training_until_called(
    monkeypatch, plan: object, target: object, name: str
) -> list[bool]:
    """Block each ``plan.fit`` call until the named function is called, recording whether that happened before the timeout."""
    called = threading.Event()
    record_calls(monkeypatch, target, name, lambda *_: called.set())
    return record_calls(
        monkeypatch, plan, "fit", lambda *_: called.wait(TIMEOUT_SECONDS)
    )


def collect_item_keys(items_df, *_) -> set:
    return {row[0] for row in items_df.collect()}


def test_holdout_clicks_match_test_split_and_are_hashed_only_after_join(spark):
    clicks_df = materialise(make_clicks_df(spark, make_messy_views(400)))
    items = stage(clicks_df.select("item_id").filter("item_id % 5 != 0").distinct())
    holdout_df = get_test_clicks(clicks_df, items, PREPARATION_SETTINGS.split)
    expected = (
        split_clicks(clicks_df.filter("item_id % 5 != 0"), PREPARATION_SETTINGS.split)[
            1
        ]
        .select(holdout_df.columns)
        .collect()
    )
    assert expected and sorted(holdout_df.collect(), key=repr) == sorted(
        expected, key=repr
    )
    post_join_plan, pre_join_plan = (
        holdout_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .split("Join LeftSemi")
    )
    assert "md5" in post_join_plan and "md5" not in pre_join_plan


def test_preparation_shuffles_short_session_counts_only_once(spark, tmp_path):
    views = [view(f"v{i % 2}", 1, session_id=f"short-{i}") for i in range(500)]
    log_path = write_log(
        tmp_path / "views.parquet", [*views, view("v2", 1, 0), view("v2", 1, 1)]
    )
    paths = DatasetPaths.under(str(tmp_path / "sets"))
    run_stats = []
    shuffles = capture_shuffles(
        spark,
        lambda: run_stats.append(
            prepare_datasets(
                spark, *MAY_DATE_RANGE, log_path, paths, PREPARATION_SETTINGS
            )[1]
        ),
    )
    assert (run_stats[0].n_visitors, run_stats[0].n_all) == (3, 1)
    assert [count for _, count in shuffles if count >= 500] == [501]


@pytest.mark.parametrize(("n_cells", "is_kept"), [(300, True), (40, False)])
def test_only_dense_count_matrices_are_cached_between_iterations(n_cells, is_kept):
    rows, columns = np.divmod(
        np.random.default_rng(0).choice(20 * 30, n_cells, replace=False), 30
    )
    submatrix = skipgram_training._Submatrix(rows, columns, rows + 5, columns % 4)
    expected = np.zeros((2, 20, 30))
    expected[:, rows, columns] = rows + 5, columns % 4
    np.testing.assert_array_equal(
        submatrix.counts(), expected[:, submatrix.rows][:, :, submatrix.columns]
    )
    assert (submatrix.counts() is submatrix.counts()) == is_kept
