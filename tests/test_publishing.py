"""Tests for publishing versioned datasets atomically, in a one-off run or over a rolling window."""

from dataclasses import replace
from datetime import date

import pytest

from clickembed.limits import SEGMENT_EVENTS
from clickembed.operators.sessions import merge_segments
from clickembed.operators.splits import Split
from clickembed.plans import datasets
from clickembed.plans.datasets import Datasets, PreparationSettings, publish_datasets
from clickembed.plans.rolling import RollingDatasets
from clickembed.sources.narrative_lines import parse_lines, read_lines
from tests.builders import collect_by_session, make_messy_views, write_log

VIEWS = make_messy_views(400)
SETTINGS = PreparationSettings(
    min_visitors=11, min_tokens=2, split=Split(test_ratio=0.4)
)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def contents(published: Datasets) -> list:
    session_dfs = [
        merge_segments(published.narratives(name), "events")
        for name in ("all", "train", "test")
    ]
    return [
        sorted(published.vocabulary().collect()),
        *(collect_by_session(df, "events") for df in session_dfs),
    ]


def inject_crash_before_last_dataset(monkeypatch) -> None:
    def write_or_crash(narratives, path: str) -> int:
        if path.endswith("test"):
            raise SimulatedCrash
        return original_write(narratives, path)

    original_write = datasets.write_narratives
    monkeypatch.setattr(datasets, "write_narratives", write_or_crash)


def test_readers_see_previous_version_until_publish_completes(
    spark, tmp_path, monkeypatch
):
    log_path = write_log(tmp_path / "log.parquet", VIEWS)
    output_path = str(tmp_path / "sets")
    first_version, _ = publish_datasets(
        spark, "2024-05-02", "2024-05-03", log_path, output_path, SETTINGS
    )
    snapshot = contents(first_version)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_last_dataset(patch)
        publish_datasets(
            spark, "2024-05-01", "2024-05-04", log_path, output_path, SETTINGS
        )
    assert contents(Datasets.open(spark, output_path)) == snapshot

    second_version, _ = publish_datasets(
        spark, "2024-05-01", "2024-05-04", log_path, output_path, SETTINGS
    )
    assert (
        Datasets.open(spark, output_path) == second_version
        and contents(second_version)[0] != snapshot[0] == contents(first_version)[0]
    )


@pytest.mark.parametrize(
    "limits", [{}, {SEGMENT_EVENTS: 25}], ids=["whole", "segmented"]
)
def test_incremental_rolling_versions_match_full_recompute(
    spark, tmp_path, set_limits, limits
):
    rolling = RollingDatasets(spark, str(tmp_path / "rolling"))
    full_log_path = write_log(tmp_path / "log.parquet", VIEWS)
    recomputed = {
        end_date: publish_datasets(
            spark,
            date(2024, 5, end_date.day - 1),
            end_date,
            full_log_path,
            str(tmp_path / str(end_date)),
            SETTINGS,
        )[0]
        for end_date in (date(2024, 5, 2), date(2024, 5, 3), date(2024, 5, 4))
    }
    set_limits(limits)
    for end_date in recomputed:
        new_views = [
            click for click in VIEWS if max(click["date"], min(recomputed)) == end_date
        ]
        rolling.publish(
            end_date,
            2,
            write_log(tmp_path / f"{end_date}.parquet", new_views),
            SETTINGS,
        )

    expected = list(map(contents, recomputed.values()))
    assert [
        contents(rolling.open(end_date)) for end_date in rolling.end_dates()
    ] == expected and expected[0][0] != expected[1][0]
    assert sorted(path.name[-2:] for path in tmp_path.glob("rolling/delivery-*")) == [
        "03",
        "04",
    ]


def test_daily_publish_is_idempotent_across_crashes_and_reruns(
    spark, tmp_path, monkeypatch
):
    rolling = RollingDatasets(spark, str(tmp_path / "rolling"))
    log_path = write_log(tmp_path / "log.parquet", VIEWS)
    assert rolling.vocabulary_history().isEmpty()
    first_version = rolling.publish("2024-04-30", 3, log_path, SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_last_dataset(patch)
        rolling.publish("2024-05-02", 3, log_path, SETTINGS)
    assert rolling.open() == Datasets.open(
        spark, rolling.folder
    ) == first_version and not any(contents(first_version))

    second_version = rolling.publish("2024-05-02", 3, log_path, SETTINGS)
    assert (
        rolling.publish("2024-05-02", 3, "a log that is not read", SETTINGS)
        == second_version
        == rolling.open()
    )
    assert {row.end_date for row in rolling.vocabulary_history().collect()} == {
        date(2024, 5, 2)
    }
    with pytest.raises(ValueError, match="was published with"):
        rolling.publish("2024-05-02", 3, log_path, replace(SETTINGS, min_tokens=5))


def test_rolling_version_stores_clicks_once_and_compresses_narratives(spark, tmp_path):
    rolling = RollingDatasets(spark, str(tmp_path / "rolling"))
    log_path = write_log(tmp_path / "log.parquet", VIEWS)
    version = rolling.publish("2024-05-04", 4, log_path, SETTINGS)
    assert [path.name for path in tmp_path.glob("rolling/delivery-*/*")] == ["clicks"]
    lines_df = read_lines(spark, version.paths.all)
    stored_bytes = sum(
        path.stat().st_size
        for path in tmp_path.glob("rolling/sets-*/narratives/all/part-*")
    )
    assert 0 < 4 * stored_bytes < sum(len(row.line_text) for row in lines_df.collect())
    assert (
        parse_lines(lines_df).filter("status = 'ok'").count()
        == version.narratives().count()
    )
