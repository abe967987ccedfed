import time
from pathlib import Path

import pytest

from clickembed.sources.staging import short_lived_shuffles, stage


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_staged_result_is_readable_after_shuffle_cleanup(spark):
    initial_files = list_shuffle_files(spark)
    with short_lived_shuffles(spark):
        staged = stage(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files

    repartitioned_df = staged.frame.repartition(2)
    assert (
        sorted(row.id for row in repartitioned_df.collect()) == list(range(1000))
        and staged.rows == 1000
    )
    assert list_shuffle_files(spark) - initial_files


def test_shuffle_cleanup_config_is_restored_after_exception(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(KeyError), short_lived_shuffles(spark):
        raise KeyError
    assert spark.conf.get(config_key) == "false"
