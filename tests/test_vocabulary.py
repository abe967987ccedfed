import pytest

from clickembed.operators.validation import DataError
from clickembed.operators.vocabulary import (
    build_vocabulary,
    stage_and_validate_vocabulary,
    compare_vocabularies,
)
from clickembed.plans.vocabularies import merge_into_vocabulary
from clickembed.sources.datasets import read_vocabulary, write_vocabulary
from clickembed.sources.schemas import VOCABULARY_SCHEMA
from clickembed.sources.staging import create_local_df
from tests.builders import make_clicks_df, view, make_vocabulary
from tests.comparison import assert_same_rows


def test_items_are_indexed_in_numeric_id_order(spark):
    clicks = make_clicks_df(
        spark, [view("a", item_id) for item_id in (10, 2, None, 10**10, 2)]
    )
    assert dict(build_vocabulary(clicks).collect()) == {
        "t2": 1,
        "t10": 2,
        "t10000000000": 3,
    }


def test_empty_vocabulary_overwrites_existing_vocabulary(spark, tmp_path):
    write_vocabulary(make_vocabulary(spark, [1, 2]).frame, str(tmp_path))
    assert (
        write_vocabulary(build_vocabulary(make_clicks_df(spark, [])), str(tmp_path))
        == 0
    )
    assert (
        stage_and_validate_vocabulary(read_vocabulary(spark, str(tmp_path))).rows == 0
    )


@pytest.mark.parametrize("indices", [[0, 1, 2], [1, 2, 4], [1, 3, 3]])
def test_rejects_index_gaps_and_duplicates(spark, indices):
    with pytest.raises(DataError, match="exactly 1..3"):
        stage_and_validate_vocabulary(
            create_local_df(
                spark, list(zip(["t1", "t2", "t3"], indices)), VOCABULARY_SCHEMA
            )
        )


@pytest.mark.parametrize(
    ("tokens", "indices"),
    [
        (["t1", "t2", "t3", "t4"], [1, 1, 4, 4]),
        (["t1", "t1"], [1, 2]),
        (["t1", None], [1, 2]),
        (["t1"], [None]),
    ],
)
def test_rejects_nulls_and_duplicates_that_preserve_index_sum(spark, tokens, indices):
    with pytest.raises(DataError):
        stage_and_validate_vocabulary(
            create_local_df(spark, list(zip(tokens, indices)), VOCABULARY_SCHEMA)
        )


def test_merge_preserves_indices_and_is_idempotent(spark, tmp_path):
    write_vocabulary(make_vocabulary(spark, [5, 9]).frame, str(tmp_path))
    # Simulate partial output left by an interrupted merge.
    (tmp_path / "added-after-2").mkdir()
    (tmp_path / "added-after-2" / "part-0.json").write_text(
        '{"item_token":"t77","item_index":4}\n'
    )
    clicks = make_clicks_df(
        spark,
        [view(visitor, item) for visitor in "ab" for item in (10, 9, 2)]
        + [view("a", 3)],
    )

    for _ in range(2):
        merged_df = merge_into_vocabulary(str(tmp_path), clicks, min_visitors=2)
        assert_same_rows(
            merged_df.collect(), [("t5", 1), ("t9", 2), ("t2", 3), ("t10", 4)]
        )


def test_drift_statuses(spark):
    drift_df = compare_vocabularies(
        make_vocabulary(spark, [1, 2, 3]).frame, make_vocabulary(spark, [1, 3, 4]).frame
    )
    expected = [
        ("t1", 1, 1, "same"),
        ("t2", 2, None, "dropped"),
        ("t3", 3, 2, "moved"),
        ("t4", None, 3, "added"),
    ]
    assert_same_rows(drift_df.collect(), expected)
