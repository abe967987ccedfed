import math

import pytest

from clickembed.operators.content import (
    validate_vectors,
    get_nonzero_vectors,
    content_matrix,
    deduplicate_item_vectors,
)
from clickembed.operators.validation import DataError
from clickembed.sources.content import read_content
from tests.builders import make_content_df, make_vocabulary
from tests.comparison import assert_same_rows

ROWS = [
    (1, [1.0, 9.0]),
    (1, [2.0, -1.0]),
    (1, [2.0, -3.0]),
    (1, [3.0, math.nan]),
    (2, [0.0, 0.0]),
    (2, None),
    (3, [1.0, None]),
    (4, [1.0, -math.inf]),
    (5, [1.0, 2.0, 3.0]),
    (6, []),
    (7, None),
    (None, [5.0, 5.0]),
]


def test_deduplication_keeps_max_valid_vector(spark):
    content_df = make_content_df(spark, ROWS)
    assert dict(deduplicate_item_vectors(content_df, width=2).collect()) == {
        1: [2.0, -1.0],
        2: [0.0, 0.0],
    }
    assert dict(get_nonzero_vectors(content_df, width=2).collect()) == {1: [2.0, -1.0]}


def test_content_matrix_has_one_row_per_vocabulary_index(spark):
    make_content_df(spark, ROWS).drop("item_token").createOrReplaceTempView(
        "catalog_vectors"
    )
    matrix = content_matrix(
        read_content(spark, "catalog_vectors"),
        make_vocabulary(spark, [1, 2, 3]),
        width=2,
    )
    zeros = [0.0, 0.0]
    expected = [
        (0, None, False, zeros),
        (1, "t1", True, [2.0, -1.0]),
        (2, "t2", True, zeros),
        (3, "t3", False, zeros),
    ]
    assert_same_rows(matrix.frame.collect(), expected)


def test_validation_reports_status_for_each_defect(spark):
    report_df = validate_vectors(
        make_content_df(spark, ROWS),
        make_vocabulary(spark, [2, 7, 8]).frame,
        width=2,
        strict=True,
    )
    expected_statuses = [
        "duplicate",
        "ok",
        "bad_value",
        "bad_value",
        "wrong_width",
        "wrong_width",
        "missing",
        "missing",
    ]
    assert [row.status for row in sorted(report_df.collect())] == expected_statuses


def test_strict_mode_rejects_vocabulary_item_with_invalid_vector(spark):
    with pytest.raises(DataError, match="t5 is unusable: wrong_width"):
        validate_vectors(
            make_content_df(spark, ROWS),
            make_vocabulary(spark, [2, 5]).frame,
            width=2,
            strict=True,
        )
