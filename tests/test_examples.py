import pytest
from pyspark.sql import functions as F

from clickembed.limits import BROADCAST_BYTES, HOT_KEY_ROWS, MODEL_BYTES
from clickembed.operators.examples import (
    to_dense_multi_hot,
    index_narratives,
    encode_multi_hot,
)
from clickembed.operators.pooling import mean_pool_vectors
from clickembed.operators.validation import DataError
from clickembed.plans.audits import load_examples
from clickembed.sources.narrative_lines import parse_lines, read_lines
from clickembed.sources.staging import compute_stats, create_local_df
from tests.builders import make_vocabulary
from tests.comparison import assert_same_rows
from tests.spying import capture_shuffles

NARRATIVES = [
    (1, ["t10", "t2", "t10"]),
    (2, ["city;l5", "t2", None, "T2"]),
    (3, []),
    (4, ["t2 "]),
]
parametrize_strategies = pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES: -1, MODEL_BYTES: -1, HOT_KEY_ROWS: 1}],
    ids=["broadcast", "join"],
)

# Synthetic JSON lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    '{"narrative":["t2"]}': "ok",
    ' {"extra":{"narrative":1},"narrative":[],"events":null,"platform":null}\t': "ok",
    '{"narrative":[null],"events":[null,{}]}': "ok",
    "": "blank",
    " \t ": "blank",
    "{}": "malformed",
    "null": "malformed",
    '{"narrative":null}': "malformed",
    '{"Narrative":["t2"]}': "malformed",
    '{"narrative":"t2 t3"}': "malformed",
    '{"narrative":["t2"': "malformed",
    '{"narrative":["t2"]} trailing': "malformed",
    '{"narrative":["t2"]},{"narrative":["t2"]}': "malformed",
    '{"narrative":["t2"]}]}': "malformed",
    '[{"narrative":["t2"]}]': "malformed",
    '{"narrative":["t2"]}],"x":[1': "malformed",
    '{"narrative":["t2"]},"x":1': "malformed",
    '{"narrative":["t2"]}],"closed":true} junk': "malformed",
    '1],"value":{"narrative":["t2"]},"seal":"guess"} junk': "malformed",
    '1],"value":{"narrative":["t2"]},"x":{"y":[1': "malformed",
    "{'narrative':['t2']}": "malformed",
    '{"narrative":[2]}': "malformed",
    '{"narrative":[["t2"]]}': "malformed",
    '{"narrative":[],"visitor_id":7}': "malformed",
    '{"narrative":[],"events":{"item_id":2}}': "malformed",
    '{"narrative":[],"events":[{"item_id":"2"}]}': "malformed",
    '{"narrative":[],"events":[{"event_name":true}]}': "malformed",
}


@pytest.fixture
def narratives(spark):
    return create_local_df(spark, NARRATIVES, "id int, narrative array<string>")


@parametrize_strategies
def test_indexing_preserves_order_and_duplicates(spark, narratives, set_limits, limits):
    set_limits(limits)
    indexed_df = index_narratives(narratives, make_vocabulary(spark, [2, 10])).drop(
        "narrative"
    )
    expected = [
        (1, [2, 1, 2], []),
        (2, [1], ["city;l5", None, "T2"]),
        (3, [], []),
        (4, [], ["t2 "]),
    ]
    assert_same_rows(indexed_df.collect(), expected)
    unknown_tokens_df = index_narratives(narratives, make_vocabulary(spark, [])).select(
        "id", "unknown_tokens"
    )
    assert_same_rows(unknown_tokens_df.collect(), NARRATIVES)


def test_strict_indexing_reports_unknown_token(spark, narratives):
    with pytest.raises(DataError, match="'t2 ' is not in the vocabulary"):
        index_narratives(
            narratives.filter("id <> 2"), make_vocabulary(spark, [2, 10]), strict=True
        )


def test_multi_hot_ignores_order_and_duplicates(spark, narratives):
    examples_df = encode_multi_hot(narratives, make_vocabulary(spark, [2, 5, 10]))
    dense_df = examples_df.withColumn(
        "dense", to_dense_multi_hot(F.col("active"), 4)
    ).filter("id < 4")
    assert sorted(dense_df.collect()) == [
        (1, [1, 3], 3, [0, 1, 0, 1]),
        (2, [1], 1, [0, 1, 0, 0]),
        (3, [], None, [0] * 4),
    ]


@parametrize_strategies
def test_mean_pooling_treats_unknown_tokens_as_zero_vectors(
    spark, narratives, set_limits, limits
):
    set_limits(limits)
    vectors_df = create_local_df(
        spark,
        [("t2", [4.0, 0.0]), ("t10", [1.0, 3.0])],
        "id string, vector array<float>",
    )
    pooled_df = mean_pool_vectors(
        narratives, "narrative", compute_stats(vectors_df), 2
    ).drop("narrative")
    assert sorted(pooled_df.collect()) == [
        (1, 3, 3, [2, 2]),
        (2, 4, 1, [1, 0]),
        (3, 0, 0, [0, 0]),
        (4, 1, 0, [0, 0]),
    ]
    unmatched_df = mean_pool_vectors(
        narratives, "narrative", compute_stats(vectors_df.limit(0)), 2
    )
    assert [row.embedding for row in unmatched_df.collect()] == [[0, 0]] * 4


def test_valid_line_requires_single_json_object_matching_schema(spark):
    rows = [(text, "part.json.1", text) for text in EXPECTED_STATUS_BY_LINE] + [
        ("marker", "part.JSON", "{}")
    ]
    parsed_rows = parse_lines(
        create_local_df(spark, rows, "text string, file_path string, line_text string")
    ).collect()
    assert {row.text: row.status for row in parsed_rows} == EXPECTED_STATUS_BY_LINE
    assert all((row.narrative is None) == (row.status != "ok") for row in parsed_rows)


def test_valid_lines_are_parsed(spark):
    text = r'{"narrative":["région;l3",null],"visitor_id":"","platform":null,"events":[{"item_id":2}]}'
    row = parse_lines(
        create_local_df(spark, [("a.json", text)], "file_path string, line_text string")
    ).first()
    assert (row.narrative, row.visitor_id, row.platform) == (
        ["région;l3", None],
        "",
        None,
    )
    assert row.events == [(2, None, None, None)]


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    (tmp_path / "in/train").mkdir(parents=True)
    raw_lines = [
        '{"narrative":["t10","t2","t10"]}',
        '{"narrative":["t2","t3"]}',
        '{"narrative":[]}',
        " ",
        "{",
    ]
    (tmp_path / "in/train/part-0.json").write_text("\n".join(raw_lines))
    (tmp_path / "in/train/part-1.tmp").write_text(raw_lines[0])
    lines_df = read_lines(spark, str(tmp_path / "in"))
    vocabulary = make_vocabulary(spark, [2, 10])

    examples_df, rejected_df = load_examples(
        lines_df, vocabulary, str(tmp_path / "out")
    )
    assert examples_df.select("width", "active").collect() == [(3, [1, 2])]
    assert {row.refusal for row in rejected_df.collect()} == {
        "blank",
        "empty_narrative",
        "malformed",
        "unknown_token",
    }
    with pytest.raises(DataError, match="'t3'"):
        load_examples(lines_df, vocabulary, str(tmp_path / "out"), strict=True)


@pytest.mark.parametrize("n_rare", [5, 200], ids=["few are used", "a long tail"])
def test_large_catalog_vectors_are_not_shuffled_per_token_occurrence(
    spark, set_limits, n_rare
):
    set_limits({MODEL_BYTES: 2000})
    vectors = compute_stats(
        spark.range(300).selectExpr("id", "array(float(id), 1F) AS vector")
    )
    tokens_df = spark.range(200).selectExpr(
        "id AS row", f"array_append(array_repeat(250L, 49), id % {n_rare}) AS tokens"
    )
    pooled_rows = []
    shuffles = capture_shuffles(
        spark,
        lambda: pooled_rows.extend(
            mean_pool_vectors(tokens_df, "tokens", vectors, 2).drop("tokens").collect()
        ),
    )
    assert 0 < max(count for _, count in shuffles) <= 300
    assert_same_rows(
        pooled_rows,
        [
            (row_id, 50, 50, [(49 * 250 + row_id % n_rare) / 50, 1.0])
            for row_id in range(200)
        ],
    )
