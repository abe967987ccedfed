"""Test ranked search against exhaustive SQL scoring on the provided corpus and synthetic corpora."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickembed.limits import BROADCAST_BYTES, TILE_BYTES
from clickembed.llm import postings, queries, search
from clickembed.llm.search import Bm25, LexicalIndex
from clickembed.sources.staging import create_local_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

QUERY_SCHEMA = "item_id long, text string"


def make_edge_case_corpus(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    duplicate_text = make_prose(rng, 30)
    long_query = make_prose(rng, 400)
    doc_rows = [(doc_id, make_prose(rng, rng.randint(1, 300))) for doc_id in range(400)]
    doc_rows += [(doc_id, duplicate_text) for doc_id in range(2000, 1900, -1)]
    doc_rows += [
        (3000, "Kelvin Kelvin É é x_y " * 150_000),
        (3001, long_query[-300:]),
        (None, duplicate_text),
        *make_edge_case_rows(rng),
    ]
    query_rows = [(item_id, make_prose(rng, 20)) for item_id in range(20)]
    query_rows += [
        (20, duplicate_text),
        (20, duplicate_text),
        (21, long_query),
        (22, "KELVIN É É y"),
        (23, None),
        (24, "?"),
        (25, "unseen"),
    ]
    return doc_rows, [
        *query_rows,
        (26, "one"),
        (26, "😀"),
        (None, "word"),
        (27, "z" * 300_000),
    ]


def test_report_matches_exhaustive_scoring(spark, larger_data_dir):
    assert_matches_sql(
        queries.lexical_search(spark, larger_data_dir),
        queries.BEST_MATCHES_SQL,
        larger_data_dir,
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES: 0, TILE_BYTES: 100_000}],
    ids=["broadcast", "in blocks"],
)
def test_handles_edge_case_rows_ties_and_long_queries_across_segments(
    spark, tmp_path, set_limits, monkeypatch, limits
):
    set_limits(limits)
    monkeypatch.setattr(postings, "SEGMENT_DOCUMENTS", 1)
    doc_rows, query_rows = make_edge_case_corpus(random.Random(0))
    docs = documents(spark, doc_rows)
    query_df = documents(spark, query_rows).withColumnRenamed("doc_id", "item_id")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    query_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    index = LexicalIndex.build(docs)
    assert index.n_segments > 3
    assert_matches_sql(index.search(query_df), queries.BEST_MATCHES_SQL, str(tmp_path))


def test_separately_built_indexes_match_single_index(spark, tmp_path):
    rng = random.Random(1)
    docs = create_local_df(
        spark,
        [(f"d{i}", make_prose(rng, 50)) for i in range(100)],
        "doc_id string, text string",
    )
    query_df = create_local_df(
        spark, [(item_id, make_prose(rng, 10)) for item_id in range(5)], QUERY_SCHEMA
    )
    for name, condition in {"old": "doc_id < 'd3'", "new": "doc_id >= 'd3'"}.items():
        LexicalIndex.build(docs.filter(condition), str(tmp_path / name))
    merged_hits = (
        LexicalIndex.load(spark, str(tmp_path / "old"), str(tmp_path / "new"))
        .search(query_df, k=3)
        .collect()
    )
    assert len(merged_hits) == 15
    assert_same_rows(
        merged_hits, LexicalIndex.build(docs).search(query_df, k=3).collect()
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, asked):
    assert (
        LexicalIndex.build(documents(spark, rows))
        .search(create_local_df(spark, asked, QUERY_SCHEMA))
        .collect()
        == []
    )


def test_prunes_groups_whose_masks_cannot_reach_top_k(monkeypatch):
    texts = ["common rare"] * 10 + ["common other"] * 5000
    segments = postings.invert(
        [pa.record_batch({"id": np.arange(len(texts)), "text": texts})]
    )
    query = pa.table(
        {"item_id": [0], "terms": [["rare", "common"]], "weights": [[6000, 1]]}
    )
    scored = []
    original_matrix = postings.Postings.matrix
    monkeypatch.setattr(
        postings.Postings,
        "matrix",
        lambda *args: scored.extend(args[-1]) or original_matrix(*args),
    )

    (hits,) = search._search_segments(
        segments, query, 10, Bm25(), (len(texts), 2 * len(texts))
    )
    assert hits["doc_id"].to_pylist() == list(range(10)) and len(scored) < 100


def test_long_query_masks_cover_all_terms(monkeypatch):
    terms = [f"w{i}" for i in range(300)]
    texts = [" ".join(terms[200:220])] * 10 + terms * 10
    segments = postings.invert(
        [pa.record_batch({"id": np.arange(len(texts)), "text": texts})]
    )
    query = pa.table(
        {"item_id": [0], "terms": [terms], "weights": [list(range(2000, 1700, -1))]}
    )
    scored = []
    original_matrix = postings.Postings.matrix
    monkeypatch.setattr(
        postings.Postings,
        "matrix",
        lambda *args: scored.extend(args[-1]) or original_matrix(*args),
    )

    (hits,) = search._search_segments(segments, query, 10, Bm25(), (len(texts), 3200))
    assert hits["doc_id"].to_pylist() == list(range(10)) and len(scored) < 100
