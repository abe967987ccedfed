import random
import re

import numpy as np
import pytest

from clickembed.limits import BROADCAST_BYTES
from clickembed.llm import queries
from clickembed.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)
from clickembed.sources.staging import create_local_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_random_words,
    make_edge_case_rows,
    get_executed_plan,
    replace_random_words,
)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def brute_force_overlaps(text: str, items: list[tuple]) -> list[tuple]:
    words = np.array(re.findall(r"[^\W_]+", text.lower()), object)
    overlaps = set()
    for item_id, item in items:
        item = np.array(re.findall(r"[^\W_]+", (item or "").lower()), object)
        width, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
        )
        if not width or len(words) < width:
            continue
        mismatches = words[:, None] != item
        n_rows, n_columns = len(words) - width + 1, len(item) - width + 1
        distances = sum(
            mismatches[i : i + n_rows, i : i + n_columns].astype(int)
            for i in range(width)
        )
        spans = []
        for start in np.flatnonzero((distances <= max_mismatches).any(axis=1)).tolist():
            span_start = spans.pop()[0] if spans and start < spans[-1][1] else start
            spans.append((span_start, start + width))
        overlaps |= {
            (span_start, span_end - span_start, item_id)
            for span_start, span_end in spans
        }
    return sorted(overlaps, key=repr)


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 30_000, 0])
def test_overlaps_match_brute_force(spark, set_limits, broadcast_bytes):
    set_limits({BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(3)
    passages = [
        make_random_words(rng, length)
        for length in (1, 3, 5, 7, 8, 12, 13, 14, 20, 30, 45, 60, 60)
    ]
    passages += [["la"] * 20, passages[7][:25] + make_random_words(rng, 9)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [items[6], (None, items[5][1]), (50, None), (51, "")]
    rows = []
    for doc_id in range(400):
        passage = rng.choice(passages)
        passage = replace_random_words(rng, passage, rng.randint(0, len(passage) // 4))[
            rng.choice([0, 0, 1, 9]) :
        ]
        passage_text = rng.choice([" ", ", ", "\n", "” – “"]).join(
            rng.choice([str.upper, str])(word) for word in passage
        )
        padding = [
            " ".join(make_random_words(rng, rng.choice([0, 0, 20]))) for _ in range(2)
        ]
        rows.append((doc_id, f" {passage_text} ".join(padding)))

    marked = mark_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(marked) == 400 and 100 < sum(row.contaminated for row in marked) < 350
    for row in marked:
        assert sorted(map(tuple, row.overlaps), key=repr) == brute_force_overlaps(
            row.text, items
        )
        assert row.contaminated == any(overlap.n_words >= 5 for overlap in row.overlaps)


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 1000])
def test_detects_overlap_at_end_of_long_text_and_keeps_edge_case_rows(
    spark, set_limits, broadcast_bytes
):
    set_limits({BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(4)
    edge_rows = make_edge_case_rows(rng)
    passage = " ".join(make_random_words(rng, 20))
    docs = documents(spark, [*edge_rows, (1, f"{edge_rows[3][1]} {passage}")])
    items = make_benchmark_df(spark, [(1, passage)])
    clean_df = drop_contaminated(docs.withColumnRenamed("kept", "contaminated"), items)
    assert sorted(map(repr, edge_rows)) == sorted(
        repr((row.doc_id, row.text)) for row in clean_df.collect()
    )
    assert dict(clean_df.dtypes)["contaminated"] == "string"
    assert_extra_columns_preserved(
        mark_contamination(docs.withColumnRenamed("kept", "Overlaps"), items), "kept"
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a " * 30)])
    items = make_benchmark_df(spark, [(1, "a " * 30)])
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 1
    assert mark_contamination(documents(spark, []), items).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111",))


def test_report_flags_every_verbatim_match_without_shuffling_documents(
    spark, larger_data_dir
):
    report = queries.benchmark_overlaps(spark, larger_data_dir)
    assert "Exchange" not in get_executed_plan(report)
    items = [
        row.text for row in queries.read(spark, larger_data_dir, "benchmark").collect()
    ]
    rows = report.join(
        queries.read(spark, larger_data_dir, "documents"), "doc_id"
    ).collect()
    verbatim_matches = [row for row in rows if any(item in row.text for item in items)]
    assert verbatim_matches and all(row.contaminated for row in verbatim_matches)
    assert all(
        brute_force_overlaps(row.text, list(enumerate(items)))
        for row in rows
        if row.contaminated
    )
