import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clickembed.limits import BROADCAST_BYTES
from clickembed.llm import near_duplicates, queries
from clickembed.llm.components import connected_components
from clickembed.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)
from clickembed.llm.overlap_bounds import group_by_prefix_filter, mark_probe_members
from clickembed.sources.staging import create_local_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_random_words,
    make_edge_case_rows,
    replace_random_words,
    words_of,
)


def shingles(text: str | None) -> set:
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_component_roots(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def assert_equals_brute_force(marked_rows, rows, threshold_percent):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    roots = brute_force_component_roots(
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_percent * len(x | y)
    )
    expected = [
        (doc_id, len(shingle_set), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, shingle_set in sets
    ]
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in marked_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_near_duplicate_clusters(rng):
    """Generate variants of one text (many just below the threshold), a chain of successive edits, and duplicates."""
    base_words = make_random_words(rng, 150)
    chain = [make_random_words(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        base_words,
        *[replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(150)],
        *chain,
    ]
    texts = [
        " ".join(words)
        for words in [*texts, *[make_random_words(rng, 30) for _ in range(20)]]
    ]
    texts += ["Two words", "two\nWORDS", "two words more", "É", "é"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("block_weight", "broadcast_bytes"),
    [(near_duplicates.BLOCK_WEIGHT, 1 << 26), (12_000, 0)],
)
def test_components_match_brute_force(spark, set_limits, block_weight, broadcast_bytes):
    set_limits({BROADCAST_BYTES: broadcast_bytes})
    rows = make_near_duplicate_clusters(random.Random(7))
    marked = mark_near_duplicates(
        documents(spark, rows), MinHash(0.85), block_weight=block_weight
    )
    assert_equals_brute_force(marked.collect(), rows, 85)


def test_deduplicates_large_cluster_without_block_pairs(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_block_pairs")
    rng = random.Random(8)
    base_words = make_random_words(rng, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, base_words, 1)))
        for doc_id in range(1500)
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows), block_weight=50_000)
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]


def test_distinguishes_templated_pages_without_block_pairs(spark, monkeypatch):
    captured_inputs = []
    block_pairs = near_duplicates._block_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_block_pairs",
        lambda df: captured_inputs.append(df) or block_pairs(df),
    )
    rng = random.Random(11)
    template = make_random_words(rng, 150)
    pages = [
        " ".join(template + make_random_words(rng, rng.randint(18, 24)))
        for _ in range(400)
    ]
    rows = list(enumerate(pages + [f"{page} again" for page in pages[:20]]))
    marked = mark_near_duplicates(
        documents(spark, rows), MinHash(0.85), block_weight=20_000
    )
    assert_equals_brute_force(marked.collect(), rows, 85)
    assert [df.count() for df in captured_inputs] == [0]


def test_block_pair_rows_grow_subquadratically_for_pages_with_shared_sections(
    spark, monkeypatch
):
    captured_outputs = []
    block_pairs = near_duplicates._block_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_block_pairs",
        lambda df: captured_outputs.append(block_pairs(df)) or captured_outputs[-1],
    )
    rng = random.Random(13)
    template = make_random_words(rng, 150)
    sections = [make_random_words(rng, 12) for _ in range(60)]
    rows = [
        (doc_id, " ".join(sum(rng.sample(sections, 3), template)))
        for doc_id in range(800)
    ]
    for input_rows in (rows[:400], rows):
        marked = mark_near_duplicates(
            documents(spark, input_rows), MinHash(0.85), block_weight=60_000
        )
        assert_equals_brute_force(marked.collect(), input_rows, 85)
    assert captured_outputs[1].count() < min(
        3 * captured_outputs[0].count(), 5 * len(rows)
    )


def test_prefix_filter_assigns_every_similar_pair_a_common_group(spark):
    rng = random.Random(14)
    sets = [
        (n, rng.sample(range(n // 10 * 20, n // 10 * 20 + 20), rng.randint(12, 20)))
        for n in range(1500)
    ]
    shingles_df = create_local_df(spark, sets, "id long, shingles array<long>")
    grouped_df = group_by_prefix_filter(
        shingles_df.select("id"), shingles_df, Fraction(4, 5)
    )
    groups_by_id = dict(
        grouped_df.groupBy("id").agg({"crowd": "collect_set"}).collect()
    )
    pairs = (
        pair
        for start in range(0, len(sets), 10)
        for pair in itertools.combinations(sets[start : start + 10], 2)
    )
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 5 * len({*x} & {*y}) >= 4 * len({*x, *y})
    ]
    assert len(edges) > 500 and all(
        {*groups_by_id[a]} & {*groups_by_id[b]} for a, b in edges
    )


def test_every_cross_component_edge_has_a_probe_member(spark):
    rng, members, sets = random.Random(12), [], []
    for group_id in range(0, 6000, 20):
        for doc_id in range(group_id, group_id + rng.randint(2, 12)):
            members.append(
                (
                    group_id,
                    doc_id,
                    rng.choice([group_id, group_id + 1, doc_id]),
                    rng.randint(1, 9),
                )
            )
            for _ in range(rng.choice([1, 1, 2])):
                sets.append(
                    (
                        doc_id,
                        [
                            *range(rng.randint(15, 17)),
                            *rng.sample(range(20, 90), rng.randint(0, 5)),
                        ],
                    )
                )
    members_df = create_local_df(
        spark, members, "crowd long, id long, component long, weight long"
    )
    marked = mark_probe_members(
        members_df,
        create_local_df(spark, sets, "id long, shingles array<long>"),
        Fraction(4, 5),
    )
    marked = {row.id: row for row in marked.collect()}
    edges = [
        (marked[a], marked[b])
        for _, group_sets in itertools.groupby(sets, lambda row: row[0] // 20)
        for (a, x), (b, y) in itertools.combinations(group_sets, 2)
        if marked[a].component != marked[b].component
        and 5 * len({*x} & {*y}) >= 4 * len({*x, *y})
    ]
    assert len(edges) > 500 and all(src.seeks or dst.seeks for src, dst in edges)
    assert sum(row.seeks for row in marked.values()) < 0.9 * sum(
        row.component != row.crowd for row in marked.values()
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rng = random.Random(9)
    rows, words = make_edge_case_rows(rng), [f"w{i}" for i in range(104)]
    rows += [
        (1, rows[3][1] + " tail"),
        (2, None),
        (3, ""),
        (4, rows[6][1]),
        (5, rows[-1][1]),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:89])),
        (12, " ".join(words[16:])),
    ]
    docs = documents(spark, rows)
    marked = mark_near_duplicates(docs, MinHash(0.85))
    assert_equals_brute_force(marked.collect(), rows, 85)
    assert_extra_columns_preserved(marked, "kept")

    deduplicated_df = drop_near_duplicates(docs, MinHash(0.85))
    expected = {row for row in rows if row[0] not in (11, 9004, 9008)}
    assert sorted(
        repr((row.doc_id, row.text)) for row in deduplicated_df.collect()
    ) == sorted(map(repr, expected))
    assert deduplicated_df.columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(n_hashes=2048)
    words = [f"w{i}" for i in range(40_004)]
    signature_a, signature_b = minhash.signatures(
        minhash.shingle_sets(pa.array([" ".join(words), " ".join(words[:24_004])]))
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(0.6, abs=0.04)


def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = random.Random(10)
    path = rng.sample(range(1000, 1040), 40)
    edges = [
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        *zip(path, path[1:]),
        (5, 5),
    ]
    edges_df = create_local_df(spark, [*edges, *edges[:9], (None, 3)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        brute_force_component_roots(edges).items()
    )


def test_report_matches_brute_force(spark, data_dir):
    rows = queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_equals_brute_force(
        queries.near_duplicates(spark, data_dir).collect(), rows, 85
    )
