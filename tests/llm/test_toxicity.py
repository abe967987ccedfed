import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickembed.llm import deobfuscation, queries
from clickembed.llm.deobfuscation import deobfuscate
from clickembed.llm.groups import sample_labelled_docs
from clickembed.llm.toxicity import fit_toxicity_model
from clickembed.sources.staging import create_local_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
)

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]


def make_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        f"{make_prose(rng, rng.randint(5, 40))} {insult}" for insult in insults
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(21)
    rows = [
        (
            n,
            (
                make_toxic_text(rng, rng.sample(INSULTS, 3))
                if n % 5 == 0
                else make_prose(rng, 70)
            ),
        )
        for n in range(600)
    ]
    rows += [
        (601 + 5 * n, "We paid 100 for 2 rooms in 1999, and I saw a good mp3 shop.")
        for n in range(20)
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows(rng)])
    return fit_toxicity_model(
        docs.withColumn("label", (F.col("doc_id") % 5 == 0).cast("int")), docs
    )


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("You 1D10T!", "you idiot!"),
        ("$tup!d l0$3r", "stupid loser"),
        ("worthle$$.", "worthless."),
        ("s t u p i d, m.o.r.o.n", "stupid, moron"),
        ("iddiot stuppid", "idiot stupid"),
        ("you worth less id iot", "you worthless idiot"),
        ("s.t.u.p.i.d l.o.s.e.r", "stupid loser"),
        ("l-0-s-3-r", "loser"),
        ("stuuuuupid worthlesssss", "stupid worthless"),
        ("We paid 100 in 1999 for mp3!!", "we paid 100 in 1999 for mp3!!"),
        ("Müne jé 😀", "müne jé 😀"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    texts = model.characters.restore(pa.array(["a b", disguised, None, "c", disguised]))
    assert texts.to_pylist() == ["a b", restored, "", "c", restored]


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(22)
    for _ in range(150):
        observed = "".join(rng.choices("sstoo10$! .", k=rng.randint(1, 6))).encode()
        lattice = list(deobfuscation._build_lattice(observed))
        min_costs = {}
        for path in itertools.product(*lattice):
            candidate = b"".join(fragment for fragment, _, _ in path)
            cost = model.characters.costs[
                deobfuscation._ngram_indices(pa.array([candidate.decode()]))
            ].sum(dtype=float)
            min_costs[candidate] = min(
                min_costs.get(candidate, np.inf), cost + sum(arc[2] for arc in path)
            )
        assert min_costs[model.characters.decode(observed)] == pytest.approx(
            min(min_costs.values())
        )


def test_scores_match_brute_force_feature_counting(spark):
    def extract_word_features(text: str) -> list[list[tuple]]:
        words = set(re.findall(rb"[a-z\x80-\xff]+", text.encode()))
        return [
            [(0, word), *((n, word[:n]) for n in range(4, min(len(word), 8) + 1))]
            for word in words
        ]

    rng = random.Random(25)
    rows = [
        (
            n,
            (
                make_toxic_text(rng, rng.sample(INSULTS, 2))
                if n % 4 == 0
                else make_prose(rng, 30)
            ),
        )
        for n in range(200)
    ]
    docs = documents(spark, rows).withColumn(
        "label", (F.col("doc_id") % 4 == 0).cast("int")
    )
    fitted_model = fit_toxicity_model(docs.filter("doc_id < 120"), docs)
    scored = deobfuscate(fitted_model.score(docs), fitted_model.characters).collect()
    feature_counts = Counter()
    toxic_prior = 31 / 122
    for row in (row for row in scored if row.doc_id < 120):
        feature_counts.update(
            (row.label, feature)
            for features in extract_word_features(row.restored_text)
            for feature in features
        )

    def score_feature(feature: tuple) -> float:
        ratio = (feature_counts[1, feature] / toxic_prior + 10) / (
            feature_counts[0, feature] / (1 - toxic_prior) + 10
        )
        return np.log(ratio) if feature_counts[1, feature] > 1 and ratio > 2 else 0

    for row in scored:
        top_scores = sorted(
            [
                0,
                0,
                0,
                *(
                    max(map(score_feature, features))
                    for features in extract_word_features(row.restored_text)
                ),
            ]
        )[:-4:-1]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-fitted_model.weights @ [*top_scores, 1]))
        )


def test_obfuscated_insults_are_scored_as_toxic(spark, model):
    rng = random.Random(23)
    obfuscated_insults = ["1d10t", "s t u p i d", "l0000ser", "w0rthle$$", "m.o.r.o.n"]
    rows = [
        (
            n,
            (
                make_toxic_text(rng, rng.sample(obfuscated_insults, 3))
                if n % 2
                else make_prose(rng, 70)
            ),
        )
        for n in range(200)
    ]
    scored = model.score(documents(spark, rows)).collect()
    assert np.mean([(row.score >= 0.7) == row.doc_id % 2 for row in scored]) > 0.98


def test_scores_edge_case_rows_without_truncating_long_text(spark, model):
    rows = make_edge_case_rows(random.Random(24))
    docs = documents(spark, [*rows, (1, f"{rows[3][1]} {' '.join(INSULTS)}")])
    scored = model.score(docs)
    actual = scored.collect()
    assert len(actual) == len(rows) + 1 and all(0 <= row.score <= 1 for row in actual)
    assert [row.doc_id for row in actual if row.score >= 0.7] == [1]
    assert_extra_columns_preserved(scored, "score")
    assert {
        row.restored_text
        for row in deobfuscate(docs.filter("text IS NULL"), model.characters).collect()
    } == {""}


def test_score_is_one_half_without_training_data(spark):
    empty_df = documents(spark, []).withColumn("label", F.lit(1))
    model = fit_toxicity_model(empty_df, empty_df)
    assert [
        row.score for row in model.score(documents(spark, [(1, "h3llo")])).collect()
    ] == [0.5]
    assert model.score(empty_df).collect() == []


def test_sample_respects_size_limit_and_skips_null_or_conflicting_labels(spark):
    docs = documents(spark, [(n, "text") for n in [None, *range(20)]])
    rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 1),
        (2, 1),
        (3, 0),
        (3, None),
        (4, 0),
    ]
    labels = create_local_df(spark, rows, "doc_id long, toxic int")
    sample = sample_labelled_docs(docs, labels, "toxic", 10, "doc_id").select(
        "doc_id", "label"
    )
    assert sorted(map(tuple, sample.collect())) == [(2, 1), (3, 0), (4, 0)]
    assert sample_labelled_docs(docs, labels, "toxic", 2, "doc_id").count() == 2


def test_report_is_accurate_on_held_out_labels(spark, larger_data_dir):
    report = queries.toxicity_scores(spark, larger_data_dir)
    held_out = (
        report.filter("held_out")
        .join(queries.read(spark, larger_data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out if row.toxic == 1]) > 0.75
    assert np.mean([row.predicted for row in held_out if row.toxic == 0]) < 0.03
