import random
import re
import string
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickembed.llm import quality_classifier, queries, risk
from clickembed.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    fit_bigram_surprisal,
    extract_text_features,
)
from clickembed.sources.staging import create_local_df, stage
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_random_words,
    make_edge_case_rows,
    make_prose,
)


def make_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text: random numbers, repeated words, HTML tags or all caps."""
    words = make_random_words(rng, rng.randint(20, 200))
    numbers = [str(rng.randrange(10**5)) for _ in words]
    return rng.choice(
        [
            " ".join(numbers),
            " ".join(words[:5] * 30),
            "<td>".join(words),
            " ".join(words).upper(),
        ]
    )


@pytest.mark.parametrize("prior", [0.4, 0.8])
def test_detects_low_quality_text_without_negative_labels(spark, prior):
    rng = random.Random(18)
    positives_df = documents(
        spark, [(n, make_prose(rng, rng.randint(20, 200))) for n in range(600)]
    )
    corpus, held_out = (
        [
            (
                n,
                (
                    make_prose(rng, rng.randint(20, 200))
                    if n < 1000 * prior
                    else make_corrupted_text(rng)
                ),
            )
            for n in range(1000)
        ]
        for _ in "ab"
    )
    model = fit_quality_model(positives_df, documents(spark, corpus), max_examples=500)
    assert model.prior == pytest.approx(prior, abs=0.06)
    scored = model.score(documents(spark, held_out)).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id < 1000 * prior) for row in scored])
        > 0.98
    )


def test_features_match_reference_and_detect_gibberish(spark):
    def extract_bigrams(text: str) -> list[bytes]:
        return re.findall(rb"(?=([a-z\x80-\xff]{2}))", text.encode().lower())

    def reference_features(text: str) -> list[float]:
        data, words = text.encode(), text.encode().split()
        class_counts = [
            sum(map(data.count, byte_class.encode()))
            for byte_class in quality_classifier.BYTE_CLASSES
        ]
        length_counts = np.bincount(
            [sum(len(word) > n for n in (1, 3, 7, 15)) for word in words], minlength=5
        )
        ngrams = [
            [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
            for n in (1, 2, 4)
        ]
        repeat_counts = [
            sum(a == b for a, b in ngrams[1]),
            *(len(grams) - len(set(grams)) for grams in ngrams),
        ]
        ratios = np.divide(
            [*class_counts, len(data) - sum(class_counts)], len(data) + 40
        )
        ratios = np.append(
            ratios, np.divide([*length_counts, *repeat_counts], len(words) + 2)
        )
        surprisals = [
            np.log((prefix_counts[bigram[0]] + 155 / 2) / (bigram_counts[bigram] + 0.5))
            for bigram in extract_bigrams(text)
        ]
        return [
            *np.sqrt(ratios),
            np.log1p(len(words)) / 10,
            sum(surprisals) / (len(surprisals) + 2) / 10,
        ]

    rng = random.Random(17)
    train_text = make_prose(rng, 2000)
    clean_text = make_prose(rng, 100)
    bigram_counts = Counter(extract_bigrams(train_text))
    prefix_counts = Counter(bigram[0] for bigram in extract_bigrams(train_text))
    # Generate gibberish by mapping the clean text onto the reversed alphabet.
    texts = [
        clean_text,
        clean_text.translate(
            str.maketrans(string.ascii_lowercase, string.ascii_lowercase[::-1])
        ),
        "",
        "a",
        "b",
    ]
    texts += [make_corrupted_text(rng) for _ in range(20)]
    features = extract_text_features(
        pa.array(texts),
        fit_bigram_surprisal(documents(spark, [(1, train_text)]).select("text")),
    )
    np.testing.assert_allclose(
        features, list(map(reference_features, texts)), atol=1e-6
    )
    assert features[1, -1] > 2 * features[0, -1]


def test_risk_and_gradient_match_reference_over_all_unlabelled_rows(spark):
    rng = np.random.default_rng(16)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(size=(30_000, 3))
    params = rng.normal(size=3)
    unlabelled_df = stage(
        create_local_df(
            spark, [(row,) for row in unlabelled.tolist()], "features array<double>"
        ).repartition(5)
    )

    def reference_risk(weights: np.ndarray) -> np.ndarray:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-rows @ weights)))
            for rows in (positives, unlabelled)
        )
        return np.array(
            [
                0.6 * (1 - positive_mean) + weights[:-1] @ weights[:-1] / 2000,
                unlabelled_mean - 0.6 * positive_mean,
            ]
        )

    corpus_loss_fn = partial(risk.corpus_loss, unlabelled_df, np.asarray)
    terms = quality_classifier.non_negative_risk(
        positives, corpus_loss_fn, 0.6, params[None]
    )
    numerical_gradients = [
        (reference_risk(params + delta) - reference_risk(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(3)
    ]
    np.testing.assert_allclose(
        [term.value[0] for term in terms], reference_risk(params)
    )
    np.testing.assert_allclose(
        [term.slope[0] for term in terms], np.transpose(numerical_gradients), atol=1e-8
    )


def test_estimates_prior_from_overlapping_score_distributions():
    rng = np.random.default_rng(19)
    corpus_scores = np.concatenate([rng.beta(8, 2, 30_000), rng.beta(2, 6, 70_000)])
    estimate, _ = estimate_prior(
        rng.beta(8, 2, 20_000), np.histogram(corpus_scores, 1000, (0, 1))[0]
    )
    assert estimate == pytest.approx(0.3, abs=0.02)


def test_scores_edge_case_rows(spark):
    rows = make_edge_case_rows(random.Random(20))
    docs = documents(spark, rows)
    scored_df = fit_quality_model(docs, docs).score(docs)
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert_extra_columns_preserved(scored_df, "score")


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = documents(spark, [(1, "Some text."), (2, None)])
    empty_df = documents(spark, [])
    assert [
        row.score for row in fit_quality_model(empty_df, docs).score(docs).collect()
    ] == [0.5, 0.5]
    assert fit_quality_model(docs, empty_df).score(empty_df).collect() == []


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, larger_data_dir
):
    docs, labels = (
        queries.read(spark, larger_data_dir, name) for name in ("documents", "labels")
    )
    report = queries.quality_scores(spark, larger_data_dir)
    held_out = report.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.9
        )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    rescored_df = queries.train_quality_model(docs, flipped_labels).score(docs)
    assert dict(rescored_df.select("doc_id", "score").collect()) == dict(
        report.select("doc_id", "score").collect()
    )
