"""Test the invariants of reports whose output depends on model training or random sampling."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickembed.concurrency import run_concurrently
from clickembed.limits import MODEL_BYTES, TILE_BYTES
from clickembed.operators.content import deduplicate_item_vectors
from clickembed.queries import (
    datasets,
    features,
    scores,
    similarity,
    tables,
    training,
    vocabularies,
)
from clickembed.queries import shared_sql as sql
from tests.builders import session_of
from tests.comparison import assert_same_rows, run_sql
from tests.dense_autoencoder import DenseAutoencoder

TRAINING_NARRATIVES_SQL = "SELECT * FROM archived_narratives WHERE fold = 'train'"
TRAINING_EXAMPLES_SQL = f"FROM ({features.MULTI_HOT_SQL}) SEMI JOIN ({TRAINING_NARRATIVES_SQL}) USING (narrative_id)"


@pytest.fixture(scope="module")
def trained(spark, larger_data_dir) -> dict[Callable, list]:
    """Collect the rows of the slowest training reports, running them concurrently because their steps are small."""
    reports = [
        training.fit_vae_validated,
        training.train_validated_recommender,
        training.tune_embedding_models,
        training.compare_embedding_models,
        training.evaluate_on_test_split,
        training.train_from_stored_files,
        training.evaluate_with_agency_sessions,
        training.rank_unseen_items,
        training.train_catalog_vae,
    ]
    results = run_concurrently(
        spark, *[partial(report, spark, larger_data_dir) for report in reports]
    )
    return {report: result.collect() for report, result in zip(reports, results)}


@pytest.mark.parametrize(
    ("report", "narratives_sql", "limits"),
    [
        (training.word2vec_item_vectors, TRAINING_NARRATIVES_SQL, {}),
        (
            training.word2vec_item_vectors,
            TRAINING_NARRATIVES_SQL,
            {MODEL_BYTES: 0, TILE_BYTES: 60_000},
        ),
        (training.logs_to_word2vec, datasets.NARRATIVES_WITH_EVENTS_SQL, {}),
        (training.word2vec_mixed_vectors, datasets.MIXED_NARRATIVES_SQL, {}),
    ],
    ids=["archive", "archive in many blocks", "log", "mixed"],
)
def test_adjacent_tokens_are_more_similar_than_arbitrary_pairs(
    spark, larger_data_dir, set_limits, report, narratives_sql, limits
):
    set_limits(limits)
    narratives = run_sql(narratives_sql, larger_data_dir)["narrative"].to_pylist()
    counts = Counter(token for tokens in narratives for token in tokens)
    rows = report(spark, larger_data_dir).collect()
    assert {row.token: row.occurrences for row in rows} == {
        token: n for token, n in counts.items() if n >= 20
    }

    unit_vecs = {
        row.token: np.array(row.vector) / np.linalg.norm(row.vector) for row in rows
    }
    bigrams = [bigram for tokens in narratives for bigram in zip(tokens, tokens[1:])]
    adjacent = np.mean(
        [
            unit_vecs[a] @ unit_vecs[b]
            for a, b in bigrams
            if a != b and a in unit_vecs and b in unit_vecs
        ]
    )
    baseline = np.mean(
        [unit_vecs[a] @ unit_vecs[b] for a in unit_vecs for b in unit_vecs if a != b]
    )
    assert len(rows[0].vector) == 300 and adjacent > baseline + 0.3


def test_session_vectors_are_linear_in_token_counts(spark, data_dir):
    narratives = run_sql(
        "FROM archived_narratives ORDER BY narrative_id", data_dir
    ).to_pylist()
    counts = Counter(
        token
        for row in narratives
        if row["fold"] == "train"
        for token in row["narrative"]
    )
    bow = np.array(
        [
            [row["narrative"].count(token) for token in counts if counts[token] >= 20]
            for row in narratives
        ]
    )

    rows = sorted(training.word2vec_session_vectors(spark, data_dir).collect())
    vector_sums = np.array([np.array(row.embedding) * row.n_tokens for row in rows])
    assert [row.n_known for row in rows] == bow.sum(axis=1).tolist()
    np.testing.assert_allclose(
        bow @ np.linalg.lstsq(bow, vector_sums)[0], vector_sums, atol=1e-9
    )


def test_similar_tokens_are_ranked_by_symmetric_cosine_similarity(spark, odd_data_dir):
    rows = sorted(training.word2vec_similar_items(spark, odd_data_dir).collect())
    cosines = {(row.token, row.neighbour): row.cosine for row in rows}
    assert set(Counter(row.token for row in rows).values()) == {10} and len(
        cosines
    ) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row.token, -row.cosine, row.neighbour))
    assert all(
        a != b and cosines.get((b, a), cosine) == cosine
        for (a, b), cosine in cosines.items()
    )


def test_nearest_neighbours_cooccur_more_often_than_chance(spark, larger_data_dir):
    narratives = [
        set(tokens)
        for tokens in run_sql(TRAINING_NARRATIVES_SQL, larger_data_dir)[
            "narrative"
        ].to_pylist()
    ]

    def support(*tokens: str) -> float:
        return np.mean([narrative.issuperset(tokens) for narrative in narratives])

    rows = (
        training.word2vec_similar_items(spark, larger_data_dir)
        .filter("rank = 1")
        .collect()
    )
    assert (
        np.mean(
            [
                support(row.token, row.neighbour)
                > support(row.token) * support(row.neighbour)
                for row in rows
            ]
        )
        >= 0.7
    )


def test_vectors_predicted_from_content_approximate_learned_vectors(
    spark, larger_data_dir
):
    rows = training.predict_cold_item_vectors(spark, larger_data_dir).collect()
    learned, predicted = (
        np.array([row[name] for row in rows if not row.is_cold])
        for name in ("learned", "predicted")
    )
    assert len(learned) < len(rows) and all(len(row.predicted) == 300 for row in rows)
    assert (
        np.square(predicted - learned).sum()
        < 0.2 * np.square(learned - learned.mean(axis=0)).sum()
    )


def test_skipgram_outperforms_popularity_on_held_out_transitions(
    spark, larger_data_dir
):
    rows = training.word2vec_next_item(spark, larger_data_dir).collect()
    hits = {
        column: sum(row.n_transitions for row in rows if row[column] <= 10)
        for column in rows[0].__fields__[3:]
    }
    assert hits["model_rank"] > max(
        hits["popularity_rank"], 0.3 * sum(row.n_transitions for row in rows)
    )


def test_fixed_epoch_training_reduces_loss(spark, data_dir):
    active_slots = run_sql(TRAINING_EXAMPLES_SQL, data_dir)["active"].to_pylist()
    history = training.fit_vae(spark, data_dir).collect()
    assert [row[:3] for row in history] == [
        (epoch, len(active_slots), sum(map(len, active_slots)))
        for epoch in range(1, 11)
    ]
    assert history[-1].loss < history[0].loss / 4


def test_early_stopping_triggers_ten_epochs_after_best_recall(trained):
    history = trained[training.fit_vae_validated]
    best = max(history, key=lambda row: row.recall)
    assert best.recall > 0.5
    assert [row.epoch for row in history] == list(
        range(1, min(best.epoch + 10, 30) + 1)
    )
    assert (
        best.kept
        and sum(row.kept for row in history) == 2
        and history[-1].loss < history[0].loss
    )


def test_identical_narratives_get_independent_latent_samples(spark, odd_data_dir):
    rows = scores.sample_session_latents(spark, odd_data_dir).collect()
    noise = np.array(
        [(np.array(row.z) - row.mu) / np.exp(np.array(row.logvar) / 2) for row in rows]
    )
    assert (
        len(np.unique(noise.round(9), axis=0))
        == len(rows)
        > len({round(row.mu[0], 9) for row in rows})
    )
    assert abs(noise.mean()) < 0.1 and abs(noise.var() - 1) < 0.15


def test_resumed_training_matches_dense_adam_reference(spark, data_dir):
    content = run_sql(
        f"{features.MODEL_CONTENT_MATRIX_SQL} ORDER BY item_index", data_dir
    )["embedding"].to_pylist()
    reference = DenseAutoencoder.from_checkpoint(
        tables.read(spark, data_dir, "model_weights"), np.array(content)
    )
    expected = reference.train(
        run_sql(TRAINING_EXAMPLES_SQL, data_dir)["active"].to_pylist(), steps=6
    )
    assert_same_rows(
        training.resume_vae_training(spark, data_dir).collect(),
        expected,
        tolerance=1e-7,
    )


def test_resuming_without_training_narratives_returns_no_rows(
    spark, data_dir, tmp_path
):
    for name in ("model_vocab", "model_weights", "item_content"):
        Path(tables.path(str(tmp_path), name)).symlink_to(tables.path(data_dir, name))
    validation_only = run_sql(
        "FROM archived_narratives WHERE fold = 'validation'", data_dir
    )
    pq.write_table(validation_only, tables.path(str(tmp_path), "archived_narratives"))
    assert training.resume_vae_training(spark, str(tmp_path)).collect() == []


def test_decoding_stored_latents_matches_dense_reference(spark, odd_data_dir):
    content = run_sql(
        f"{features.MODEL_CONTENT_MATRIX_SQL} ORDER BY item_index", odd_data_dir
    )["embedding"].to_pylist()
    reference = DenseAutoencoder.from_checkpoint(
        tables.read(spark, odd_data_dir, "model_weights"), np.array(content)
    )
    active_slots = run_sql(
        f"FROM ({features.MULTI_HOT_SQL}) ORDER BY narrative_id", odd_data_dir
    )["active"].to_pylist()
    rows = sorted(scores.decode_stored_latents(spark, odd_data_dir).collect())

    noise = np.array(
        [(np.array(row.z) - row.mu) / np.exp(np.array(row.logvar) / 2) for row in rows]
    )
    expected = reference.forward(active_slots, noise)
    assert abs(noise.var() - 1) < 0.15
    assert [row.predicted for row in rows] == [
        np.flatnonzero(y >= 0.5).tolist() for y in expected["y"]
    ]
    np.testing.assert_allclose([row.bce for row in rows], expected["bce"])


def test_refresh_matches_dense_adam_reference_with_extended_vocabulary(
    spark, larger_data_dir
):
    slots = run_sql(
        f"""WITH {sql.VECTORS_CTE} SELECT item_token, is_new, coalesce(v, {sql.ZERO_VECTOR}) AS v
        FROM ({vocabularies.EXTENDED_VOCABULARY_SQL}) LEFT JOIN vectors USING (item_token) ORDER BY item_index""",
        larger_data_dir,
    )
    days = run_sql(
        f"""WITH {sql.CLICKS_CTE} SELECT day, count(*) AS n, sum(n_new) AS n_new, list(active) AS actives FROM (
            SELECT max(date) AS day, list(DISTINCT item_index) AS active,
                count(DISTINCT item_id) FILTER (is_new) AS n_new
            FROM clicks JOIN ({vocabularies.EXTENDED_VOCABULARY_SQL}) ON item_token = 't' || item_id
            WHERE {sql.IS_ITEM_VIEW} GROUP BY {sql.SESSION_KEY_COLUMNS} HAVING count(*) >= 20)
        GROUP BY day ORDER BY day""",
        larger_data_dir,
    ).to_pylist()
    content = np.array([[0] * 768, *slots["v"].to_pylist()])
    n_new = sum(slots["is_new"].to_pylist())
    reference = DenseAutoencoder.from_checkpoint(
        tables.read(spark, larger_data_dir, "model_weights"), content
    )
    reference.layers["encoder"] = np.insert(
        reference.layers["encoder"], [-1] * n_new, 0, axis=1
    )
    reference.layers["decoder2"] = np.pad(
        reference.layers["decoder2"], [(0, n_new), (0, 0)]
    )

    losses = reference.train_on([day["actives"] for day in days])
    expected = [
        (day["day"], day["n"], int(day["n_new"]), *loss)
        for day, loss in zip(days, losses)
    ]
    assert n_new > 0
    assert_same_rows(
        training.refresh_vae_from_logs(spark, larger_data_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_training_from_stored_files_fits_both_models_on_train_directory_only(
    trained, larger_data_dir
):
    train_join = "SEMI JOIN (FROM narrative_lines WHERE file_path LIKE 'narratives/train/%') USING (line_id)"
    narratives = run_sql(
        f"FROM ({features.PARSED_LINES_SQL}) {train_join} WHERE status = 'ok'",
        larger_data_dir,
    )
    examples = run_sql(
        f"FROM ({features.TRAINING_EXAMPLES_SQL}) {train_join}", larger_data_dir
    )
    slots = {
        row["item_token"]: row["item_index"]
        for row in run_sql("FROM model_vocab", larger_data_dir).to_pylist()
    }
    occurrences = Counter(
        token for tokens in narratives["narrative"].to_pylist() for token in tokens
    )
    example_counts = Counter(
        slot for active in examples["active"].to_pylist() for slot in active
    )

    rows = trained[training.train_from_stored_files]
    tokens = slots.keys() | {
        token for token, count in occurrences.items() if count >= 20
    }
    expected = [
        (token, slots.get(token), occurrences[token], example_counts[slots.get(token)])
        for token in tokens
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all((row.vector is not None) == (row.occurrences >= 20) for row in rows)
    assert (
        np.corrcoef(
            [(row.n_examples, row.mean_score) for row in rows if row.item_index],
            rowvar=False,
        )[0, 1]
        > 0.8
    )


def test_retained_checkpoint_reproduces_recall_on_held_out_visitors(
    trained, larger_data_dir
):
    rows = trained[training.train_validated_recommender]
    train_set = run_sql(
        f"FROM ({datasets.SESSIONS_WITH_SIDES_SQL}) WHERE side = 'train'",
        larger_data_dir,
    ).to_pylist()
    held_out_visitors = {row.visitor_id for row in rows}
    held_out_sessions = [
        session_of(row) for row in train_set if row["visitor_id"] in held_out_visitors
    ]
    assert_same_rows(list(map(session_of, rows)), held_out_sessions)
    assert len(rows) < 0.2 * len(train_set)

    n_correct = sum(len(set(row.active) & set(row.predicted)) for row in rows)
    assert {row.recall for row in rows} == {
        n_correct / sum(len(row.active) for row in rows)
    }
    assert (
        min(rows[0].recall, n_correct / sum(len(row.predicted) for row in rows)) > 0.4
    )
    vocabulary = run_sql(vocabularies.VOCABULARY_SQL, larger_data_dir).to_pylist()
    slots = {row["item_token"]: row["item_index"] for row in vocabulary}
    for row in rows:
        unseen = {slots[token] for token in row.recommended} - set(row.active)
        assert (
            len(row.recommended) == len(unseen) == min(10, len(slots) - len(row.active))
        )


def test_trained_models_outperform_popularity_baseline(trained):
    hit_rates = {
        row.model: row.hit_rate for row in trained[training.compare_embedding_models]
    }
    assert (
        min(
            hit_rates[model]
            for model in ("skip_gram", "vae_first_item", "vae_per_item")
        )
        >= 0.75
    )
    assert hit_rates["popularity"] < 0.4


def test_tuning_selects_best_hyperparameters_by_mrr(trained):
    trials = trained[training.tune_embedding_models]
    best_trials = {row.model: row for row in trials if row.is_best}
    assert len(trials) == 10 and all(
        row.mrr <= best_trials[row.model].mrr for row in trials
    )
    assert (
        min(row.hit_rate for row in best_trials.values())
        >= 0.75
        > 2 * min(row.hit_rate for row in trials)
    )


def test_logs_to_vae_encodes_every_session_and_reduces_loss(spark, data_dir):
    sessions = run_sql(datasets.NARRATIVES_WITH_EVENTS_SQL, data_dir).to_pylist()
    rows = training.logs_to_vae(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(*session_of(row), len(set(row["narrative"]))) for row in sessions],
    )
    assert sum(row.loss_after for row in rows) < sum(row.loss_before for row in rows)
    assert np.std([row.mu for row in rows], axis=0).min() > 1e-6


def test_skipgram_requires_content_to_rank_unseen_items(trained):
    metrics = {
        (row.model, row.split): row for row in trained[training.evaluate_on_test_split]
    }
    assert len(metrics) == 9
    assert metrics["skip_gram", "train"].hit_rate > 0.5
    assert (
        metrics["skip_gram", "test_short"].n_ranked
        == 0
        < metrics["skip_gram_with_content", "test_short"].hit_rate
    )
    assert metrics["vae", "test_short"].recall < metrics["vae", "train"].recall


def test_agency_sessions_provide_evaluation_cases_for_test_split(trained):
    metrics = {
        (row.model, row.split): row
        for row in trained[training.evaluate_with_agency_sessions]
    }
    assert (
        metrics["skip_gram_with_content", "test"].n_ranked
        == metrics["vae", "test"].n_cases
        > 0
    )


def test_catalog_batches_cover_every_narrative_and_slot(trained, larger_data_dir):
    n_slots, n_narratives, n_active = (
        run_sql(
            f"""WITH {sql.CLICKS_CTE} SELECT (SELECT count(DISTINCT item_id) + 1 FROM clicks), count(*), sum(n) FROM (
            SELECT count(DISTINCT item_id) AS n FROM clicks WHERE {sql.IS_ITEM_VIEW}
            GROUP BY {sql.SESSION_KEY_COLUMNS} HAVING count(*) >= 20)""",
            larger_data_dir,
        )
        .to_pylist()[0]
        .values()
    )
    rows = sorted(trained[training.train_catalog_vae])
    sizes = [min(128, n_narratives - start) for start in range(0, n_narratives, 128)]
    assert [row[:4] for row in rows] == [
        (e, b, n_slots, n) for e in (1, 2, 3) for b, n in enumerate(sizes, start=1)
    ]
    for epoch_rows in (
        rows[start : start + len(sizes)] for start in range(0, len(rows), len(sizes))
    ):
        assert sum(row.n_active for row in epoch_rows) == n_active
        running_means = np.cumsum([row.batch_loss for row in epoch_rows]) / np.arange(
            1, len(sizes) + 1
        )
        np.testing.assert_allclose(
            [row.running_loss for row in epoch_rows], running_means
        )
    assert rows[-2].batch_loss < rows[0].batch_loss


def test_approx_similar_sessions_have_high_recall_and_exact_distances(
    spark, larger_data_dir
):
    encoded = (
        scores.encode_sessions(spark, larger_data_dir).filter("n_active > 0").collect()
    )
    means = {row.narrative_id: np.array(row.mu) for row in encoded}
    rows = similarity.approx_similar_sessions(spark, larger_data_dir).collect()
    assert Counter(row.narrative_id for row in rows) == dict.fromkeys(means, 5)
    distances = [
        np.linalg.norm(means[row.narrative_id] - means[row.neighbour_id])
        for row in rows
    ]
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)

    matrix = np.array(list(means.values()))
    top5_cutoffs = {
        key: np.sort(np.linalg.norm(matrix - mean, axis=1))[5]
        for key, mean in means.items()
    }
    assert (
        np.mean([row.distance <= top5_cutoffs[row.narrative_id] + 1e-9 for row in rows])
        >= 0.9
    )


def test_catalog_reports_cover_every_item_with_nonzero_vector(spark, larger_data_dir):
    catalog = run_sql(
        f"WITH {sql.VECTORS_CTE} FROM vectors WHERE list_dot_product(v, v) > 0",
        larger_data_dir,
    ).to_pylist()
    unit_vecs = {
        row["item_id"]: np.array(row["v"]) / np.linalg.norm(row["v"]) for row in catalog
    }

    neighbours = similarity.approx_similar_items(spark, larger_data_dir).collect()
    assert Counter(row.item_id for row in neighbours) == dict.fromkeys(unit_vecs, 10)
    cosines = [
        unit_vecs[row.item_id] @ unit_vecs[row.neighbour_id] for row in neighbours
    ]
    assert [row.cosine for row in neighbours] == pytest.approx(cosines, abs=1e-6)
    top10_cutoffs = {
        item_id: np.sort(np.array(list(unit_vecs.values())) @ vec)[-11]
        for item_id, vec in unit_vecs.items()
    }
    assert (
        np.mean([row.cosine >= top10_cutoffs[row.item_id] - 1e-5 for row in neighbours])
        >= 0.9
    )
    assert sorted(
        row.item_id
        for row in similarity.cluster_items(spark, larger_data_dir).collect()
    ) == sorted(unit_vecs)


def test_session_clusters_explain_most_of_the_variance(spark, data_dir):
    rows = similarity.cluster_sessions(spark, data_dir).collect()
    assert {row.cluster for row in rows} <= set(range(12))
    assert (
        sum(row.distance for row in rows)
        < 0.5 * len(rows) * np.var([row.mu for row in rows], axis=0).sum()
    )
