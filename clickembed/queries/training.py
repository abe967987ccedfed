"""Queries that train a model and report on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.tokens import token_item_id
from clickembed.models.autoencoder import scoring
from clickembed.models.autoencoder.early_stopping import fit_validated
from clickembed.models.autoencoder.loading import load_autoencoder
from clickembed.models.autoencoder.model import project_item_embeddings
from clickembed.models.autoencoder.network import LayerWidths
from clickembed.models.autoencoder.resuming import ResumableRun
from clickembed.models.autoencoder.training import TrainingSettings, fit
from clickembed.models.cold_start import predict_from_content
from clickembed.models.evaluation import TOP_K
from clickembed.models.skipgram import (
    SkipGramSettings,
    TokenVectors,
    fit_context_model,
    fit_skipgram,
)
from clickembed.operators.clicks import clean_clicks
from clickembed.operators.content import deduplicate_item_vectors
from clickembed.operators.examples import encode_multi_hot, build_item_slot_lookup
from clickembed.operators.joins import shuffle_join
from clickembed.operators.narratives import build_narratives, count_token_occurrences
from clickembed.plans import embeddings, experiments, stored_training, unseen_items
from clickembed.plans.refreshing import refresh_autoencoder
from clickembed.queries import tables
from clickembed.queries.datasets import prepare_monthly_datasets
from clickembed.sources.folders import new_staging_path
from clickembed.sources.schemas import SESSION_KEY_SCHEMA
from clickembed.sources.staging import materialise, create_local_df

N_SIMILAR_TOKENS = 10
AGENCY_LOG = "agency_item_views"
TRAIN_FOLDER = "narratives/train/"
STEPS_BEFORE_STOP, STEPS_IN_ALL = 3, 6

# Each trial changes one setting relative to an earlier trial.
SKIPGRAM_TRIALS = [
    SkipGramSettings(),
    SkipGramSettings(width=100),
    SkipGramSettings(width=100, window=10),
    SkipGramSettings(width=100, epochs=2),
]
AUTOENCODER_TRIALS = [
    TrainingSettings(widths, epochs=epochs, batch_size=batch_size)
    for widths, batch_size in [
        (LayerWidths(), 512),
        (LayerWidths(), None),
        (LayerWidths(hidden=128, latent=10), None),
    ]
    for epochs in (5, 10)
]


def word2vec_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a skip-gram vector for every frequent token in the training narratives."""
    return _train_skipgram(spark, data_dir).table.frame


def word2vec_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full skip-gram context model and return each hierarchical softmax tree node with its vector."""
    return fit_context_model(
        tables.read_archived_narratives(spark, data_dir, "train")
    ).coded_nodes()


def word2vec_context_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context model's per-token gain over a popularity baseline at predicting validation context tokens."""
    train_df, validation_df = (
        tables.read_archived_narratives(spark, data_dir, fold)
        for fold in ("train", "validation")
    )
    return fit_context_model(train_df).gains(validation_df)


def word2vec_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each narrative as the mean of its tokens' skip-gram vectors."""
    embeddings_df = _train_skipgram(spark, data_dir).embed(
        tables.read_archived_narratives(spark, data_dir)
    )
    return embeddings_df.select("narrative_id", "n_tokens", "n_known", "embedding")


def word2vec_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a related-items table from skip-gram vectors."""
    return _train_skipgram(spark, data_dir).similar_tokens(N_SIMILAR_TOKENS)


def word2vec_next_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each transition in the validation narratives with skip-gram and with a popularity baseline."""
    return _train_skipgram(spark, data_dir).rank_transitions(
        tables.read_archived_narratives(spark, data_dir, "validation")
    )


def word2vec_mixed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed items and locations in a shared vector space, training on narratives that interleave both logs."""
    narratives = build_narratives(
        tables.read_clicks(spark, data_dir, with_locations=True)
    )
    model = fit_skipgram(materialise(narratives.drop("events")))
    token_kind = F.nvl2(token_item_id(F.col("token")), F.lit("item"), F.lit("location"))
    return model.table.frame.select(
        "token", token_kind.alias("kind"), "occurrences", "vector"
    )


def predict_cold_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a behavioural embedding for every item that has a description vector."""
    return predict_from_content(
        deduplicate_item_vectors(tables.content(spark, data_dir)),
        _train_skipgram(spark, data_dir),
    )


def logs_to_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train skip-gram end to end from the raw log and return the saved item vectors."""
    log_path = tables.path(data_dir, "item_views")
    output_dir = new_staging_path(spark, "skipgram-run")
    vectors = embeddings.logs_to_skipgram(
        spark, tables.START, tables.END, log_path, output_dir
    ).table.frame
    return vectors.select(
        "token", token_item_id(F.col("token")).alias("item_id"), "occurrences", "vector"
    )


def logs_to_vae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder end to end from the raw log and return the session embeddings."""
    log_path = tables.path(data_dir, "item_views")
    output_dir = new_staging_path(spark, "autoencoder-run")
    content_table = tables.content_table(spark, data_dir)
    return embeddings.logs_to_autoencoder(
        spark, tables.START, tables.END, log_path, content_table, output_dir
    )


def train_catalog_vae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder on all clicked items in mini-batches, save it and return the loss per batch."""
    log_path = tables.path(data_dir, "item_views")
    output_dir = new_staging_path(spark, "catalog-run")
    content_table = tables.content_table(spark, data_dir)
    return embeddings.catalog_autoencoder(
        spark, tables.START, tables.END, log_path, content_table, output_dir
    ).history


def fit_vae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder for a fixed number of epochs, save it and return the mean losses per epoch."""
    model, history = fit(_load_folds(spark, data_dir).training_set())
    model.save(new_staging_path(spark, "autoencoder"))
    return history


def fit_vae_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on validation recall and return each epoch's metrics and whether it was kept."""
    folds = _load_folds(spark, data_dir)
    validation_examples = encode_multi_hot(folds.validation, folds.vocabulary)
    return fit_validated(
        folds.training_set(),
        validation_examples,
        new_staging_path(spark, "best-checkpoints"),
    ).history


def resume_vae_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training from the saved checkpoint, stop and restart halfway, and return the losses after each step."""
    training_set = _load_folds(spark, data_dir).training_set()
    checkpoint_dir = new_staging_path(spark, "continued-training")
    ResumableRun(training_set, checkpoint_dir).take_steps(
        STEPS_BEFORE_STOP, tables.read(spark, data_dir, "model_weights")
    )
    return ResumableRun(training_set, checkpoint_dir).fit_steps(STEPS_IN_ALL).history


def refresh_vae_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month's newly popular items to the saved model, train day by day, save it and return daily losses."""
    weights_and_vocabulary = tables.read(
        spark, data_dir, "model_weights"
    ), tables.vocabulary(spark, data_dir)
    model, history = refresh_autoencoder(
        *weights_and_vocabulary,
        tables.content(spark, data_dir),
        tables.read_clicks(spark, data_dir),
    )
    model.save(new_staging_path(spark, "refreshed-autoencoder"))
    return history


def train_from_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models from the stored training files, reload them and return per-token counts, vectors and scores."""
    lines = tables.read_narrative_lines(spark, data_dir).filter(
        F.col("file_path").startswith(TRAIN_FOLDER)
    )
    content = tables.content(spark, data_dir)
    model_dir = new_staging_path(spark, "models")
    narratives, examples = stored_training.train_from_lines(
        lines, tables.vocabulary(spark, data_dir), content, model_dir
    )

    item_metrics = scoring.compute_item_metrics(
        load_autoencoder(f"{model_dir}/{experiments.VAE}", content), examples
    )
    item_metrics = item_metrics.withColumnsRenamed(
        {"item_token": "token", "n_active": "n_examples"}
    )
    vectors = TokenVectors.load(
        spark, f"{model_dir}/{experiments.SKIP_GRAM}"
    ).table.frame.drop("occurrences")
    tokens = shuffle_join(item_metrics, vectors, "token", "full")
    tokens = shuffle_join(tokens, count_token_occurrences(narratives), "token", "left")
    count_cols = ["occurrences", "n_examples"]
    return tokens.fillna(0, count_cols).select(
        "token", "item_index", *count_cols, "vector", "mean_score"
    )


def train_validated_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the prepared training set with early stopping and evaluate the best checkpoint on held-out visitors."""
    (datasets, _), content_table = prepare_monthly_datasets(
        spark, data_dir
    ), tables.content_table(spark, data_dir)
    if best_checkpoint := stored_training.train_validated(
        datasets, content_table, new_staging_path(spark, "best-checkpoints")
    ):
        return stored_training.review_checkpoint(
            best_checkpoint, datasets, content_table, TOP_K
        )
    array_fields = "active array<int>, predicted array<int>, recommended array<string>"
    return create_local_df(
        spark, [], f"{SESSION_KEY_SCHEMA}, epoch int, recall double, {array_fields}"
    )


def vae_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and score of every item with a description; ``item_index`` is null if out of vocabulary."""
    folds = _load_folds(spark, data_dir)
    embeddings_df = project_item_embeddings(
        deduplicate_item_vectors(folds.content), fit(folds.training_set()).model.core
    )
    indexed_df = embeddings_df.join(
        build_item_slot_lookup(folds.vocabulary).join_side(), "item_id", "left"
    )
    return indexed_df.select("item_id", "item_index", "embedding", "score")


def evaluate_on_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the prepared training set and evaluate them on unseen visitors and items."""
    datasets, _ = prepare_monthly_datasets(spark, data_dir)
    return experiments.evaluate_on_test_split(
        datasets, tables.read_clicks(spark, data_dir), tables.content(spark, data_dir)
    )


def evaluate_with_agency_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models with the travel agency log added, whose sessions are long enough to fill the test set."""
    datasets, _ = prepare_monthly_datasets(spark, data_dir, AGENCY_LOG)
    clicks = clean_clicks(
        tables.read_logs(spark, data_dir, "item_views", AGENCY_LOG),
        tables.START,
        tables.END,
    )
    return experiments.evaluate_on_test_split(
        datasets, clicks, tables.content(spark, data_dir)
    )


def rank_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the last item of each test narrative in both item logs with each model, using only its description."""
    datasets, _ = prepare_monthly_datasets(spark, data_dir, AGENCY_LOG)
    return unseen_items.rank_unseen_items(datasets, tables.content(spark, data_dir))


def compare_embedding_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's nearest neighbours and held-out hit rates with description and popularity baselines."""
    return experiments.compare_models(_load_folds(spark, data_dir))


def tune_embedding_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune widths, window, batch size and epochs, save each model's best trial and return the validation metrics."""
    model_dir = new_staging_path(spark, "tuned-models")
    return experiments.tune_models(
        _load_folds(spark, data_dir), SKIPGRAM_TRIALS, AUTOENCODER_TRIALS, model_dir
    )


def _train_skipgram(spark: SparkSession, data_dir: str) -> TokenVectors:
    return fit_skipgram(tables.read_archived_narratives(spark, data_dir, "train"))


def _load_folds(spark: SparkSession, data_dir: str) -> experiments.Folds:
    train_df, validation_df = (
        tables.read_archived_narratives(spark, data_dir, fold)
        for fold in ("train", "validation")
    )
    vocabulary = tables.vocabulary(spark, data_dir)
    content = tables.content(spark, data_dir)
    return experiments.Folds(
        train_df, validation_df, tables.NARRATIVE_KEY, vocabulary, content
    )
