"""Command line for the end-to-end jobs. Run ``python -m clickembed --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from clickembed.models.autoencoder import scoring
from clickembed.models.autoencoder.early_stopping import MAX_VALIDATED_EPOCHS
from clickembed.models.autoencoder.loading import load_autoencoder
from clickembed.models.autoencoder.network import LOOKUP_MODES
from clickembed.models.autoencoder.training import BATCH_SIZE, TrainingSettings
from clickembed.models.evaluation import TOP_K
from clickembed.models.skipgram import SkipGramSettings
from clickembed.operators.examples import build_examples_from_clicks
from clickembed.operators.splits import Split
from clickembed.plans import stored_training
from clickembed.plans.datasets import (
    Datasets,
    PreparationSettings,
    load_clicks,
    publish_datasets,
)
from clickembed.plans.embeddings import (
    CATALOG_TRAINING,
    catalog_autoencoder,
    logs_to_autoencoder,
    logs_to_skipgram,
)
from clickembed.plans.rolling import WINDOW_DAYS, RollingDatasets
from clickembed.plans.session_table import SessionTable
from clickembed.plans.stored_training import Holdout
from clickembed.plans.unseen_items import rank_unseen_items
from clickembed.session import build_session
from clickembed.sources.content import read_content
from clickembed.sources.event_logs import read_event_log
from clickembed.sources.schemas import SESSION_KEY
from clickembed.streaming.clicks import ingest_clicks
from clickembed.streaming.runtime import StreamOptions


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the vocabulary and the all, train and test narratives together, and print their sizes."""
    _, funnel = publish_datasets(
        spark,
        args.start,
        args.end,
        args.item_log,
        args.output,
        _build_preparation_settings(args),
    )
    print(json.dumps(funnel._asdict()))


def roll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish those outputs for a window that ends on the end date, reading only new dates, and print their paths."""
    rolling = RollingDatasets(spark, args.output)
    print(
        json.dumps(
            rolling.publish(
                args.end, args.days, args.item_log, _build_preparation_settings(args)
            ).paths._asdict()
        )
    )


def skipgram(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn skip-gram item vectors from the raw log."""
    preparation = PreparationSettings(args.min_visitors, args.min_tokens)
    settings = SkipGramSettings(
        args.width, args.window, args.min_occurrences, seed=args.seed
    )
    logs_to_skipgram(
        spark, args.start, args.end, args.item_log, args.output, preparation, settings
    )


def autoencoder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the autoencoder on the raw log and embed its sessions."""
    preparation = PreparationSettings(args.min_visitors, args.min_tokens)
    settings = _build_training_settings(args)
    logs_to_autoencoder(
        spark,
        args.start,
        args.end,
        args.item_log,
        args.content_table,
        args.output,
        preparation,
        settings,
    )


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the autoencoder over every clicked item, long tail included. A stopped run goes on where it was."""
    sources = args.start, args.end, args.item_log, args.content_table
    history = catalog_autoencoder(
        spark, *sources, args.output, _build_training_settings(args), args.min_tokens
    ).history
    history.write.mode("overwrite").parquet(f"{args.output}/history")


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save both models from the train set of a prepared folder."""
    paths = Datasets.open(spark, args.datasets).paths
    skipgram_settings = SkipGramSettings(seed=args.seed)
    sources = paths.train, paths.vocabulary, args.content_table
    stored_training.train_from_files(
        spark, *sources, args.output, skipgram_settings, _build_training_settings(args)
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the autoencoder on a prepared train set with early stopping, and print the best kept model."""
    datasets = Datasets.open(spark, args.datasets)
    holdout = Holdout(args.holdout, args.seed)
    kept = stored_training.train_validated(
        datasets,
        args.content_table,
        args.output,
        _build_training_settings(args),
        holdout,
    )
    if kept is None:
        raise SystemExit(f"{datasets.paths.train} holds no narrative to train on")
    print(json.dumps(kept._asdict()))


def coldstart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train both models on a prepared train set, and rank the test set's unseen items from their descriptions."""
    datasets = Datasets.open(spark, args.datasets)
    content = read_content(spark, args.content_table)
    ranks = rank_unseen_items(
        datasets,
        content,
        SkipGramSettings(seed=args.seed),
        _build_training_settings(args),
    )
    ranks.write.mode("overwrite").parquet(args.output)


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recommend unseen items to each long session, with a stored autoencoder."""
    model = load_autoencoder(args.model, read_content(spark, args.content_table))
    clicks = load_clicks(spark, args.start, args.end, args.item_log)
    examples = build_examples_from_clicks(clicks, model.vocabulary, args.min_tokens)
    scoring.recommend(model, examples, SESSION_KEY, args.top).write.mode(
        "overwrite"
    ).parquet(args.output)


def sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored session table up to the end date."""
    SessionTable(spark, args.output).merge_days(
        read_event_log(spark, args.item_log), args.start, args.end
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream both raw logs into one click table."""
    options = StreamOptions(args.checkpoint, interval=args.interval)
    ingest_clicks(
        spark, args.item_log, args.location_log, args.output, options
    ).awaitTermination()


def _build_preparation_settings(args: argparse.Namespace) -> PreparationSettings:
    return PreparationSettings(
        args.min_visitors, args.min_tokens, Split(args.test_ratio, args.seed)
    )


def _build_training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        lookup=args.lookup,
        epochs=args.epochs,
        batch_size=args.batch_size,
        seed=args.seed,
    )


def build_parser() -> argparse.ArgumentParser:
    log, learning, described, prepared = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    log.add_argument(
        "--end",
        type=date.fromisoformat,
        required=True,
        help="last day, YYYY-MM-DD, inclusive",
    )
    log.add_argument(
        "--item-log",
        nargs="+",
        required=True,
        help="Parquet files or folders of item views",
    )
    batch = argparse.ArgumentParser(add_help=False, parents=[log])
    batch.add_argument(
        "--start", type=date.fromisoformat, required=True, help="first day"
    )
    learning.add_argument(
        "--min-visitors", type=int, default=PreparationSettings.min_visitors
    )
    learning.add_argument(
        "--min-tokens", type=int, default=PreparationSettings.min_tokens
    )
    learning.add_argument("--seed", type=int, default=Split.seed)
    described.add_argument(
        "--content-table",
        required=True,
        help="table of description vectors, or parquet.`PATH`",
    )
    prepared.add_argument(
        "--datasets", required=True, help="the output folder of prepare or roll"
    )
    prepared.add_argument("--seed", type=int, default=Split.seed)

    parser = argparse.ArgumentParser(
        prog="clickembed", description="Embeddings from clickstream logs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    command(prepare, batch, learning).add_argument(
        "--test-ratio", type=float, default=Split.test_ratio
    )
    options = command(roll, log, learning)
    options.add_argument("--test-ratio", type=float, default=Split.test_ratio)
    options.add_argument(
        "--days", type=int, default=WINDOW_DAYS, help="dates in the window"
    )

    options = command(skipgram, batch, learning)
    options.add_argument("--width", type=int, default=SkipGramSettings.width)
    options.add_argument("--window", type=int, default=SkipGramSettings.window)
    options.add_argument(
        "--min-occurrences", type=int, default=SkipGramSettings.min_occurrences
    )

    def training_command(
        job: Callable, defaults: TrainingSettings, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = command(job, described, *parents)
        subparser.add_argument("--epochs", type=int, default=defaults.epochs)
        usual_size = f"default: {defaults.batch_size or f'up to {BATCH_SIZE}'}"
        subparser.add_argument(
            "--batch-size", type=int, default=defaults.batch_size, help=usual_size
        )
        subparser.add_argument(
            "--lookup", choices=LOOKUP_MODES, default=defaults.lookup
        )
        return subparser

    training_command(autoencoder, TrainingSettings(), batch, learning)
    options = training_command(catalog, CATALOG_TRAINING, batch)
    options.add_argument(
        "--min-tokens", type=int, default=PreparationSettings.min_tokens
    )
    options.add_argument("--seed", type=int, default=Split.seed)
    training_command(train, TrainingSettings(), prepared)
    training_command(coldstart, TrainingSettings(), prepared)
    options = training_command(
        validate, TrainingSettings(epochs=MAX_VALIDATED_EPOCHS), prepared
    )
    options.add_argument(
        "--holdout",
        type=float,
        default=Holdout.share,
        help="share of visitors to validate on",
    )

    options = command(recommend, batch, described)
    options.add_argument(
        "--model", required=True, help="the folder of a saved autoencoder"
    )
    options.add_argument(
        "--min-tokens", type=int, default=PreparationSettings.min_tokens
    )
    options.add_argument("--top", type=int, default=TOP_K, help="items per session")

    command(sessions, batch)

    options = command(ingest)
    options.add_argument("--item-log", required=True)
    options.add_argument("--location-log", required=True)
    options.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    options.add_argument(
        "--interval", help='keep running, with a batch every e.g. "5 minutes"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickembed").setLevel(logging.INFO)
    args.job(build_session(f"clickembed-{args.job.__name__}"), args)
