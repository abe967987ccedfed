"""Build and write the vocabulary and narrative datasets from the raw item-view log."""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.concurrency import run_concurrently
from clickembed.operators.clicks import DateLike, clean_clicks
from clickembed.operators.narratives import (
    MIN_TOKENS,
    build_narratives,
    compute_token_statistics,
)
from clickembed.operators.popularity import (
    MIN_VISITORS,
    join_clicks_to_items,
    get_popular_items,
)
from clickembed.operators.profiles import item_funnel
from clickembed.operators.sessions import count_session_clicks
from clickembed.operators.splits import (
    TEST,
    TRAIN,
    Split,
    extract_split_narratives,
    with_split_columns,
)
from clickembed.operators.vocabulary import assign_item_indices
from clickembed.sources.datasets import (
    read_narratives,
    read_vocabulary,
    with_segment_numbers,
    write_narratives,
    write_vocabulary,
)
from clickembed.sources.event_logs import Paths, read_event_log
from clickembed.sources.schemas import SEGMENT, SESSION_KEY
from clickembed.sources.snapshots import Snapshots
from clickembed.sources.staging import Sized, materialise, overwrite_partitioned

logger = logging.getLogger(__name__)

ALL_SPLIT = "all"


@dataclass(frozen=True)
class PreparationSettings:
    min_visitors: int = MIN_VISITORS
    min_tokens: int = MIN_TOKENS
    split: Split = Split()


class DatasetPaths(NamedTuple):
    vocabulary: str
    all: str
    train: str
    test: str

    @classmethod
    def under(cls, base_dir: str) -> "DatasetPaths":
        return cls(
            f"{base_dir}/vocabulary",
            *(f"{base_dir}/narratives/{name}" for name in (ALL_SPLIT, TRAIN, TEST)),
        )


class FunnelCounts(NamedTuple):
    """Counts of distinct items, popular items, visitors of popular items (null counts as one) and sessions per split."""

    n_items: int
    n_popular_items: int
    n_visitors: int
    n_all: int
    n_train: int
    n_test: int


@dataclass(frozen=True)
class Datasets:
    """The stored outputs of a run. ``segmented`` may be false only if no session was split into segments."""

    spark: SparkSession
    paths: DatasetPaths
    segmented: bool = True

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> "Datasets":
        """Open the latest published version in ``base_dir``, falling back to the outputs stored directly in it."""
        record = Snapshots(spark, base_dir).record()
        return (
            cls.of_record(spark, base_dir, record)
            if record
            else cls(spark, DatasetPaths.under(base_dir))
        )

    @classmethod
    def of_record(cls, spark: SparkSession, base_dir: str, record: dict) -> "Datasets":
        return cls(
            spark,
            DatasetPaths.under(f"{base_dir}/{record['name']}"),
            record["segmented"],
        )

    def vocabulary(self) -> DataFrame:
        return read_vocabulary(self.spark, self.paths.vocabulary)

    def narratives(self, name: str = ALL_SPLIT) -> DataFrame:
        return read_narratives(self.spark, getattr(self.paths, name), self.segmented)

    def token_lists(self, name: str = ALL_SPLIT) -> DataFrame:
        """Materialize a split without ``events``, which dominates its file size, so the files are parsed only once."""
        return materialise(self.narratives(name).drop("events"))

    def sessions_with_sides(self) -> DataFrame:
        """Return each session's ``narrative``, its split (``side``) and its tokens in that split (``side_narrative``)."""
        split_dfs = [
            self.narratives(name).withColumn("set", F.lit(name))
            for name in (ALL_SPLIT, TRAIN, TEST)
        ]
        segments_df = with_segment_numbers(reduce(DataFrame.unionByName, split_dfs))
        is_train_or_test = F.col("set") != ALL_SPLIT

        def collect_tokens(condition: Column) -> Column:
            return F.flatten(
                F.sort_array(
                    F.collect_list(F.when(condition, F.struct(SEGMENT, "narrative")))
                )["narrative"]
            )

        # Use a single aggregation so that each session's row is built only once, in the final step.
        return segments_df.groupBy(*SESSION_KEY).agg(
            collect_tokens(~is_train_or_test).alias("narrative"),
            F.max(F.when(is_train_or_test, F.col("set"))).alias("side"),
            F.when(F.bool_or(is_train_or_test), collect_tokens(is_train_or_test)).alias(
                "side_narrative"
            ),
        )

    def vocabulary_usage(self, by_side: bool = False) -> DataFrame:
        """Return the vocabulary with each item's ``n_tokens`` and ``n_narratives`` in the ``all`` split.

        ``by_side`` adds ``n_train`` and ``n_test``, the number of narratives containing the item in each split.
        """
        usage_dfs = [
            compute_token_statistics(self.narratives(ALL_SPLIT)).toDF(
                "item_token", "n_tokens", "n_narratives"
            )
        ]
        for split_name in (TRAIN, TEST) if by_side else ():
            usage_dfs.append(
                compute_token_statistics(self.narratives(split_name))
                .drop("occurrences")
                .toDF("item_token", f"n_{split_name}")
            )
        return reduce(
            partial(DataFrame.join, on="item_token", how="left"),
            usage_dfs,
            self.vocabulary(),
        ).fillna(0)


def load_clicks(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    item_logs: Paths,
    location_logs: Paths | None = None,
) -> DataFrame:
    """Read and clean the event logs; see :func:`clickembed.operators.clicks.clean_clicks`."""
    location_events = read_event_log(spark, location_logs) if location_logs else None
    return clean_clicks(read_event_log(spark, item_logs), start, end, location_events)


def prepare_datasets(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    item_logs: Paths,
    paths: DatasetPaths,
    settings: PreparationSettings = PreparationSettings(),
) -> tuple[Datasets, FunnelCounts]:
    """Write the vocabulary and the all, train and test narratives for a date range, and report their sizes.

    The job is idempotent: every output is a pure function of the log and overwrites its directory, so an interrupted
    run can simply be rerun. Use :func:`publish_datasets` if readers must not see partial output. The log is scanned to
    count items, to count sessions and to collect the long sessions, from which the train and test splits are derived.
    """
    clicks = load_clicks(spark, start, end, item_logs)
    n_items, popular_items = item_funnel(clicks, settings.min_visitors)
    popular_clicks = join_clicks_to_items(clicks, popular_items)
    session_counts = materialise(count_session_clicks(popular_clicks, "visitor_id"))
    # Each session has one visitor, so its count is already final. Filter here to avoid reshuffling the many short ones.
    long_session_counts = session_counts.filter(F.col("count") >= settings.min_tokens)
    (datasets, split_sizes), n_visitors = run_concurrently(
        spark,
        lambda: write_datasets(
            popular_clicks, popular_items, long_session_counts, paths, settings
        ),
        session_counts.select("visitor_id").distinct().count,
    )
    funnel = FunnelCounts(n_items, popular_items.rows, n_visitors, *split_sizes)
    logger.info("prepared %s to %s: %s", start, end, funnel)
    return datasets, funnel


def publish_datasets(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    item_logs: Paths,
    base_dir: str,
    settings: PreparationSettings = PreparationSettings(),
) -> tuple[Datasets, FunnelCounts]:
    """Run :func:`prepare_datasets` and commit atomically, so :meth:`Datasets.open` never mixes old and new outputs.

    Runs alternate between two subdirectories, so outputs opened by a reader remain valid until the run after next.
    """
    snapshots = Snapshots(spark, base_dir)
    version = max(snapshots.versions(), default=0) + 1
    subdir = f"sets-{'ab'[version % 2]}"
    datasets, funnel = prepare_datasets(
        spark,
        start,
        end,
        item_logs,
        DatasetPaths.under(f"{base_dir}/{subdir}"),
        settings,
    )
    snapshots.commit(
        version, {"name": subdir, "segmented": datasets.segmented, **funnel._asdict()}
    )
    return datasets, funnel


def write_datasets(
    clicks: DataFrame,
    items: Sized,
    counts: DataFrame,
    paths: DatasetPaths,
    settings: PreparationSettings,
) -> tuple[Datasets, list[int]]:
    """Write the four outputs from the clicks on ``items``, and return them with the all, train and test session counts.

    ``counts`` is the output of :func:`count_session_clicks` and may include clicks on other items.
    """
    spark = clicks.sparkSession
    narratives, _ = run_concurrently(
        spark,
        lambda: materialise(
            build_narratives(clicks, settings.min_tokens, counts=counts)
        ),
        lambda: write_vocabulary(assign_item_indices(items.frame), paths.vocabulary),
    )

    def write_split(name: str) -> int:
        split_df = (
            narratives
            if name == ALL_SPLIT
            else extract_split_narratives(
                narratives, name, settings.split, settings.min_tokens
            )
        )
        return write_narratives(split_df, getattr(paths, name))

    split_sizes = run_concurrently(
        spark, *[partial(write_split, name) for name in (ALL_SPLIT, TRAIN, TEST)]
    )
    return Datasets(spark, paths, SEGMENT in narratives.columns), split_sizes


def prepare_unsplit_datasets(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    item_logs: Paths,
    paths: DatasetPaths,
    settings: PreparationSettings = PreparationSettings(),
) -> Datasets:
    """Write only the vocabulary and the ``all`` narratives, which are the outputs a production model needs."""
    clicks = load_clicks(spark, start, end, item_logs)
    popular_items = get_popular_items(clicks, settings.min_visitors)
    narratives, _ = run_concurrently(
        spark,
        lambda: build_narratives(
            join_clicks_to_items(clicks, popular_items), settings.min_tokens
        ),
        lambda: write_vocabulary(
            assign_item_indices(popular_items.frame), paths.vocabulary
        ),
    )
    write_narratives(narratives, paths.all)
    return Datasets(spark, paths, SEGMENT in narratives.columns)


def write_split_clicks(
    clicks: DataFrame, output_dir: str, split: Split = Split()
) -> DataFrame:
    """Write clicks with all their columns in one pass, partitioned by ``outcome`` (train, test or dropped)."""
    labeled_clicks = with_split_columns(clicks, split).select(
        *clicks.columns, "outcome"
    )
    return overwrite_partitioned(labeled_clicks, output_dir, "outcome")
