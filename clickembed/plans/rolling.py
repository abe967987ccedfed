"""Datasets over a rolling date window, published as one version per day.

Each date is ingested from the log once and stored as clicks. Each version recomputes item popularity and session
lengths from only the required columns, then collects the long sessions. All versions are retained, so narratives are
written as compressed JSON Lines. The previous day's narratives cannot be reused, because an item entering or leaving
the vocabulary also changes sessions that have no new clicks.
"""

from collections import defaultdict
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.operators.clicks import DateLike, parse_date
from clickembed.operators.popularity import join_clicks_to_items, get_popular_items
from clickembed.operators.sessions import count_session_clicks
from clickembed.plans.datasets import (
    DatasetPaths,
    Datasets,
    PreparationSettings,
    load_clicks,
    write_datasets,
)
from clickembed.sources.datasets import GZIP_SUFFIX
from clickembed.sources.event_logs import Paths
from clickembed.sources.folders import claim_folder, release_folder
from clickembed.sources.schemas import CLICK_FIELDS, VOCABULARY_SCHEMA
from clickembed.sources.snapshots import Snapshots
from clickembed.sources.staging import overwrite_partitioned, create_local_df, stage

WINDOW_DAYS = 28

_HISTORY_SCHEMA = f"end_date date, {VOCABULARY_SCHEMA}, n_tokens bigint, n_narratives bigint, n_train bigint, n_test bigint"

# Schema of the clicks in an ingestion batch ("delivery" in storage), which holds the dates that one run read from the log.
_CLICK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, (_, data_type) in CLICK_FIELDS.items()
)


@dataclass(frozen=True)
class RollingDatasets:
    """Versioned datasets stored in ``folder``, with one version per window end date."""

    spark: SparkSession
    folder: str

    def end_dates(self) -> list[date]:
        return [date.fromordinal(version) for version in self._snapshots().versions()]

    def open(self, end: DateLike | None = None) -> Datasets:
        """Open the version whose window ends on ``end``, or the latest version by default."""
        record = self._snapshots().record(end and parse_date(end).toordinal())
        if record is None:
            raise ValueError(
                f"{self.folder} has no version{f' that ends on {end}' if end else ''}"
            )
        return Datasets.of_record(self.spark, self.folder, record)

    def publish(
        self,
        end: DateLike,
        n_days: int,
        item_logs: Paths,
        settings: PreparationSettings = PreparationSettings(),
    ) -> Datasets:
        """Publish the vocabulary and narratives for the ``n_days`` days ending on ``end``, unless already published.

        The result matches a full rebuild of the window, but only dates missing from the latest version are read from
        the log. Published versions are immutable, and an interrupted run leaves only files that a rerun overwrites.
        """
        if n_days < 1:
            raise ValueError(f"a window needs at least one date, got {n_days}")
        snapshots, end, requested_settings = (
            self._snapshots(),
            parse_date(end),
            {"n_days": n_days, **asdict(settings)},
        )
        if record := snapshots.record(end.toordinal()):
            if record["settings"] != requested_settings:
                raise ValueError(
                    f"the version of {end} was published with {record['settings']}, not {requested_settings}"
                )
            return Datasets.of_record(self.spark, self.folder, record)

        stored_batch_by_day = (snapshots.record() or {}).get("deliveries", {})
        window_days = [
            (end - timedelta(days=offset)).isoformat() for offset in range(n_days)
        ]
        batch_by_day = {
            day: stored_batch_by_day.get(day, f"delivery-{end}") for day in window_days
        }
        if missing_days := sorted(batch_by_day.keys() - stored_batch_by_day.keys()):
            self._deliver(missing_days, item_logs, f"delivery-{end}")

        subdir = f"sets-{end}{GZIP_SUFFIX}"
        clicks = self._clicks(batch_by_day)
        paths = DatasetPaths.under(f"{self.folder}/{subdir}")
        # Click count is an upper bound on visitor count, so prefilter to skip the distinct count for long-tail items.
        candidate_items = stage(
            clicks.groupBy("item_id")
            .count()
            .filter(F.col("count") >= settings.min_visitors)
            .drop("count")
        )
        popular_items = get_popular_items(
            join_clicks_to_items(clicks, candidate_items), settings.min_visitors
        )
        popular_clicks = join_clicks_to_items(clicks, popular_items)
        datasets, _ = write_datasets(
            popular_clicks,
            popular_items,
            count_session_clicks(popular_clicks),
            paths,
            settings,
        )
        record = {
            "name": subdir,
            "segmented": datasets.segmented,
            "settings": requested_settings,
            "deliveries": batch_by_day,
        }
        snapshots.commit(end.toordinal(), record)

        latest_batch_by_day = (
            stored_batch_by_day
            if stored_batch_by_day and max(stored_batch_by_day) > window_days[0]
            else batch_by_day
        )
        for expired_batch in {
            *stored_batch_by_day.values(),
            *batch_by_day.values(),
        } - set(latest_batch_by_day.values()):
            release_folder(self.spark, f"{self.folder}/{expired_batch}")
        return datasets

    def vocabulary_history(self) -> DataFrame:
        """Return every version's vocabulary with its ``end_date`` and item usage counts for all, train and test."""
        usage_dfs = [
            self.open(end)
            .vocabulary_usage(by_side=True)
            .select(F.lit(end).alias("end_date"), "*")
            for end in self.end_dates()
        ]
        return reduce(
            DataFrame.union, usage_dfs, create_local_df(self.spark, [], _HISTORY_SCHEMA)
        )

    def _deliver(self, days: list[str], item_logs: Paths, batch_name: str) -> None:
        batch_dir = claim_folder(self.spark, f"{self.folder}/{batch_name}")
        clicks = load_clicks(self.spark, days[0], days[-1], item_logs).filter(
            _date_in(days)
        )
        overwrite_partitioned(clicks, f"{batch_dir}/clicks", "date")

    def _clicks(self, batch_by_day: dict[str, str]) -> DataFrame:
        days_by_path = defaultdict(list)
        for day, batch_name in batch_by_day.items():
            days_by_path[f"{self.folder}/{batch_name}/clicks"].append(day)
        read_parquet = self.spark.read.schema(_CLICK_SCHEMA).parquet
        return reduce(
            DataFrame.unionByName,
            [
                read_parquet(path).filter(_date_in(days))
                for path, days in days_by_path.items()
            ],
        )

    def _snapshots(self) -> Snapshots:
        return Snapshots(self.spark, self.folder)


def _date_in(days: list[str]) -> Column:
    return F.col("date").isin([parse_date(day) for day in days])
