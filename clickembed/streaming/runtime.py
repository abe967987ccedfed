"""Helpers for starting streaming queries that can be stopped and restarted without losing or duplicating rows.

No stream here has a watermark: log rows can arrive days late and must still be processed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickembed.operators.clicks import DateLike, clean_clicks
from clickembed.sources.event_logs import stream_event_log
from clickembed.sources.schemas import ITEM_LOG_SCHEMA
from clickembed.sources.staging import materialise

# State grows with the log, so keep it on disk in RocksDB. Values already set on the Spark session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """``checkpoint`` is a directory on shared storage, dedicated to one query and its sink.

    Without a trigger ``interval``, such as "5 minutes", the query processes all available files and stops.
    """

    checkpoint: str
    max_files_per_batch: int | None = 1000
    interval: str | None = None


def read_click_stream(
    spark: SparkSession,
    item_log_path: str,
    start_date: DateLike,
    end_date: DateLike,
    options: StreamOptions,
) -> DataFrame:
    return clean_clicks(
        stream_event_log(
            spark, item_log_path, ITEM_LOG_SCHEMA, options.max_files_per_batch
        ),
        start_date,
        end_date,
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    options: StreamOptions,
    default_conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the query. ``default_conf`` applies to this query only and does not override values set on the session."""
    conf = _STATE_STORE_CONF | (default_conf or {})
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[int, DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Pass the updated rows of a streaming aggregation to ``batch_fn``, which must skip batch ids it has already seen.

    Each micro-batch is materialised first, so its state is updated exactly once whether ``batch_fn`` reads
    the rows several times or, on a replay, not at all.
    """
    writer = stream.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: batch_fn(batch_id, materialise(batch_df))
    )
    return start(stream.sparkSession, writer, options)
