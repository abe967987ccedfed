"""Streaming ingestion of the raw item and location logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickembed.limits import TILE_BYTES
from clickembed.operators.clicks import extract_item_clicks, extract_location_clicks
from clickembed.sources.event_logs import stream_event_log
from clickembed.sources.folders import get_size_bytes
from clickembed.sources.schemas import (
    CLICK_FIELDS,
    ITEM_LOG_SCHEMA,
    LOCATION_LOG_SCHEMA,
)
from clickembed.streaming.runtime import StreamOptions, start

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Approximate ratio of shuffle size to on-disk size for clicks.
_SHUFFLE_EXPANSION_FACTOR = 4

# Every micro-batch samples rows for each range partition, so cap the partition count for logs with a long history.
_MAX_SHUFFLE_PARTITIONS = 8192


def ingest_clicks(
    spark: SparkSession,
    item_log_path: str,
    location_log_path: str,
    table_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append the cleaned clicks from both logs to one table, partitioned by date.

    Spark's file sink keeps a manifest of committed files, which makes the append exactly-once. Each micro-batch is
    range-partitioned by date and timestamp, so it writes about one file per task and a high-volume day spans many
    tasks. The partition count is sized for all available files; AQE coalesces adjacent partitions for smaller batches.
    """
    items = extract_item_clicks(
        stream_event_log(
            spark, item_log_path, ITEM_LOG_SCHEMA, options.max_files_per_batch
        )
    )
    locations = extract_location_clicks(
        stream_event_log(
            spark, location_log_path, LOCATION_LOG_SCHEMA, options.max_files_per_batch
        )
    )
    clicks = items.unionByName(locations).repartitionByRange("date", "timestamp")
    writer = (
        clicks.writeStream.format("parquet")
        .partitionBy("date")
        .option("path", table_path)
    )
    shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * (
        get_size_bytes(spark, item_log_path) + get_size_bytes(spark, location_log_path)
    )
    min_partitions = min(
        math.ceil(shuffle_bytes / TILE_BYTES.of(spark)), _MAX_SHUFFLE_PARTITIONS
    )
    n_partitions = max(
        min_partitions,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return start(
        spark, writer, options, {_INITIAL_PARTITIONS_SETTING: str(n_partitions)}
    )


def read_clicks(spark: SparkSession, table_path: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, (_, data_type) in CLICK_FIELDS.items()
    )
    return spark.read.schema(schema).parquet(table_path).select(*CLICK_FIELDS)
