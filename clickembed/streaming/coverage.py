"""Monitor a model's out-of-vocabulary rate on live traffic. A rising rate is the signal to retrain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickembed.operators.examples import build_item_slot_lookup
from clickembed.operators.joins import lookup_join
from clickembed.sources.staging import Sized
from clickembed.sources.upsert_table import UpsertTable
from clickembed.streaming.runtime import StreamOptions, for_each_batch

_COVERAGE_SCHEMA = (
    "hour_start timestamp_ntz, n_clicks bigint, n_unknown bigint, unknown_share double"
)


def hourly_coverage(clicks: DataFrame, vocabulary: Sized) -> DataFrame:
    """Count total and out-of-vocabulary clicks per one-hour tumbling window, for batch or streaming input."""
    timestamped_clicks = clicks.filter(F.isnotnull("timestamp"))
    return (
        lookup_join(
            timestamped_clicks, build_item_slot_lookup(vocabulary), "item_id", "left"
        )
        .groupBy(F.window("timestamp", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_clicks"),
            F.count_if(F.isnull("item_index")).alias("n_unknown"),
        )
        .withColumn("unknown_share", F.col("n_unknown") / F.col("n_clicks"))
    )


def track_coverage(
    clicks: DataFrame, vocabulary: Sized, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Continuously upsert :func:`hourly_coverage` into a table. Late-arriving rows update their original window."""
    coverage_table = get_coverage_table(clicks.sparkSession, table_path)
    return for_each_batch(
        hourly_coverage(clicks, vocabulary), coverage_table.upsert, options
    )


def get_coverage_table(spark: SparkSession, table_path: str) -> UpsertTable:
    return UpsertTable(spark, table_path, ["hour_start"], _COVERAGE_SCHEMA)
