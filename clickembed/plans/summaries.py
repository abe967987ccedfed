"""Daily audience summaries that support queries over any date range without rescanning the log."""

from pyspark.sql import DataFrame

from clickembed.operators.sketches import build_daily_summaries


def write_daily_summaries(clicks: DataFrame, output_dir: str) -> DataFrame:
    """Write one summary per item and day, overwriting only the date partitions in ``clicks``; return the full table."""
    summaries = build_daily_summaries(clicks)
    writer = summaries.hint("rebalance", "date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output_dir, "overwrite", partitionBy="date")
    return clicks.sparkSession.read.schema(summaries.schema).parquet(output_dir)
