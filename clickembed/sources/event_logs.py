"""Readers for the raw page-view logs: nested Parquet files whose schema has evolved over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickembed.sources.folders import is_file

Paths = str | Sequence[str]


def as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_event_log(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read log files into one DataFrame, merging schemas by field name at any depth; missing fields are null."""
    return spark.read.option("mergeSchema", True).parquet(*as_path_list(paths))


def stream_event_log(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from a log directory as they arrive. If ``path`` is a file, stream only that file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if is_file(spark, path):
        # The streaming file source accepts only directories and glob patterns.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
