"""Read and write vocabularies and narrative datasets as directories of JSON Lines files.

Writers overwrite the target directory. Readers use an explicit schema, because JSON omits null
fields and a schema cannot be inferred from an empty dataset, and they fail on malformed lines.
Output in or under a directory whose name ends in ``.gz`` is gzipped; readers accept both forms.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickembed.sources import schemas
from clickembed.sources.event_logs import Paths, as_path_list
from clickembed.sources.folders import list_committed_versions

GZIP_SUFFIX = ".gz"

_APPEND_FOLDER_PREFIX = "added-after"
_SINGLE_SEGMENT_DEFAULTS = {schemas.SEGMENT: 0, schemas.N_SEGMENTS: 1}


def write_vocabulary(vocabulary: DataFrame, path: str) -> int:
    """Write ``item_token`` and ``item_index`` and return the number of items."""
    return _write_json_lines(
        vocabulary.select("item_token", "item_index"), path, F.lit(True)
    )


def append_to_vocabulary(new_items: DataFrame, path: str, after_index: int) -> int:
    """Write new items to a subdirectory, which readers ignore until the write is committed."""
    return write_vocabulary(new_items, f"{path}/{_APPEND_FOLDER_PREFIX}-{after_index}")


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary, including all committed appends."""
    append_paths = list_committed_versions(spark, path, _APPEND_FOLDER_PREFIX).values()
    return _read_json_lines(spark, [path, *append_paths], schemas.VOCABULARY_SCHEMA)


def with_segment_numbers(sessions: DataFrame) -> DataFrame:
    """Add the segment columns if they are missing, treating each row as a single-segment session."""
    if schemas.SEGMENT in sessions.columns:
        return sessions
    return sessions.withColumns(
        {
            name: F.lit(value).cast("long")
            for name, value in _SINGLE_SEGMENT_DEFAULTS.items()
        }
    )


def write_narratives(narratives: DataFrame, path: str) -> int:
    """Write one line per segment, including ``segment`` and ``n_segments``, and return the number of sessions."""
    return _write_json_lines(
        with_segment_numbers(narratives), path, F.col(schemas.SEGMENT) == 0
    )


def read_narratives(
    spark: SparkSession, paths: Paths, segmented: bool = True
) -> DataFrame:
    """Read narratives from directories or files. A line without segment numbers is a complete session.

    Pass ``segmented=False`` if the dataset is known to have one line per session, so that downstream
    steps can skip segment handling.
    """
    if not segmented:
        return _read_json_lines(spark, paths, schemas.NARRATIVE_SCHEMA)
    df = _read_json_lines(
        spark,
        paths,
        ", ".join(
            [
                schemas.NARRATIVE_SCHEMA,
                *(f"{name} bigint" for name in _SINGLE_SEGMENT_DEFAULTS),
            ]
        ),
    )
    return df.fillna(_SINGLE_SEGMENT_DEFAULTS)


def _write_json_lines(df: DataFrame, path: str, count_condition: Column) -> int:
    observation = Observation()
    compression = "gzip" if f"{GZIP_SUFFIX}/" in f"{path}/" else None
    df.observe(observation, F.count_if(count_condition).alias("lines")).write.json(
        path, "overwrite", compression
    )
    return observation.get["lines"]


def _read_json_lines(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    return spark.read.json(
        as_path_list(paths), schema=schema, mode="FAILFAST", pathGlobFilter="*.json*"
    )
