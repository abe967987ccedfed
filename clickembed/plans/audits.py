"""Data quality checks that quarantine invalid input with a reason instead of failing a long job or dropping it silently."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.tokens import EventNames
from clickembed.operators.clicks import project_click_columns
from clickembed.operators.examples import validate_lines
from clickembed.operators.narratives import EVENT_ORDER, MIN_TOKENS, build_narratives
from clickembed.operators.sessions import session_key_struct, exclude_sessions
from clickembed.operators.validation import validate_events, filter_violations
from clickembed.sources.datasets import read_narratives, write_narratives
from clickembed.sources.event_logs import Paths, read_event_log
from clickembed.sources.narrative_lines import parse_lines
from clickembed.sources.schemas import SEGMENT
from clickembed.sources.staging import Sized, overwrite_partitioned, stage


def audit_events(
    spark: SparkSession,
    paths_by_log: Mapping[str, Paths],
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine events that cannot be tokenized, and return row counts by log name, date and ``verdict``."""
    log_dfs = [
        project_click_columns(read_event_log(spark, paths)).withColumn(
            "log_name", F.lit(name)
        )
        for name, paths in paths_by_log.items()
    ]
    validated_df = validate_events(reduce(DataFrame.unionByName, log_dfs), strict)
    filter_violations(validated_df).write.mode("overwrite").parquet(quarantine_path)
    return validated_df.groupBy("log_name", "date", "verdict").agg(
        F.count("*").alias("n_rows")
    )


def tokenize_with_validation(
    spark: SparkSession,
    log_paths: Paths,
    output_dir: str,
    event_names: EventNames = EventNames(),
    min_tokens: int = MIN_TOKENS,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Tokenize unfiltered logs without skipping any view, and return the narratives and the rejected sessions.

    If a view is missing its payload, the whole session is rejected, with its violation count in ``n_violations`` and
    its first violation in ``error``. With ``strict``, :class:`DataError` is raised instead. The outputs are written
    to the ``narratives`` and ``refused`` subdirectories of ``output_dir``.
    """
    events = project_click_columns(read_event_log(spark, log_paths))
    violations_by_session = filter_violations(
        validate_events(events, strict, event_names)
    ).groupBy(session_key_struct().alias("session"))
    first_error = F.min_by("verdict", F.struct(*EVENT_ORDER)).alias("error")
    rejected_sessions = stage(
        violations_by_session.agg(F.count("*").alias("n_violations"), first_error)
    )
    # Filter the narratives, not the events: with many rejected sessions, filtering events would shuffle the whole log.
    narratives = exclude_sessions(
        build_narratives(events, min_tokens, event_names), rejected_sessions
    )

    rejected_df = rejected_sessions.frame.select("session.*", "n_violations", "error")
    rejected_df.write.mode("overwrite").parquet(f"{output_dir}/refused")
    write_narratives(narratives, f"{output_dir}/narratives")
    return (
        read_narratives(
            spark, f"{output_dir}/narratives", SEGMENT in narratives.columns
        ),
        rejected_df,
    )


def load_examples(
    lines: DataFrame, vocabulary: Sized, output_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse narrative lines once, then write and return the valid examples and the rejected lines with their reasons.

    Both outputs keep the columns that identify a line, such as ``file_path``.
    """
    id_cols = lines.drop("line_text").columns
    validated_df = validate_lines(parse_lines(lines), vocabulary, strict).select(
        *id_cols, "width", "active", "refusal"
    )
    validated_df = validated_df.withColumn(
        "outcome", F.nvl2("refusal", F.lit("refused"), F.lit("example"))
    )
    stored_df = overwrite_partitioned(validated_df, output_dir, "outcome")
    examples_df = stored_df.filter(F.col("outcome") == "example").select(
        *id_cols, "width", "active"
    )
    return examples_df, stored_df.filter(F.col("outcome") == "refused").select(
        *id_cols, "refusal"
    )
