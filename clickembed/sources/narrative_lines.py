"""Strict parsing of narrative files that were written by other tools and may contain malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.sources.event_logs import Paths, as_path_list
from clickembed.sources.schemas import EVENT_SCHEMA, N_SEGMENTS, SEGMENT, SESSION_KEY

# Parse string fields as variants, because Spark would otherwise coerce numbers and objects to strings.
_LINE_SCHEMA = (
    "struct<platform: variant, locale_code: variant, visitor_id: variant, session_id: variant, "
    "events: array<struct<item_id: bigint, location_id: bigint, location_type: variant, "
    "event_name: variant>>, narrative: array<variant>, segment: variant, n_segments: variant>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the given directories recursively and return ``file_path`` and ``line_text`` for every line."""
    lines = spark.read.text(as_path_list(paths), recursiveFileLookup=True)
    return lines.select(F.col("_metadata.file_path"), F.col("value").alias("line_text"))


def parse_lines(lines: DataFrame, segmented: bool = False) -> DataFrame:
    """Replace ``line_text`` with a ``status`` and the typed narrative columns.

    Files without ``.json`` in their path are marker or leftover files and are skipped. The status is
    ``ok`` for exactly one JSON object that matches the schema and has a narrative, ``blank`` for whitespace,
    and ``malformed`` otherwise; only ``ok`` lines have values. If ``segmented`` is true, the segment columns
    are added; a line without them is a complete session.
    """
    # Spark ignores anything after the first JSON value, so wrap the line in an object that ends with a sentinel. The
    # sentinel is the line's own hash, which the line cannot contain, so it matches only if the whole wrapper parsed.
    # Embed the line twice: `{},"x":1` is valid in an object and `{}],"x":[1` in an array, but only one value in both.
    text = F.col("line_text")
    sentinel = F.sha2("line_text", 256)
    wrapped_json = F.format_string(
        '{"copy":[%s],"value":%s,"seal":"%s"}', text, text, sentinel
    )
    document = F.from_json(
        wrapped_json,
        f"value {_LINE_SCHEMA}, seal string, damage string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (F.col("document.seal") == sentinel) & F.isnull("document.damage")
    record = F.col("line")
    status = (
        F.when(record["narrative"].isNotNull() & _has_valid_string_fields(record), "ok")
        .when(F.col("line_text").rlike(r"(?U)\S"), "malformed")
        .otherwise("blank")
    )
    column_types = {
        **dict.fromkeys(SESSION_KEY, "string"),
        "events": f"array<{EVENT_SCHEMA}>",
        "narrative": "array<string>",
    }
    parsed_cols = {
        name: F.when(F.col("status") == "ok", record[name].cast(dtype))
        for name, dtype in column_types.items()
    }
    if segmented:
        parsed_cols[SEGMENT] = F.coalesce(record[SEGMENT].try_cast("long"), F.lit(0))
        parsed_cols[N_SEGMENTS] = F.greatest(
            record[N_SEGMENTS].try_cast("long"), F.lit(1)
        )
    return (
        lines.filter(F.col("file_path").contains(".json"))
        .withColumn("document", document)
        .withColumn("line", F.when(is_single_value, F.col("document.value")))
        .withColumn("status", status)
        .withColumns(parsed_cols)
        .drop("line_text", "document", "line")
    )


def _has_valid_string_fields(record: Column) -> Column:
    def is_string_or_null(value: Column) -> Column:
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")

    def is_valid_event(event: Column) -> Column:
        return is_string_or_null(event["location_type"]) & is_string_or_null(
            event["event_name"]
        )

    return (
        F.forall(F.array(*[record[name] for name in SESSION_KEY]), is_string_or_null)
        & F.forall(record["narrative"], is_string_or_null)
        & (record["events"].isNull() | F.forall(record["events"], is_valid_event))
    )
