"""Flatten and clean nested click logs. All transformations support both batch and streaming input."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickembed.sources.schemas import CLICK_FIELDS

DateLike = date | str


def flatten_log(log: DataFrame) -> DataFrame:
    """Flatten nested structs into one column per leaf field, named after that field. Null structs yield nulls."""
    return log.select(*_get_leaf_field_paths(log.schema))


def project_click_columns(log: DataFrame) -> DataFrame:
    """Project the item or location log onto the click schema, filling missing fields with typed nulls."""
    available_paths = set(_get_leaf_field_paths(log.schema))
    columns = [
        (F.col(path) if path in available_paths else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, (path, data_type) in CLICK_FIELDS.items()
    ]
    return log.select(*columns)


def between_dates(df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Filter to rows logged from ``start`` to ``end`` inclusive. Allows partition pruning on ``date``."""
    return df.filter(F.col("date").between(parse_date(start), parse_date(end)))


def extract_item_clicks(item_log: DataFrame) -> DataFrame:
    """Return item clicks with a positive id. Trackers send 0 and -1 for unknown items."""
    return project_click_columns(item_log).filter(F.col("item_id") > 0)


def extract_location_clicks(location_log: DataFrame) -> DataFrame:
    """Return location clicks with a non-null type and id."""
    return project_click_columns(location_log).filter(
        F.isnotnull("location_type") & F.isnotnull("location_id")
    )


def clean_clicks(
    item_log: DataFrame,
    start: DateLike,
    end: DateLike,
    location_log: DataFrame | None = None,
    filter_location_dates: bool = False,
) -> DataFrame:
    """Return item clicks in a date range, optionally unioned with location clicks. The schema is the same either way.

    Location clicks are only filtered by date if ``filter_location_dates`` is set.
    """
    clicks = between_dates(extract_item_clicks(item_log), start, end)
    if location_log is None:
        return clicks
    locations = extract_location_clicks(location_log)
    return clicks.unionByName(
        between_dates(locations, start, end) if filter_location_dates else locations
    )


def parse_date(value: DateLike) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def _get_leaf_field_paths(schema: StructType, prefix: str = "") -> list[str]:
    paths = []
    for field in schema:
        path = prefix + field.name
        paths += (
            _get_leaf_field_paths(field.dataType, f"{path}.")
            if isinstance(field.dataType, StructType)
            else [path]
        )
    return paths
