"""Column expressions that encode page views as tokens."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracker event names for item page views and destination page views.
ITEM_VIEW = "ActivityDetailPageRequest"
LOCATION_VIEW = "DestinationPageRequest"

# Token formats: item 42 is "t42"; location 5 of type "City" is "city;l5".
ITEM_PREFIX = "t"
LOCATION_INFIX = ";l"


class EventNames(NamedTuple):
    item_view: str = ITEM_VIEW
    location_view: str = LOCATION_VIEW


def item_token(item_id: Column) -> Column:
    """Return the token for an item, or null if the id is null."""
    return F.concat(F.lit(ITEM_PREFIX), item_id.cast("long").cast("string"))


def location_token(location_type: Column, location_id: Column) -> Column:
    """Return the token for a location. It includes the type because ids are not unique across types."""
    return F.concat(
        F.lower(location_type),
        F.lit(LOCATION_INFIX),
        location_id.cast("long").cast("string"),
    )


def token_item_id(token: Column) -> Column:
    """Inverse of :func:`item_token`; returns null unless the string exactly matches the item token format."""
    item_id = F.substr(token, F.lit(len(ITEM_PREFIX) + 1)).try_cast("long")
    return F.when(item_token(item_id) == token, item_id)


def event_token(event: Column, event_names: EventNames = EventNames()) -> Column:
    """Return the token for an event struct, or null if it is not an item or location view or has no payload."""
    return F.when(
        event["event_name"] == event_names.item_view, item_token(event["item_id"])
    ).when(
        event["event_name"] == event_names.location_view,
        location_token(event["location_type"], event["location_id"]),
    )


def tokenize(events: Column, event_names: EventNames = EventNames()) -> Column:
    """Convert an event array to tokens, preserving order and skipping events that have no token."""
    return F.array_compact(
        F.transform(events, lambda event: event_token(event, event_names))
    )


def is_item_view() -> Column:
    """Check whether a click row is an item page view, as opposed to a prefetch or another event."""
    return F.col("event_name") == ITEM_VIEW
