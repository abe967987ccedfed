"""Schema definitions for the raw logs and stored datasets."""

SESSION_KEY = ["platform", "locale_code", "visitor_id", "session_id"]
EVENT_FIELDS = ["item_id", "location_id", "location_type", "event_name"]

# ``segment`` is a row's zero-based index among its session's ``n_segments`` segments. Most sessions have only one.
SEGMENT, N_SEGMENTS = "segment", "n_segments"

_COMMON_LOG_SCHEMA = (
    "event_properties struct<timestamp: timestamp_ntz>, header struct<platform: string>, "
    "user struct<visitor_id: string, session_id: string, locale_code: string>, date date, event_name string"
)
ITEM_LOG_SCHEMA = f"item_id bigint, {_COMMON_LOG_SCHEMA}"
LOCATION_LOG_SCHEMA = f"location_id bigint, location_type string, {_COMMON_LOG_SCHEMA}"

# Maps each column of the flattened click table to its field path in the raw logs and its data type.
CLICK_FIELDS = {
    "timestamp": ("event_properties.timestamp", "timestamp_ntz"),
    "platform": ("header.platform", "string"),
    "visitor_id": ("user.visitor_id", "string"),
    "session_id": ("user.session_id", "string"),
    "locale_code": ("user.locale_code", "string"),
    "date": ("date", "date"),
    "event_name": ("event_name", "string"),
    "item_id": ("item_id", "bigint"),
    "location_type": ("location_type", "string"),
    "location_id": ("location_id", "bigint"),
}

SESSION_KEY_SCHEMA = (
    "platform string, locale_code string, visitor_id string, session_id string"
)
EVENT_SCHEMA = "struct<item_id: bigint, location_id: bigint, location_type: string, event_name: string>"
NARRATIVE_SCHEMA = (
    f"{SESSION_KEY_SCHEMA}, events array<{EVENT_SCHEMA}>, narrative array<string>"
)
VOCABULARY_SCHEMA = "item_token string, item_index int"
