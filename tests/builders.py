"""Builders for small test inputs. All visitors, sessions and vectors are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickembed.functions.tokens import ITEM_VIEW, LOCATION_VIEW
from clickembed.operators.vocabulary import stage_and_validate_vocabulary
from clickembed.sources import schemas
from clickembed.sources.staging import Sized, create_local_df

MAY_1 = datetime(2024, 5, 1)
CLICK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, (_, data_type) in schemas.CLICK_FIELDS.items()
)


def view(
    visitor_id: str | None, item_id: int | None, minute: int | None = 0, **overrides
) -> dict:
    """Build a flattened item view event, timestamped ``minute`` minutes after the start of May 2024."""
    timestamp = None if minute is None else MAY_1 + timedelta(minutes=minute)
    click = dict.fromkeys(schemas.CLICK_FIELDS) | {
        "platform": "web",
        "locale_code": "en-US",
        "session_id": "s1",
    }
    click |= {
        "timestamp": timestamp,
        "date": (timestamp or MAY_1).date(),
        "event_name": ITEM_VIEW,
    }
    return click | {"visitor_id": visitor_id, "item_id": item_id} | overrides


def location_view(
    visitor_id: str, location_type: str | None, location_id: int | None, minute: int = 0
) -> dict:
    payload = {
        "event_name": LOCATION_VIEW,
        "location_type": location_type,
        "location_id": location_id,
    }
    return view(visitor_id, None, minute, **payload)


def make_messy_views(count: int, seed: int = 0) -> list[dict]:
    """Generate views with null keys and timestamps, ties, duplicates, late dates, other event names and key skew."""
    rng = np.random.default_rng(seed)

    def random_choice(*options):
        return options[rng.integers(len(options))]

    views = [
        view(
            random_choice(None, "", " a", "A", *"abcdefghijkl"),
            random_choice(1, 2, 2, 3, 5, 7, 10, 11, 20, 10**10),
            random_choice(None, *range(20)),
            session_id=random_choice("s1", "s1", None),
            event_name=random_choice(None, ITEM_VIEW + " ", *[ITEM_VIEW] * 10),
            date=date(2024, 5, random_choice(1, 2, 3, 4)),
        )
        for _ in range(count)
    ]
    null_key = dict.fromkeys(schemas.SESSION_KEY)
    return (
        views
        + [click | null_key for click in views[: count // 3]]
        + [view(None, 2) | null_key] * (count // 6)
    )


def reference_narratives(
    views: Iterable[dict], min_tokens: int = 1
) -> dict[tuple, list[str]]:
    sessions = {}
    for click in sorted(
        views, key=lambda click: (click["timestamp"] or datetime.min, click["item_id"])
    ):
        if click["event_name"] == ITEM_VIEW:
            sessions.setdefault(session_of(click), []).append(f"t{click['item_id']}")
    return {
        session_key: tokens
        for session_key, tokens in sessions.items()
        if len(tokens) >= min_tokens
    }


def session_of(row) -> tuple:
    return tuple(row[name] for name in schemas.SESSION_KEY)


def collect_by_session(df: DataFrame, column: str = "narrative") -> dict[tuple, object]:
    rows = df.collect()
    values = {session_of(row): row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def make_clicks_df(spark: SparkSession, clicks: Sequence[dict]) -> DataFrame:
    return create_local_df(spark, clicks, CLICK_SCHEMA).repartition(3)


def to_raw_log_row(click: dict) -> dict:
    """Convert a flattened click to a nested raw log row."""
    user = {name: click[name] for name in ("visitor_id", "session_id", "locale_code")}
    envelope = {
        "event_properties": {"timestamp": click["timestamp"]},
        "header": {"platform": click["platform"]},
    }
    return (
        click
        | envelope
        | {"user": user if any(value is not None for value in user.values()) else None}
    )


def write_log(
    path: Path, clicks: Iterable[dict], schema: str = schemas.ITEM_LOG_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [to_raw_log_row(click) for click in clicks]
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )
    return str(path)


def make_vocabulary(spark: SparkSession, item_ids: Iterable[int]) -> Sized:
    entries = [
        (f"t{item_id}", index) for index, item_id in enumerate(item_ids, start=1)
    ]
    return stage_and_validate_vocabulary(
        create_local_df(spark, entries, schemas.VOCABULARY_SCHEMA)
    )


def make_content_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a content catalog from ``(item_id, vector)`` pairs."""
    entries = [
        (item_id, None if item_id is None else f"t{item_id}", vector)
        for item_id, vector in rows
    ]
    return create_local_df(
        spark,
        entries,
        "item_id bigint, item_token string, description_embeddings array<float>",
    )


def make_vectors_df(
    spark: SparkSession, vectors: np.ndarray, first_id: int = 0
) -> DataFrame:
    rows = list(enumerate(vectors.tolist(), start=first_id))
    return create_local_df(spark, rows, "id bigint, vector array<double>").repartition(
        3
    )


def make_two_topic_narratives(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate narratives that each sample from either items 1 to 15 or items 16 to 30."""
    rng = np.random.default_rng(seed)
    rows = [
        (i, [f"t{item}" for item in rng.integers(1, 16, 12) + 15 * (i % 2)])
        for i in range(count)
    ]
    return create_local_df(spark, rows, "narrative_id bigint, narrative array<string>")


def make_two_topic_content(spark: SparkSession, dim: int) -> DataFrame:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(2, dim))
    vectors = [
        (item, (centroids[item // 16] + 0.3 * rng.normal(size=dim)).tolist())
        for item in range(1, 31)
    ]
    return make_content_df(spark, vectors)
