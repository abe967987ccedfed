"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.sources.staging import create_local_df

SYLLABLES = [
    "an",
    "be",
    "co",
    "di",
    "el",
    "fu",
    "ga",
    "ho",
    "in",
    "jé",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "pi",
    "ru",
    "st",
]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = [
    "id",
    "address",
    "key",
    "Salt",
    "bucket",
    "size",
    "rank",
    "label",
    "a.b",
    "score",
    "kept",
    "shard",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(rng: random.Random, n_words: int) -> str:
    """Generate capitalised eight-word sentences, three per line."""
    words = make_random_words(rng, n_words)
    sentences = [
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    indices = set(rng.sample(range(len(words)), count))
    return [
        f"x{rng.randrange(10**9)}" if index in indices else word
        for index, word in enumerate(words)
    ]


def make_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a very long word, null ids, a duplicate row and a duplicate id."""
    duplicate_text = make_prose(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, make_prose(rng, 200_000)),
        (9005, "z" * 300_000),
        (9006, "one word\x1c😀"),
        (None, make_prose(rng, 50)),
        (None, None),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, make_prose(rng, 40)),
        (9008, make_prose(rng, 45)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with each of ``COLLIDING_COLUMN_NAMES`` set to ``"extra"``."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced_cols: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert all(
        dict(result.dtypes)[name] == "string"
        for name in COLLIDING_COLUMN_NAMES
        if name not in replaced_cols
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
