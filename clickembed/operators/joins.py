"""Join helpers that handle data skew and never broadcast a table of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from clickembed.sources.staging import Sized, materialise

# Only the most frequent keys are salted, which caps the hot key list at 2 MB. Any other key accounts for
# at most 1 / MAX_SALTED_KEYS of the rows and is joined as usual.
MAX_SALTED_KEYS = 100_000

# Key frequencies in a stream cannot be counted in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32


def lookup_join(
    facts: DataFrame, lookup: Sized, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    A small lookup table is broadcast. Otherwise, each hot key is salted into a number of buckets
    proportional to its row count, and only the lookup rows for those keys are replicated.
    """
    if lookup.fits(BROADCAST_BYTES):
        return facts.join(lookup.join_side(), key, how)
    if facts.isStreaming:
        return _salted_join(facts, lookup.frame, key, how, F.lit(STREAM_SALT_BUCKETS))

    n_buckets = F.ceil(F.count("*") / HOT_KEY_ROWS.of(facts.sparkSession)).alias("ways")
    hot_keys = (
        facts.groupBy(F.xxhash64(key).alias("hot_hash"))
        .agg(n_buckets)
        .filter(F.col("ways") > 1)
    )
    hot_keys = F.broadcast(
        materialise(hot_keys.orderBy(F.desc("ways")).limit(MAX_SALTED_KEYS))
    )
    join_sides = [
        df.join(hot_keys, F.xxhash64(key) == F.col("hot_hash"), "left")
        for df in (facts, lookup.frame)
    ]
    return _salted_join(*join_sides, key, how, F.coalesce("ways", F.lit(1)))


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for two tables that both grow with the data.

    Spark's size estimates count each array as a single element, so without the hint it might broadcast
    a table of vectors that is hundreds of times larger than estimated.
    """
    return left.join(right.hint("merge"), on, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, n_buckets: Column
) -> DataFrame:
    # Salt by source partition id, which is stable across task retries, unlike a random salt.
    salted = facts.withColumn("salt", F.pmod(F.spark_partition_id(), n_buckets)).drop(
        "hot_hash", "ways"
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("hot_hash", "ways")
    return shuffle_join(salted, replicated, [key, "salt"], how).drop("salt")
