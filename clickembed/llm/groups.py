"""Skew-tolerant group aggregates, and bounded samples for fitting classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.draws import hash_bucket
from clickembed.operators.joins import shuffle_join
from clickembed.sources.staging import Sized, stage

_N_SALTS = 64


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Append group aggregates to each row, like a window function but without moving a group to one partition.

    Groups are aggregated map-side and joined back with a salt hashed from the ``salt_by`` column. A group's
    aggregates are replicated only for the salts present in its rows, so small groups add no overhead, and
    adaptive query execution can split the join further. The keys must not be null. ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", hash_bucket(_N_SALTS, salt_by))
    salt_bitmask = F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    groups = salted.groupBy(*keys).agg(
        salt_bitmask, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    groups = groups.filter(F.bit_get("salts", "salt") == 1).drop("salts")
    return shuffle_join(salted, groups, [*keys, "salt"]).drop("salt")


def sample_by_hash(table: Sized, hash_key: Column, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest 64-bit ``hash_key``, in ascending order.

    A prefilter keeps about twice that many rows, so the input to the sort does not grow with the table.
    """
    fraction = (2 * n_rows + 64) / max(table.rows, 1)
    return (
        table.frame.filter(hash_key <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_key)
        .limit(n_rows)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int, id_col: str
) -> DataFrame:
    """Sample at most ``max_ids`` labelled ids by hash and return their documents with a ``label`` column.

    Null ids and null labels are ignored, and ids with conflicting labels are treated as unlabelled.
    The limit makes the ids safe to broadcast, so no text is shuffled.
    """
    label = F.col(label_col).cast("int")
    id_labels = labels.filter(F.col(id_col).isNotNull()).groupBy(id_col)
    id_labels = id_labels.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    ).filter("label = highest")
    sampled_labels = sample_by_hash(
        stage(id_labels.drop("highest")), F.xxhash64(id_col), max_ids
    )
    return docs.drop("label").join(F.broadcast(sampled_labels), id_col)
