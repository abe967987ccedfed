"""Deduplicate and validate item description vectors, and align them with the vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.vectors import all_finite, is_nonzero_vector, zeros
from clickembed.operators.joins import lookup_join
from clickembed.operators.validation import DataError, raise_if_any
from clickembed.sources.staging import Sized, stage

# Embedding dimension of the text model.
CONTENT_WIDTH = 768


def is_valid_vector(width: int = CONTENT_WIDTH) -> Column:
    """Return whether the description vector has exactly ``width`` elements, all finite."""
    vector = F.col("description_embeddings")
    return (F.size(vector) == width) & all_finite(vector)


def get_items_with_vectors(
    content: DataFrame, key: str = "item_id", width: int = CONTENT_WIDTH
) -> DataFrame:
    """Return the distinct keys that have a valid vector, with ``has_vector`` set to true."""
    return (
        content.filter(is_valid_vector(width))
        .select(key, F.lit(True).alias("has_vector"))
        .distinct()
    )


def deduplicate_item_vectors(
    content: DataFrame, key: str = "item_id", width: int = CONTENT_WIDTH
) -> DataFrame:
    """Return one valid ``vector`` per key, taking the maximum so that the result is independent of row order."""
    max_vector = F.max(
        F.when(is_valid_vector(width), F.col("description_embeddings"))
    ).alias("vector")
    return (
        content.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(max_vector)
        .filter(F.isnotnull("vector"))
    )


def get_nonzero_vectors(content: DataFrame, width: int = CONTENT_WIDTH) -> DataFrame:
    """Return ``id`` and ``vector`` for items with a valid, nonzero vector, as cosine similarity requires."""
    vectors = deduplicate_item_vectors(content, width=width).filter(
        is_nonzero_vector(F.col("vector"))
    )
    return vectors.withColumnRenamed("item_id", "id")


def add_item_indices(content: DataFrame, vocabulary: Sized) -> DataFrame:
    """Add ``item_index`` to the content rows, dropping items that are not in the vocabulary."""
    return lookup_join(content, vocabulary, "item_token")


def get_slot_vectors(
    content: DataFrame, vocabulary: Sized, width: int = CONTENT_WIDTH
) -> DataFrame:
    """Return ``item_index`` and ``vector`` for vocabulary items, dropping others before the deduplication shuffle."""
    return deduplicate_item_vectors(
        add_item_indices(content, vocabulary), "item_index", width
    )


def content_matrix(
    content: DataFrame, vocabulary: Sized, width: int = CONTENT_WIDTH
) -> Sized:
    """Build the autoencoder's frozen input: one ``embedding`` per slot, zero-filled where missing.

    Raises :class:`DataError` unless every slot, including slot 0, has exactly one row of the expected width.
    """
    reserved_slot = content.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("item_index")
    )
    slots = vocabulary.frame.unionByName(reserved_slot, allowMissingColumns=True)
    matrix = slots.join(
        get_slot_vectors(content, vocabulary, width), "item_index", "left"
    ).select(
        "item_index",
        "item_token",
        F.isnotnull("vector").alias("has_vector"),
        F.coalesce("vector", zeros(width, "float")).alias("embedding"),
    )
    staged = stage(matrix, full_width=F.count_if(F.size("embedding") == width))
    if not staged.rows == staged.stats["full_width"] == vocabulary.rows + 1:
        raise DataError(
            f"expected {vocabulary.rows + 1} content vectors of width {width}, "
            f"found {staged.stats['full_width']} in {staged.rows} rows"
        )
    return staged


def validate_vectors(
    content: DataFrame,
    vocabulary: DataFrame,
    width: int = CONTENT_WIDTH,
    strict: bool = False,
) -> DataFrame:
    """Return the ``status`` of every catalog or vocabulary item: missing, duplicate, wrong_width, bad_value or ok.

    Missing vectors are allowed because they are zero-filled. If ``strict`` is set, any other problem with a
    vocabulary item raises :class:`DataError`.
    """
    vector = F.col("description_embeddings")
    item_stats = (
        content.filter(F.isnotnull("item_token"))
        .groupBy("item_token")
        .agg(
            F.count(vector).alias("n_vectors"),
            F.bool_and(F.array_size(vector) == width).alias("right_width"),
            F.bool_or(all_finite(vector)).alias("finite"),
        )
    )
    status = (
        F.when(F.col("n_vectors") == 0, "missing")
        .when(F.col("n_vectors") > 1, "duplicate")
        .when(~F.col("right_width"), "wrong_width")
        .when(~F.col("finite"), "bad_value")
        .otherwise("ok")
    )
    report = (
        item_stats.join(vocabulary, "item_token", "full")
        .fillna({"n_vectors": 0})
        .select(
            "item_token",
            F.col("item_index").cast("int"),
            "n_vectors",
            status.alias("status"),
        )
    )
    if strict:
        invalid_items = report.filter(
            F.isnotnull("item_index") & ~F.col("status").isin("ok", "missing")
        )
        raise_if_any(
            invalid_items,
            "the description vector of {item_token} is unusable: {status}",
        )
    return report
