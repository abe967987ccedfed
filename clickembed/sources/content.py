"""Reader for the catalog table of item description vectors, which is populated by an upstream text model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.tokens import item_token


def read_content(spark: SparkSession, table_name: str) -> DataFrame:
    """Return ``item_id``, ``item_token`` and ``description_embeddings`` from a table or view, without validation."""
    token = item_token(F.col("item_id")).alias("item_token")
    return spark.table(table_name).select("item_id", token, "description_embeddings")
