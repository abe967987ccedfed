"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Every stage accepts an empty table, treats null text as empty, and processes very long text without truncation. Extra
columns pass through unchanged regardless of their names, and only deduplication removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.llm import queries
from clickembed.llm.columns import temp_column_name
from clickembed.llm.decontamination import drop_contaminated
from clickembed.llm.near_duplicates import MinHash, drop_near_duplicates
from clickembed.llm.pii import redact_pii
from clickembed.sources.folders import new_staging_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no trusted documents, nothing is dropped."""
    model = queries.train_quality_model(docs, queries.read(spark, sf_dir, "labels"))
    score_col = temp_column_name()
    return (
        model.score(docs, score_col=score_col)
        .filter(F.col(score_col) >= queries.MIN_QUALITY)
        .drop(score_col)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of duplicate rows.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. Adjust ``n_chars``, if present and not null, by the length change."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    original_length_col = temp_column_name()
    redacted = redact_pii(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of a training sequence, with its token ids. Empty text yields only the EOS token."""
    return queries.build_training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage for the next stage to read."""
    docs = queries.read(spark, sf_dir, "documents")
    staging_path = new_staging_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_path}/{name}")
    return docs
