"""Predefined reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``benchmark`` (``item_id``, ``text``). Where DuckDB can reproduce a report's columns exactly, the equivalent SQL
follows the function.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.llm import quality_classifier, toxicity
from clickembed.llm.decontamination import mark_contamination
from clickembed.llm.groups import sample_labelled_docs
from clickembed.llm.licenses import scan_licenses
from clickembed.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from clickembed.llm.near_duplicates import MinHash, mark_near_duplicates
from clickembed.llm.packing import pack_documents, explode_packed_pieces
from clickembed.llm.pii import find_pii
from clickembed.llm.quality_rules import clean_lines, with_text_statistics
from clickembed.llm.search import LexicalIndex
from clickembed.llm.sharding import assign_shards
from clickembed.llm.substrings import remove_repeated_passages
from clickembed.llm.terms import TERM_PATTERN
from clickembed.llm.tokenizing import TokenizerFile

MIN_QUALITY, MIN_TOXICITY = 0.3, 0.7

# Columns hashed into a document's Merkle leaf, in addition to its text.
_METADATA_COLUMNS = ["doc_id", "source", "lang", "n_chars"]

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM_PATTERN}')"""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of email addresses, IP addresses, cards and phone numbers, plus all PII spans."""
    base_kinds = ["email", "ip", "card", "phone"]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, longest overlap in words and matching benchmark items."""
    contamination_df = mark_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("overlaps.n_words"), F.lit(0)).alias("longest_overlap"),
        F.array_join(
            F.sort_array(F.array_distinct("overlaps.item_id")).cast("array<string>"),
            ",",
        ).alias("items"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word passages, and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), 35
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"\x20\s+|[\x09-\x0D]\s*", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN string_agg(word, ' ')
        OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
    FROM words),
counted AS (SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc) GROUP BY doc, doc_id"""


def train_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Train the quality model on positive labels outside the held-out fold (one of five). No other labels are used."""
    positive_labels = labels.filter(~_is_in_fold(5, 0) & (F.col("quality") == 1))
    trusted_df = sample_labelled_docs(
        docs, positive_labels, "quality", quality_classifier.MAX_EXAMPLES, "doc_id"
    )
    return quality_classifier.fit_quality_model(trusted_df, docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels for a fifth of the ids are held out from training."""
    docs = read(spark, data_dir, "documents")
    return _select_predictions(
        train_quality_model(docs, read(spark, data_dir, "labels")).score(docs),
        _is_in_fold(5, 0),
        MIN_QUALITY,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. Labels for a third of the ids are held out from training."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    train_df = sample_labelled_docs(
        docs,
        labels.filter(~_is_in_fold(3, 1)),
        "toxic",
        toxicity.MAX_EXAMPLES,
        "doc_id",
    )
    return _select_predictions(
        toxicity.fit_toxicity_model(train_df, docs).score(docs),
        _is_in_fold(3, 1),
        MIN_TOXICITY,
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with its token ids and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces_df = explode_packed_pieces(
        pack_documents(docs, TokenizerFile(path, by_word=True), end_id=1, capacity=2048)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read(spark, data_dir, "documents")).drop("token_ids")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is too short or repetitive, and whether it is kept after cleaning."""
    cleaned_df = clean_lines(with_text_statistics(read(spark, data_dir, "documents")))
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return cleaned_df.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *[
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "lost_share",
        ],
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 on five-word shingles."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs, MinHash(threshold=0.85)).drop("text")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, ordered so that identical texts are adjacent."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 8).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    sizes_df = read(spark, data_dir, "documents").select(
        "doc_id", size, checksum, F.xxhash64(text).alias("text_hash")
    )
    sharded_df = assign_shards(
        sizes_df, 24, F.col("size"), ["doc_id"], group=F.col("text_hash")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "in_hot_group",
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return LexicalIndex.build(read(spark, data_dir, "documents")).search(
        read(spark, data_dir, "benchmark"), k=10
    )


BEST_MATCHES_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_TERMS_SQL} AS terms FROM documents),
totals AS (SELECT count(*) FILTER (len(terms) > 0) AS n_docs, sum(len(terms))::BIGINT AS n_terms FROM docs),
postings AS MATERIALIZED (
    SELECT *, count(*) AS tf FROM (SELECT doc, doc_id, len(terms) AS n, unnest(terms) AS term FROM docs) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_docs),
asked AS (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), totals GROUP BY item_id, doc, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mentions and positions, plus labels and best similarity over all matches."""
    return (
        scan_licenses(read(spark, data_dir, "documents"))
        .summary()
        .select(
            "doc_id",
            "n_words",
            F.col("n_names").alias("n_base"),
            F.col("first_name").alias("first_word"),
            F.col("last_name").alias("last_word"),
            F.array_join("named", ",").alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


# Covers only the license scan columns that do not depend on edit distance.
LICENSE_NAMES_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_TERMS_SQL} AS words FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs),
phrases AS (
    SELECT doc, place, string_agg(word || ' ', '')
        OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase FROM words),
names(name, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
        ('mit license ', 'mit')),
found AS (FROM phrases JOIN names ON starts_with(phrase, name))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN found USING (doc) GROUP BY doc, doc_id"""


def verify_document_copies(docs: DataFrame, copy_col: str) -> DataFrame:
    """Build a Merkle manifest with one subtree per source, and verify each document's ``copy_col`` text against it.

    Each row has the document's manifest digests, the ``folded_root`` recomputed from the copy and its inclusion
    proof, and a ``verified`` flag that is true if the roots match.
    """
    entries_df = build_manifest(
        docs,
        [*_METADATA_COLUMNS, "text"],
        carried=leaf_digest(*_METADATA_COLUMNS, copy_col),
    ).entries
    recomputed_df = entries_df.select(
        F.col("id").alias("doc_id"),
        *["leaf", "subroot", "root"],
        proof_digest(F.col("proof")).alias("proof_sha256"),
        compute_root_from_proof(F.col("carried"), F.col("proof")).alias("folded_root"),
    )
    return recomputed_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def _is_in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
