import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickembed.sources.staging import materialise, create_local_df
from tests.llm.corpora import (
    documents,
    make_random_words,
    make_edge_case_rows,
    make_prose,
)


def write_tables(spark, output_dir, rows, labels, benchmark_items) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with junk (ids 400+), two duplicates, a leaked benchmark item and a fake email."""
    rng = random.Random(25)
    rows = [(n, make_prose(rng, rng.randint(80, 200))) for n in range(300)]
    rows += [
        (400 + n, "!! ".join(make_random_words(rng, 90)).upper()) for n in range(60)
    ]
    benchmark_text = make_prose(rng, 24)
    rows += [
        (300, rows[5][1]),
        (301, rows[6][1] + " More."),
        (302, f"{make_prose(rng, 96)} {benchmark_text}"),
    ]
    rows += [(303, f"{make_prose(rng, 192)} Ask nobody@mail.test today.")]
    labels = [*[(n, 1) for n in range(0, 300, 2)], (None, 1), (7, None)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_drops_or_modifies_expected_documents(spark, tables):
    docs = source_df = spark.read.parquet(f"{tables}/documents.parquet")
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialise(stage(spark, docs, tables))
        assert docs.dtypes == source_df.dtypes
        affected_ids[name] = {
            row.doc_id for row in set(input_df.collect()) - set(docs.collect())
        }
    expected = {
        "quality_classifier": set(range(400, 460)),
        "near_dedup": {300, 301},
        "decontamination": {302},
    }
    assert affected_ids == expected | {"pii": {303}}
    redacted = docs.filter("doc_id = 303").first()
    assert redacted.text.endswith("Ask [EMAIL] today.") and redacted.n_chars == len(
        redacted.text
    )


def test_run_packs_exactly_the_retained_documents(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    packed = (
        pieces.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("placed"))
        .collect()
    )
    assert sorted(row.doc_id for row in packed) == [*range(300), 303]
    assert all(row.placed == row.doc_tokens for row in packed)


def test_every_stage_handles_edge_case_rows(spark, tables):
    rows = make_edge_case_rows(random.Random(26))
    docs = materialise(
        documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    )
    results = {
        name: stage(spark, docs, tables).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert sum(piece.start == 0 for piece in results.pop("packing")) == len(rows)
    assert len(results["near_dedup"]) == len(set(rows)) and len(results["pii"]) == len(
        rows
    )
    assert all(
        set(stage_rows) == set(docs.collect()) for stage_rows in results.values()
    )


def test_redaction_does_not_require_length_column(spark, tables):
    docs = documents(spark, [(1, "Ask nobody@mail.test today.")])
    assert (
        corpus_pipeline.redact(spark, docs, tables).first().text == "Ask [EMAIL] today."
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
