import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickembed.limits import BROADCAST_BYTES
from clickembed.llm import queries, substrings
from clickembed.llm.substrings import remove_repeated_passages
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_random_words,
    make_edge_case_rows,
    replace_random_words,
    words_of,
)


def assert_equals_brute_force(result, rows, width):
    def extract_ngrams(words):
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(words_of(text))
    )
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        words = words_of(row.text)
        repeat_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.kept_text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.kept_text == (row.text or "")


def make_corpus_with_repeats(rng):
    passages = [make_random_words(rng, length) for length in (6, 34, 35, 36, 90)]
    rows = [
        (1000, "again " * 500),
        (1001, "tick tock " * 19),
        (1002, " ".join(make_random_words(rng, 50) * 2)),
    ]
    rows += [(1100 + i, " ".join(rng.choices("ab", k=300))) for i in range(10)]
    for doc_id in range(150):
        words = [
            *make_random_words(rng, rng.randint(0, 50)),
            *replace_random_words(rng, rng.choice(passages), rng.randint(0, 1)),
        ]
        words += make_random_words(rng, rng.randint(0, 50))
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("width", "hot_run_count", "batch_rows"),
    [(35, 4, 7), (12, 256, 50), (3, 4, 10_000)],
)
def test_substring_deduplication_matches_brute_force(
    spark, configure, width, hot_run_count, batch_rows
):
    configure(
        {
            BROADCAST_BYTES.key: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    rows = make_corpus_with_repeats(random.Random(width))
    result = remove_repeated_passages(
        documents(spark, rows), width, hot_run_count=hot_run_count
    )
    assert_equals_brute_force(result, rows, width)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(random.Random(5))
    rows.append((1, " ".join(words_of(rows[3][1])[-40:])))
    result = remove_repeated_passages(
        documents(spark, rows).withColumnRenamed("kept", "n_words"), 35
    )
    assert_equals_brute_force(result, rows, 35)
    assert_extra_columns_preserved(result, "kept")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_ngrams(spark, rows):
    assert_equals_brute_force(
        remove_repeated_passages(documents(spark, rows)), rows, 50
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(6)
    passage = make_random_words(rng, 60)
    rows = [
        (
            n,
            " ".join(
                [*make_random_words(rng, 40), *passage, *make_random_words(rng, 40)]
            ),
        )
        for n in range(1000)
    ]
    texts = documents(spark, rows).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    shuffle_plan = substrings._plan_shuffle(
        texts.select("text"), 5, substrings.HOT_NGRAM_MIN_COUNT
    )
    bucket_counts = (
        substrings._extract_super_kmers(texts, 35, 5, shuffle_plan)
        .groupBy("bucket")
        .count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] < 50


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        queries.REPEATED_PASSAGES_SQL,
        data_dir,
    )
