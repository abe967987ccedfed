import random
import re
from collections import Counter

import pytest

from clickembed.llm import queries
from clickembed.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    NAVIGATION_LABELS,
    clean_lines,
    with_text_statistics,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    words_of,
)


def brute_force_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_statistics(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(14)
    fragments = ["a ", "a ", "a ", "b ", "é😀 ", "\n", "\n", " \t", "#", "<", "\r\n"]
    rows = [
        *make_edge_case_rows(rng),
        *[
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
            for n in range(400)
        ],
    ]
    rows += [(500, "same " * 100_000), (501, make_prose(rng, 50_000) * 2)]
    result = with_text_statistics(
        documents(spark, rows).withColumnRenamed("kept", "N_WORDS")
    )
    actual = result.collect()
    assert len(actual) == len(rows) and all(
        extract_statistics(row) == brute_force_statistics(row.text) for row in actual
    )
    assert_extra_columns_preserved(result, "kept")


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = make_prose(random.Random(15), 120)
    # Synthetic web page header and footer lines.
    boilerplate = [
        "Home | About us | Shop | Help",
        "» Sign in",
        "© 2020. All Rights Reserved.",
        "BUY!! NOW!! ok",
        "no mark",
    ]
    rows = [
        (1, "\n".join([*boilerplate[:2], body, "", *boilerplate[2:]])),
        (2, "\n".join([*boilerplate, "Too little is left."])),
    ]
    rows.append((3, body))
    rows_by_id = {
        row.doc_id: row for row in clean_lines(documents(spark, rows)).collect()
    }
    assert [(rows_by_id[n].clean_text, rows_by_id[n].kept) for n in (1, 2, 3)] == [
        (body + "\n", True),
        ("Too little is left.", False),
        (body, True),
    ]
    assert (
        rows_by_id[1].n_navigation_lines,
        rows_by_id[1].n_boilerplate_lines,
        rows_by_id[1].n_punctuation_lines,
    ) == (2, 1, 2)
    assert rows_by_id[2].lost_share == pytest.approx(
        len("".join(boilerplate)) / (len("".join(boilerplate)) + 19)
    )


def test_line_rules_match_brute_force(spark):
    def find_violated_rule(line: str) -> str | None:
        n_words = len(words_of(line))
        n_separators = len(re.findall("[|»›•·]| [>/] ", line))
        is_menu = n_separators >= 2 and n_words - n_separators <= 3 * (n_separators + 1)
        if is_menu or re.sub(r"^\W+|\W+$", "", line.lower()) in NAVIGATION_LABELS:
            return "navigation"
        if n_words <= 20 and any(
            phrase in line.lower() for phrase in BOILERPLATE_PHRASES
        ):
            return "boilerplate"
        is_fragment = 0 < n_words < 8 and not set(line) & set(".!?:;…。！？")
        return (
            "punctuation"
            if is_fragment or len(re.findall("[!?#*$%&=~^]{2,}", line)) > 0.3 * n_words
            else None
        )

    rng = random.Random(17)
    fragments = [
        *["word "] * 6,
        "é ",
        ". ",
        "\n",
        "\n",
        "| ",
        "> ",
        "!!",
        "#",
        "Home",
        "Sign In",
        "Powered by ",
        "a b c ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(500)
    ]
    for row in clean_lines(documents(spark, rows)).collect():
        lines = row.text.split("\n")
        violation_counts, valid_lines = Counter(map(find_violated_rule, lines)), [
            line for line in lines if not find_violated_rule(line)
        ]
        removed_fraction = (len("".join(lines)) - len("".join(valid_lines))) / max(
            len("".join(lines)), 1
        )
        assert all(
            row[f"n_{rule}_lines"] == violation_counts[rule]
            for rule in ("navigation", "boilerplate", "punctuation")
        )
        assert (row.clean_text, row.lost_share) == (
            "\n".join(valid_lines),
            removed_fraction,
        )
        assert row.kept == (removed_fraction <= 0.4 and any(map(words_of, valid_lines)))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(random.Random(16))
    result = clean_lines(documents(spark, rows))
    actual = result.collect()
    assert len(actual) == len(rows) and all(
        row.kept == (len(words_of(row.text)) > 1) for row in actual
    )
    assert {(row.clean_text, row.lost_share) for row in actual if not row.text} == {
        ("", 0.0)
    }
    assert_extra_columns_preserved(result, "kept")
    assert clean_lines(with_text_statistics(documents(spark, []))).collect() == []


def test_report_keeps_high_quality_documents_without_python_udfs_or_shuffles(
    spark, larger_data_dir
):
    report = queries.quality_rules(spark, larger_data_dir)
    assert not any(
        node in get_executed_plan(report) for node in ("Exchange", "Python", "Arrow")
    )
    docs, labels = (
        queries.read(spark, larger_data_dir, name) for name in ("documents", "labels")
    )
    rows = report.join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    for row in rows:
        assert extract_statistics(row) == brute_force_statistics(row.text)
        assert row.base_failed == (
            row.n_words < 10 or row.n_repeat_words > row.n_words / 5
        )
        assert not (row.base_failed and row.kept)
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label and not row.base_failed]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) > 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.1 * len(low_quality_kept)
