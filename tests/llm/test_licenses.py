"""Test license scanning against SQL and a brute-force search, on the sample corpus and on synthetic texts."""

import random
import re

from clickembed.limits import BROADCAST_BYTES
from clickembed.llm import licenses, queries
from clickembed.llm.license_templates import NAME, NOTICE, TEMPLATES, Template
from clickembed.llm.licenses import scan_licenses
from clickembed.llm.terms import TERM_PATTERN
from clickembed.sources.staging import create_local_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    make_random_words,
    make_edge_case_rows,
    make_prose,
)

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.kind == NOTICE
}


def terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def reference_template_matches(rows: list[tuple], templates) -> list[tuple]:
    """Return every exact phrase match of the non-notice templates."""
    phrases = [
        (template, terms(template.text))
        for template in templates
        if template.kind != NOTICE
    ]
    first_terms = {phrase[0] for _, phrase in phrases if phrase}
    return [
        (doc_id, template.kind, template.label, start, start + len(phrase), 1.0)
        for doc_id, words in ((doc_id, terms(text)) for doc_id, text in rows)
        for start, word in enumerate(words)
        if word in first_terms
        for template, phrase in phrases
        if phrase and words[start : start + len(phrase)] == phrase
    ]


def test_report_matches_sql_and_adds_labels(spark, larger_data_dir):
    report = queries.license_scan(spark, larger_data_dir)
    assert_matches_sql(
        report.drop("labels", "score"), queries.LICENSE_NAMES_SQL, larger_data_dir
    )
    rows = report.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert {("cc-by,cc-by-nc", 1), ("all-rights-reserved", 1), ("", 0)} <= {
        (row.labels, row.score) for row in rows
    }


def test_phrase_spans_match_brute_force_with_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "GNU",
        "general public license",
        "public",
        "MIT",
        "license",
        "apache",
        "cc",
        "BY",
        "nc",
        "version 2",
        "0",
    ]
    rows = [
        (doc_id, "".join(f + rng.choice(" -\n_") for f in rng.choices(fragments, k=80)))
        for doc_id in range(200)
    ]
    rows += [
        (300, "mit license"),
        (300, "mit license"),
        (None, "cc by " * 5000),
        (301, "MİT license, mit licenseé"),
    ]
    rows += [
        (302, make_prose(rng, 100_000) + " Apache License"),
        *make_edge_case_rows(rng),
    ]
    scan = scan_licenses(documents(spark, rows))

    expected = reference_template_matches(rows, TEMPLATES)
    assert_same_rows(scan.spans.drop("row").collect(), expected)
    summaries = scan.summary().collect()
    assert_same_rows(
        [row[:2] for row in summaries],
        [(doc_id, len(terms(text))) for doc_id, text in rows],
    )
    assert sum(row.n_names for row in summaries) == sum(
        span[1] == NAME for span in expected
    )


def test_edited_notices_are_scored_by_edit_distance(spark):
    rng, rows, expected = random.Random(1), [], []
    for label, notice in NOTICES.items():
        words = terms(notice)
        # Each synthetic edit falls within text that related notices have in common.
        variants = {
            0: words,
            1: words[:3] + words[4:],
            3: [*words[:4], "x", "y", *words[4:8], "z", *words[9:]],
        }
        for n_edits, variant in variants.items():
            start = rng.randrange(40)
            rows.append(
                (
                    len(rows),
                    " ".join(
                        make_random_words(rng, start)
                        + variant
                        + make_random_words(rng, 30)
                    ),
                )
            )
            expected.append(
                (
                    len(rows) - 1,
                    label,
                    start,
                    start + len(variant),
                    1 - n_edits / len(words),
                )
            )
    spans = scan_licenses(documents(spark, rows)).spans.filter(f"kind = '{NOTICE}'")
    assert_same_rows(spans.drop("row", "kind").collect(), expected)


def test_rejects_partial_or_reordered_notices_and_separates_adjacent_notices(spark):
    words = terms(NOTICES["mit"])
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[25:] + words[:25])),
        (3, " ".join(random.Random(2).sample(words, len(words)))),
        (4, " ".join(words * 2) + " " + NOTICES["bsd"]),
    ]
    spans = (
        scan_licenses(documents(spark, rows))
        .spans.select("doc_id", "label", "start")
        .collect()
    )
    assert sorted(spans) == [
        (4, "bsd", 2 * len(words)),
        (4, "mit", 0),
        (4, "mit", len(words)),
    ]


def test_detects_notice_adjacent_to_repeated_ngram(spark):
    words = terms(NOTICES["mit"])
    # Pad with a repeated n-gram whose seed matches get chained with those of the notice.
    rows = [
        (1, " ".join(words + words[-3:] * 500)),
        (2, " ".join(words[:3] * 500 + words)),
    ]
    spans = scan_licenses(documents(spark, rows)).spans.drop("row", "kind").collect()
    assert sorted(spans) == [
        (1, "mit", 0, len(words), 1),
        (2, "mit", 1500, 1500 + len(words), 1),
    ]


def test_matches_span_passage_boundaries(spark, monkeypatch):
    monkeypatch.setattr(licenses, "PASSAGE_WORDS", 5)
    rows = [
        (n, f"{'é. ' * n}GNU General Public License, {NOTICES['bsd']}; cc-by")
        for n in range(11)
    ]
    rows += [
        (20, None),
        (21, "." * 100_000),
        (22, "a b c d e"),
        (23, "a b c d e f" + " " * 100_000),
    ]
    scan = scan_licenses(documents(spark, rows))
    n_words = len(terms(NOTICES["bsd"]))
    notices = [(n, NOTICE, "bsd", n + 4, n + 4 + n_words, 1.0) for n in range(11)]
    assert_same_rows(
        scan.spans.drop("row").collect(),
        reference_template_matches(rows, TEMPLATES) + notices,
    )
    assert sorted(scan.documents.drop("row").collect()) == [
        (doc_id, len(terms(text))) for doc_id, text in rows
    ]


def test_accepts_dataframe_catalog_of_full_license_texts(spark):
    # Two synthetic 2,000-word licenses; the second is a revision of the first.
    words = make_random_words(random.Random(3), 2000)
    revised = [f"new{i}" if i % 50 == 25 else word for i, word in enumerate(words)]
    catalog_rows = [
        (NOTICE, "v1", " ".join(words)),
        (NOTICE, "v2", " ".join(revised)),
        (NAME, "own", "own license"),
    ] * 2
    catalog_rows += [(NAME, None, "x"), (NAME, "x", None)]
    catalog = create_local_df(
        spark, catalog_rows, "kind string, label string, text string"
    )
    rows = [
        (1, " ".join(["x", *revised[:700], *revised[704:]])),
        (2, " ".join([*words, "own license"])),
    ]
    spans = (
        scan_licenses(documents(spark, rows), catalog)
        .spans.drop("row", "kind")
        .collect()
    )
    assert_same_rows(
        spans,
        [
            (1, "v2", 1, 1997, 0.998),
            (2, "v1", 0, 2000, 1.0),
            (2, "own", 2000, 2002, 1.0),
        ],
    )


def test_custom_templates_work_without_broadcast(spark, set_limits):
    set_limits({BROADCAST_BYTES: 0})
    templates = [
        Template(NAME, "short", "Copyleft"),
        Template(NAME, "echo", "a a a a"),
        Template(NAME, "none", "..."),
    ]
    rows = [(1, "a a a a a b a a a copyleft"), (2, "copyleft"), (3, "nothing")]
    spans = scan_licenses(documents(spark, rows), templates).spans
    assert_same_rows(
        spans.drop("row").collect(), reference_template_matches(rows, templates)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).summary().collect() == []
