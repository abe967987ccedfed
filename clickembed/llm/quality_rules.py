"""Rule-based quality filtering: remove non-prose lines, then flag documents that lose too much text as a result.

All rules are row-level Spark SQL expressions, so no shuffle or Python UDF is needed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.llm.columns import bind_once, with_struct_fields

# Common link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "sitemap",
    "skip to content",
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "powered by",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

SYMBOLS = "[#*$%&|<>]"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SENTENCE_MARK = "[.!?:;…。！？]"
_PUNCTUATION_RUN = r"[!?#*$%&=~^]{2,}"
_MENU_SEPARATOR = r"[|»›•·]|\x20[>/]\x20"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the three line-level rules and the document-level filter."""

    # Navigation: a known label, or a menu with at least two separators and at most this many words per entry.
    max_menu_entry_words: int = 3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Boilerplate: a known phrase in a line of at most this many words.
    max_boilerplate_words: int = 20
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Punctuation: a short line without sentence punctuation, or too many runs such as "!!" or "###" per word.
    min_unpunctuated_words: int = 8
    max_runs_per_word: float = 0.3
    # Maximum fraction of characters that can be removed before the document is rejected.
    max_lost_share: float = 0.4

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule that the line fails, or null. Blank lines always pass."""
        label_pattern = (
            rf"(?iU)\A\W*+(?:{_alternation_pattern(self.navigation_labels)})\W*+\z"
        )
        phrase_pattern = rf"(?iu){_alternation_pattern(self.boilerplate_phrases)}"

        def classify_line(counts: Column) -> Column:
            n_words = counts["words"]
            n_separators = counts["separators"]
            is_menu = (n_separators >= 2) & (
                n_words - n_separators <= self.max_menu_entry_words * (n_separators + 1)
            )
            is_fragment = (n_words < self.min_unpunctuated_words) & ~line.rlike(
                _SENTENCE_MARK
            )
            is_noisy = _count(line, _PUNCTUATION_RUN) > self.max_runs_per_word * n_words
            return (
                F.when(n_words == 0, F.lit(None))
                .when(is_menu | line.rlike(label_pattern), "navigation")
                .when(
                    (n_words <= self.max_boilerplate_words)
                    & line.rlike(phrase_pattern),
                    "boilerplate",
                )
                .when(is_fragment | is_noisy, "punctuation")
            )

        n_words = _count(line, _WORD_PATTERN).alias("words")
        n_separators = _count(line, _MENU_SEPARATOR).alias("separators")
        return bind_once(F.struct(n_words, n_separators), classify_line)


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Append ``clean_text``, the number of lines removed by each rule, ``lost_share`` and ``kept``.

    Lines are split on ``\\n``. ``lost_share`` is the fraction of code points removed, excluding newlines. ``kept`` is
    true if that fraction is within the limit and at least one word remains, so null or empty text gives an empty
    ``clean_text``, a ``lost_share`` of 0 and a false ``kept``. Rows are processed independently, and empty input gives
    empty output. Every line is checked, even in very long texts. Existing columns with the output names are replaced,
    both here and in :func:`with_text_statistics`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rule_names = ["punctuation", "navigation", "boilerplate"]
    output_cols = [
        "clean_text",
        *[f"n_{rule}_lines" for rule in rule_names],
        "lost_share",
        "kept",
    ]

    def summarise_lines(lines: Column) -> Column:
        passed_lines = F.filter(lines, lambda line: line["rule"].isNull())["text"]
        failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_chars = F.aggregate(
            failed_lines, F.lit(0), lambda acc, line: acc + F.length(line["text"])
        )
        removed_fraction = removed_chars / F.greatest(
            F.length(text) - F.size(lines) + 1, F.lit(1)
        )
        removed_counts = [
            F.size(lines) - F.size(F.array_remove(lines["rule"], rule))
            for rule in rule_names
        ]
        is_kept = (removed_fraction <= rules.max_lost_share) & F.exists(
            passed_lines, lambda line: line.rlike(_WORD_PATTERN)
        )
        values = [
            F.array_join(passed_lines, "\n"),
            *[count.cast("long") for count in removed_counts],
            removed_fraction,
            is_kept,
        ]
        return F.struct(
            *[value.alias(name) for name, value in zip(output_cols, values)]
        )

    def annotate_line(line: Column) -> Column:
        return F.struct(line.alias("text"), rules.broken_rule(line).alias("rule"))

    return with_struct_fields(
        docs,
        bind_once(F.transform(F.split(text, "\n"), annotate_line), summarise_lines),
        output_cols,
    )


def with_text_statistics(
    docs: DataFrame, window_words: int = 5, text_col: str = "text"
) -> DataFrame:
    """Append the counts used by document-level rules. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points
    - ``n_symbols``: characters matching :data:`SYMBOLS`
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated n-gram of ``window_words`` words, including its first occurrence
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    output_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def compute_stats(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count(text, SYMBOLS),
            bind_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words, window_words),
        ]
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(output_cols, values)
            ]
        )

    return with_struct_fields(
        docs,
        bind_once(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), compute_stats),
        output_cols,
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based distinct check runs first.
    """
    positions = F.sequence(F.lit(1), F.size(words) - (ngram_size - 1))

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (entry["text"] == prev_entry["text"]) | (
                entry["text"] == next_entry["text"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_if_repeated(ngrams: Column) -> Column:
        entries = F.arrays_zip(ngrams, positions).cast(
            "array<struct<text: string, place: int>>"
        )
        n_covered = bind_once(
            bind_once(F.sort_array(entries), find_duplicate_positions),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    ngrams = F.transform(
        positions,
        lambda position: F.concat_ws(" ", F.slice(words, position, ngram_size)),
    )
    return F.when(
        F.size(words) > ngram_size, bind_once(ngrams, count_if_repeated)
    ).otherwise(0)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
