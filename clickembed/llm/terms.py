"""Tokenise text into terms: maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

No other characters are case-folded, so tokenisation does not depend on the locale or Unicode version.
"""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickembed.llm.words import NON_ASCII, byte_set

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
TERM_PATTERN = f"[^{_SEPARATORS}]+"

# Lookup tables that apply the same tokenisation rules in tasks that work on UTF-8 bytes.
TERM_BYTES = byte_set((string.ascii_letters + string.digits).encode() + NON_ASCII)
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def extract_terms(text: Column | str) -> Column:
    """Return the terms of a text in order, including duplicates. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def split_into_passages(text: Column | str, n_terms: int, overlap: int) -> Column:
    """Split a text into passages that start every ``n_terms`` terms and overlap the next by ``overlap`` terms.

    A null text, or one too short to split, is returned as a single passage. A long text with no terms yields none.
    """
    term_regex = f"(?:[^{_SEPARATORS}]++[{_SEPARATORS}]*+)"
    passages = F.regexp_extract_all(
        text,
        F.lit(
            f"(?=({term_regex}{{1,{n_terms + overlap}}}+)){term_regex}{{1,{n_terms}}}+"
        ),
        1,
    )
    return F.when(F.octet_length(text) > 2 * n_terms, passages).otherwise(F.array(text))
