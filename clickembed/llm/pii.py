"""PII detection and redaction.

For each entity type, a regex finds candidate spans, a validator checks them, and nearby context words raise or lower
their score. Distinctive types pass the score threshold in any context; ambiguous ones need a supporting context word.
"""

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.llm.columns import append_arrow_columns, temp_column_name

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CUE_BONUS, DOUBT_PENALTY = 0.3, 0.2

# Context words that suggest a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "example",
        "invoice",
        "isbn",
        "order",
        "sample",
        "serial",
        "sku",
        "tracking",
        "version",
    }
)

# Context words that boost the score of each entity type.
CARD_CONTEXT_WORDS = frozenset(
    {
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    }
)
PHONE_CONTEXT_WORDS = frozenset(
    {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "telephone",
        "teléfono",
    }
)
EMAIL_CONTEXT_WORDS = frozenset(
    {"contact", "correo", "courriel", "email", "mail", "mailto"}
)
IP_CONTEXT_WORDS = frozenset({"address", "client", "host", "ip", "login"})
IBAN_CONTEXT_WORDS = frozenset(
    {"account", "bank", "compte", "cuenta", "iban", "konto", "transfer"}
)
SSN_CONTEXT_WORDS = frozenset({"security", "social", "ssn", "taxpayer"})
SECRET_CONTEXT_WORDS = frozenset(
    {
        "apikey",
        "auth",
        "bearer",
        "credential",
        "key",
        "passwd",
        "password",
        "secret",
        "token",
    }
)

# Backtracking control verb: if the rest of the pattern fails, the search resumes from this position. This avoids
# retrying at every character of a long run of letters or digits, and does not change the matches.
_SKIP = "(*SKIP)"

_IBAN_PATTERN = r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"


def passes_luhn(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(candidate))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum (ISO 13616)."""
    compact = candidate.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _trim_to_valid_iban(candidate: str) -> str:
    """Strip trailing uppercase words, such as a currency code, from an IBAN candidate."""
    groups = candidate.split(" ")
    return next(
        filter(
            passes_mod_97,
            (" ".join(groups[:count]) for count in range(len(groups), 0, -1)),
        ),
        candidate,
    )


def _looks_random(candidate: str) -> bool:
    """Check for the mix of letters and digits that is typical of generated keys but rare in names."""
    return len(set(candidate)) >= 10 and len(regex.findall(r"[0-9]+", candidate)) >= 3


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _is_card(candidate: str) -> bool:
    return 16 <= len(_extract_digits(candidate)) <= 19 and passes_luhn(candidate)


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15


def _is_ipv4(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _is_ssn(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type. Matches are leftmost and non-overlapping; those failing ``confirm`` are dropped.

    The pattern must not match the empty string, and must also be valid RE2, which is used to prefilter the texts.
    A ``fallback`` recogniser reports only spans that earlier recognisers have not fully covered. ``shorten`` may
    trim the end of a match before validation.
    """

    kind: str
    pattern: str
    score: float
    cues: frozenset[str]
    confirm: Callable[[str], bool] = bool
    fallback: bool = False
    shorten: Callable[[str], str] = str


RECOGNISERS = (
    Recogniser(
        "email",
        rf"[A-Za-z0-9._%+-]+{_SKIP}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        0.9,
        EMAIL_CONTEXT_WORDS,
    ),
    Recogniser(
        "ip", rf"[0-9]+{_SKIP}(?:\.[0-9]+){{3}}", 0.7, IP_CONTEXT_WORDS, _is_ipv4
    ),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])+", 0.8, CARD_CONTEXT_WORDS, _is_card),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, PHONE_CONTEXT_WORDS, _is_phone
    ),
    Recogniser(
        "iban",
        _IBAN_PATTERN,
        0.9,
        IBAN_CONTEXT_WORDS,
        passes_mod_97,
        shorten=_trim_to_valid_iban,
    ),
    # Fallbacks for card and phone numbers that the greedy patterns above merge with an adjacent number.
    Recogniser(
        "card_number",
        r"\b[0-9]{4}(?:[0-9]{12}|(?:[ -][0-9]{4}){3})\b",
        0.6,
        CARD_CONTEXT_WORDS,
        passes_luhn,
        True,
    ),
    Recogniser(
        "phone_number",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.6,
        PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "ipv6",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        0.6,
        IP_CONTEXT_WORDS,
        _is_ipv6,
    ),
    Recogniser(
        "short_card",
        r"\b[3-6](?:[ -]?[0-9]){12,14}\b",
        0.3,
        CARD_CONTEXT_WORDS,
        passes_luhn,
        True,
    ),
    Recogniser(
        "ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", 0.4, SSN_CONTEXT_WORDS, _is_ssn, True
    ),
    Recogniser(
        "local_phone",
        r"\b[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b",
        0.3,
        PHONE_CONTEXT_WORDS,
        _is_phone,
        True,
    ),
    Recogniser(
        "secret",
        r"[A-Za-z0-9_+/-]{24,}=*",
        0.4,
        SECRET_CONTEXT_WORDS,
        _looks_random,
        True,
    ),
)


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Append a ``pii`` column of ``(kind, start, end, score)`` spans, ordered by recogniser and then by start.

    Offsets are zero-based code point positions, end exclusive. Spans of different types may overlap. Null or empty
    text yields an empty array. Rows are processed independently, without a shuffle, and empty input gives empty
    output. Very long texts are scanned in full, in linear time. An existing ``pii`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> dict:
        spans_by_row = _find_pii_spans(texts, recognisers, min_score)
        return {"pii": [spans_by_row.get(row, []) for row in range(len(texts))]}

    return append_arrow_columns(
        docs,
        [text_col],
        "pii array<struct<kind: string, start: int, end: int, score: double>>",
        detect_batch,
    )


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and take the type of the first. Nulls and texts without PII are left unchanged.
    """
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict:
        spans_by_row = _find_pii_spans(texts, recognisers, min_score)
        redacted_by_row = {
            row: _redact(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
        }
        return {redacted_col: [redacted_by_row.get(row) for row in range(len(texts))]}

    redacted_df = append_arrow_columns(
        docs, [text_col], f"{redacted_col} string", redact_batch
    )
    return redacted_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def _find_pii_spans(
    texts: pa.Array, recognisers: Sequence[Recogniser], min_score: float
) -> dict[int, list[tuple]]:
    """Return the detected spans keyed by row index, omitting rows without any."""
    spans_by_row, covered_by_row = {}, {}
    for recogniser in recognisers:
        pattern = regex.compile(recogniser.pattern, regex.ASCII)
        has_match = pc.match_substring_regex(
            texts, recogniser.pattern.replace(_SKIP, "")
        ).fill_null(False)
        for row in np.flatnonzero(has_match).tolist():
            text = texts[row].as_py()
            covered_mask = covered_by_row.setdefault(row, np.zeros(len(text), bool))
            end = 0
            while match := pattern.search(text, end):
                candidate = recogniser.shorten(match[0])
                start = match.start()
                end = match.start() + len(candidate)
                if not recogniser.confirm(candidate) or (
                    recogniser.fallback and covered_mask[start:end].all()
                ):
                    continue
                score = _score_in_context(recogniser, text, start, end)
                if score >= min_score:
                    spans_by_row.setdefault(row, []).append(
                        (recogniser.kind, start, end, score)
                    )
                    covered_mask[start:end] = True
    return spans_by_row


def _score_in_context(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(regex.findall(r"\p{L}+", context.lower()))
    score = (
        recogniser.score
        + CUE_BONUS * bool(words & recogniser.cues)
        - DOUBT_PENALTY * bool(words & NEGATIVE_CONTEXT_WORDS)
    )
    return round(min(max(score, 0.0), 1.0), 6)


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
