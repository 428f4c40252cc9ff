"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.names import unique_column_name
from halfstar.llm.batches import Columns, with_computed_columns
from halfstar.llm.deobfuscation import PREFILTER_PATTERN, NormalizedText

SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>"
)


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, in code points. ``disguised`` means it only matches after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex for one kind of PII and a validator that each match must pass."""

    pattern: "regex.Pattern"
    accepts: Callable[[str], bool]

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of valid leftmost non-overlapping matches. Substrings of a rejected match are not retried."""
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if self.accepts(match[0])
        )


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# The lookbehinds do not affect the matches; they stop the search from restarting at each character of a long run.
DETECTORS = {
    "email": Detector(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": Detector(regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": Detector(regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": Detector(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_spans(text: str) -> list[Span]:
    """Return the PII spans found in the raw and the normalized text, ordered by kind and then by position."""
    normalized, spans = NormalizedText(text), []
    for kind, detector in DETECTORS.items():
        matches = [Span(kind, start, end, False) for start, end in detector.find(text)]
        if normalized.text != text:
            covered = bytearray(len(text))
            for span in matches:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
            normalized_matches = {
                normalized.source_span(*span) for span in detector.find(normalized.text)
            }
            matches += [
                Span(kind, start, end, True)
                for start, end in normalized_matches
                if 0 in covered[start:end]
            ]
        spans += sorted(matches)
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the PII that :func:`find_spans` detects in each text.

    Null and empty texts have no spans, long texts are never truncated, and spans of different kinds may overlap.
    Duplicate rows get the same spans, and empty input gives empty output. An existing ``spans`` column is replaced;
    all other columns are preserved.
    """
    return with_computed_columns(
        documents, text, lambda texts: [list(_iter_text_spans(texts))], SPANS_SCHEMA
    )


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace PII in the ``text`` column with placeholders. Everything else is unchanged, including null texts."""
    masked_col = unique_column_name(documents, "masked")

    def mask_batch(texts: pa.Array) -> Columns:
        texts_with_spans = zip(texts, _iter_text_spans(texts))
        return [
            [
                mask_spans(value.as_py(), spans) if spans else None
                for value, spans in texts_with_spans
            ]
        ]

    masked_df = with_computed_columns(
        documents, text, mask_batch, f"{masked_col} STRING"
    )
    return masked_df.withColumn(text, F.coalesce(masked_col, text)).drop(masked_col)


def _iter_text_spans(texts: pa.Array) -> Iterator[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return (
        find_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    )
