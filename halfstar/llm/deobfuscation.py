"""Normalize obfuscated email addresses and numbers while tracking source character offsets.

Text passes through a cascade of transducers. Each rewrites the matches of one pattern and
records its edits, so any span of the result can be mapped back to the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

# Maps Cyrillic and Greek letters and some punctuation to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ",
            "ABEKMHOPCTYXSIJaeopcyxsijhdqw",
            strict=True,
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu", strict=True)),
    **dict(zip("‐‑‒–−。｡", "-----..", strict=True)),
}
LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# Words for the digits zero to nine, by language.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
}
WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES.values()
    for digit, name in enumerate(names)
} | {"oh": "0"}
REPEAT_MULTIPLIERS = {"double": 2, "triple": 3}

_ENGLISH_DIGIT = f"(?:{'|'.join(DIGIT_NAMES['en'])})"
_SPOKEN_DIGIT = f"(?:(?:{'|'.join(REPEAT_MULTIPLIERS)}) )?(?:{'|'.join(WORD_TO_DIGIT)})"
# Some digit names are also common words ("oh", "un", "null"), so all but the ten English ones require three in a row.
_SPELLED_NUMBER = rf"\b(?:{_SPOKEN_DIGIT}(?:(?:[ -]{_SPOKEN_DIGIT}){{2,}}|(?:, {_SPOKEN_DIGIT}){{2,}})|{_ENGLISH_DIGIT}(?:[ -]{_ENGLISH_DIGIT})?)\b"
_BRACKETED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
_OBFUSCATED_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| {1,3}dot {1,3})"
_JOINED_DOT = r"[_-]dot[_-]"
_DOMAIN = r"[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){0,8}"
# Match a bare "at" only before a domain whose dot is also obfuscated, and not in prose such as "at the dot matrix".
_BARE_AT = rf" {{1,3}}at {{1,3}}(?!(?:a|the|this|that) dot )(?={_DOMAIN}{_OBFUSCATED_DOT}[a-z])"
_JOINED_AT = rf"[_-]at[_-](?={_DOMAIN}{_JOINED_DOT}[a-z])"

# RE2 pattern that matches any text that contains a digit or an at sign, or could contain one after normalization.
PREFILTER_PATTERN = (
    r"[0-9@]|[^\x00-\x7F\x{C0}-\x{12F}]|"
    rf"(?i:{_SPELLED_NUMBER}|{_BRACKETED_AT}|{_OBFUSCATED_DOT}|{_JOINED_DOT}| at [a-z0-9-]+\.[a-z0-9-])"
)


class Edit(NamedTuple):
    """A replacement of ``source[source_start:source_end]`` with ``result[start:end]``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of ``rewrite``."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, source: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits applied, in order."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, source), edits


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _words_to_digits(match: re.Match) -> str:
    words = re.split("[ ,-]+", match[0].lower())
    word_pairs = (
        (previous, word)
        for previous, word in pairwise(["", *words])
        if word not in REPEAT_MULTIPLIERS
    )
    return "".join(
        WORD_TO_DIGIT.get(word, word) * REPEAT_MULTIPLIERS.get(previous, 1)
        for previous, word in word_pairs
    )


def _rewrite_bare_at(match: re.Match) -> str:
    """Rewrite "at" in ``j.doe at example.org`` or ``jane AT example.org``, but not in ``look at example.org``."""
    local_part = re.search(
        r"[A-Za-z0-9._%+-]*\Z", match.string[max(0, match.start() - 64) : match.start()]
    )[0]
    is_username = (
        re.search(r"[A-Za-z][._]?[0-9]|[A-Za-z][._][A-Za-z]{2}", local_part)
        and local_part[-1].isalnum()
    )
    return (
        "@" if is_username or match[0] == " AT " and local_part.islower() else match[0]
    )


TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7F\xC0-\u012F]"), _normalize_character),
    Transducer(re.compile(_SPELLED_NUMBER, re.IGNORECASE), _words_to_digits),
    Transducer(
        re.compile(r"(?<=[0-9])[OoIl]{1,3}(?=[0-9])"),
        lambda match: match[0].translate(LETTER_TO_DIGIT),
    ),
    Transducer(re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda _: "+"),
    Transducer(
        re.compile(rf"{_BRACKETED_AT}| @ |{_BARE_AT}|{_JOINED_AT}", re.IGNORECASE),
        lambda _: "@",
    ),
    Transducer(
        re.compile(rf" at (?={_DOMAIN}\.[a-z]{{2}})", re.IGNORECASE), _rewrite_bare_at
    ),
    Transducer(
        re.compile(f"{_OBFUSCATED_DOT}|{_JOINED_DOT}", re.IGNORECASE), lambda _: "."
    ),
)


class NormalizedText:
    """Text with homoglyphs, invisible characters, spelled-out digits and obfuscated at signs and dots normalized."""

    def __init__(self, source: str):
        self.text, self._layers = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the source."""
        for edits in reversed(self._layers):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    index = bisect_right(edits, position, key=attrgetter("start"))
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    position += edit.source_end - edit.end
    return position, position + 1
