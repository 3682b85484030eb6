"""Text deobfuscation transducers that track the source offset of each output character."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII look-alikes.
_HOMOGLYPH_MAP = {
    **str.maketrans("асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijopqswxyABCEHIJKMOPSTXY"),
    **str.maketrans("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    **str.maketrans("‐‒–−·。", "----.."),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
_DIGIT = "(?:" + "|".join(_DIGITS) + r")\b"
_AT, _DOT = "(?:at|arobase|arroba)", "(?:dot|punkt|punto)"
_OPEN, _CLOSE = r" ?[(\[{<] ?", r" ?[)\]}>] ?"
_BRACKETED_DOT = rf"{_OPEN}(?:{_DOT}|point|\.){_CLOSE}"
_COMPOUND_MAILBOX, _LONGEST_MAILBOX = (
    re.compile(r"(?i)(?<![\w.@])[a-z][a-z0-9]*+(?:[._][a-z0-9]++)++\Z"),
    64,
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class RewrittenText(NamedTuple):
    """A transducer's output ``text`` and the edits that produced it."""

    text: str
    edits: list[_Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the input span that corresponds to ``text[start:end]``."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self.edits, position, key=lambda edit: edit.start)
        if n_prior_edits:
            edit = self.edits[n_prior_edits - 1]
            if position < edit.end:
                return edit.source_start, edit.source_end
            position += edit.source_end - edit.end
        return position, position + 1


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> RewrittenText:
        edits, offset = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset
            output = self.output(match)
            if output != match[0]:
                edits.append(
                    _Edit(
                        match.start() + offset,
                        match.start() + offset + len(output),
                        *match.span(),
                    )
                )
                offset += len(output) - len(match[0])
            return output

        return RewrittenText(self.pattern.sub(replace, text), edits)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_MAP)
    return normalized if normalized.isascii() else character


def _normalize_digit(match: re.Match) -> str:
    digit = _DIGITS.get(match[1].lower())
    return match[0] if digit is None else digit


def _normalize_symbol(match: re.Match) -> str:
    if match.lastgroup == "maybe_at":
        preceding_text = match.string[
            max(match.start() - _LONGEST_MAILBOX, 0) : match.start()
        ]
        return "@" if _COMPOUND_MAILBOX.search(preceding_text) else match[0]
    return {"dot": ".", "at": "@", "plus": "+"}[match.lastgroup]


# Convert homoglyphs, full-width and circled characters, and non-ASCII digits to ASCII. Strip invisible characters.
HOMOGLYPHS = Transducer(re.compile(r"[^\x00-\x9f\xc0-\xff]"), _normalize_character)

# Convert spelled-out digits to numerals, merging consecutive digits into one number.
SPELLED_DIGITS = Transducer(
    re.compile(rf"(?i)\b({_DIGIT})(?:(?:,? |-)(?={_DIGIT}))?"), _normalize_digit
)

# A bare "at" only counts as "@" if the domain is also obfuscated or the local part is compound (e.g. "jane.doe").
AT_AND_DOT = Transducer(
    re.compile(
        rf"(?i)(?=[ (\[{{<_p])(?:(?P<dot>{_BRACKETED_DOT}| {_DOT} |_dot_)"
        rf"|(?P<at>{_OPEN}(?:{_AT}|@){_CLOSE}|_at_| @ | {_AT} (?=[a-z0-9.-]++(?: {_DOT} |{_BRACKETED_DOT})))"
        rf"|(?P<maybe_at> {_AT} (?=[a-z0-9-]++\.[a-z][a-z0-9.-]*+(?![\w@%+])))"
        r"|(?P<plus>\bplus (?=[0-9])))"
    ),
    _normalize_symbol,
)

TRANSDUCERS = (HOMOGLYPHS, SPELLED_DIGITS, AT_AND_DOT)
