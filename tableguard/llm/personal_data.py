"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again on the output of the :mod:`deobfuscation` transducers. Spans found in
the deobfuscated text are mapped back through each transducer to their original offsets.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tableguard.llm.columns import text_or_empty
from tableguard.llm.deobfuscation import TRANSDUCERS, Transducer
from tableguard.llm.flat_text import sanitize_utf8

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}\Z")
# Prefilter: every valid IP, card or phone number lies within such a sequence, so only these need to be searched.
_NUMERIC_SEQUENCE = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add a ``personal_data`` column: an array of structs with ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets are zero-based, end-exclusive code point positions in the original text. Spans are sorted by start, then
    in ``KINDS`` order. Matches of each kind are leftmost and non-overlapping, and a match that fails validation is
    discarded entirely: IP octets must be at most 255, card numbers need 14 to 19 digits that pass the Luhn check, and
    phone numbers need a leading plus and 10 to 15 digits. Matches in the original text are always retained;
    ``disguised`` flags the additional matches found after deobfuscation.

    Null or empty text yields no spans. Texts are scanned in full, in linear time. Rows are processed independently,
    so duplicate rows and null ids are preserved. An existing ``personal_data`` column is overwritten. Empty input
    returns an empty result.
    """

    @arrow_udf("ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "disguised": pa.bool_(),
            }
        )
        return pa.array(
            [find_spans(text.as_py(), transducers) for text in sanitize_utf8(texts)],
            pa.list_(span_type),
        )

    return docs.withColumn("personal_data", find_spans_udf(text_or_empty()))


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for span in find_spans(text, transducers):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    @arrow_udf("STRING")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(text.as_py()) for text in sanitize_utf8(texts)], texts.type
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), redact_udf(text_or_empty()))
    )


def find_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the sorted personal data spans in a single text."""
    spans = list(_detect(text))
    obfuscated_spans = list(_detect_disguised(text, transducers))
    for kind in {span.kind for span in obfuscated_spans}:
        # An e-mail address may be partly obfuscated, but a number that is valid in the original text is complete.
        covered = bytearray(len(text))
        is_duplicate = all if kind == "email" else any
        for span in spans + obfuscated_spans:
            if span.kind == kind and not is_duplicate(covered[span.start : span.end]):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                if span.disguised:
                    spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _detect_disguised(text: str, transducers: Sequence[Transducer]) -> Iterator[Span]:
    def map_to_source_span(kind: str, start: int, end: int) -> Span:
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        return Span(kind, start, end, disguised=True)

    rewrites, deobfuscated = [], text
    for transducer in transducers:
        if (rewritten := transducer.apply(deobfuscated)).edits:
            rewrites.append(rewritten)
            deobfuscated = rewritten.text
    if not rewrites:
        return
    for kind, start, end, _ in _detect(deobfuscated):
        if kind != "email" or _TOP_LEVEL_DOMAIN.search(deobfuscated, start, end):
            yield map_to_source_span(kind, start, end)
    # Ten or more spelled-out digits strongly suggest an obfuscated phone number, so no leading plus is required.
    for match in _CARD.finditer(deobfuscated):
        if _is_phone(match[0]) and not _is_card(match[0]):
            span = map_to_source_span("phone", *match.span())
            if sum(map(str.isalpha, text[span.start : span.end])) > len(match[0]):
                yield span


def _detect(text: str) -> Iterator[Span]:
    # Match e-mail addresses outwards from the @. A regex starting with the local part would be quadratic on long words.
    cursor = 0
    for match in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        is_email = match[1] is not None and start < match.start()
        cursor = match.end() if is_email else match.start() + 1
        if is_email:
            yield Span("email", start, cursor)
    for candidate in _NUMERIC_SEQUENCE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(text, *candidate.span())
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(number: str) -> bool:
    octets = [octet.lstrip("0") for octet in number.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= sum(map(str.isdigit, number)) <= 15
