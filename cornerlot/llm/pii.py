"""Detection and redaction of e-mail addresses, IP addresses, card numbers and phone numbers, even if obfuscated."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.llm.batches import cache_per_worker, with_batch_columns
from cornerlot.llm.deobfuscation import Deobfuscator

PII_KINDS = ("email", "ip", "card", "phone")

# The look-behinds prevent restarting inside a run that has already failed to match, which keeps every scan linear.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = regex.compile("[0-9]")

# The digit sum of each doubled digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_SPANS_SCHEMA = (
    "pii_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("disguised", pa.bool_()),
    ]
)


class Span(NamedTuple):
    """A PII match at ``text[start:end]``. ``disguised`` marks matches found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``: every ``Span`` in each text, with code point offsets, sorted by start and then ``PII_KINDS`` order.

    Each row is scanned independently and in full. NULL and empty texts have no spans.
    """
    get_deobfuscator = cache_per_worker(docs.sparkSession, Deobfuscator)

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        spans = [
            find_spans(text or "", get_deobfuscator()) for text in texts.to_pylist()
        ]
        return {"pii_spans": pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))}

    return with_batch_columns(
        docs, F.make_valid_utf8(F.col("text").cast("string")), scan_batch, _SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame, placeholder: str = "[{kind}]") -> DataFrame:
    """Replace the PII in ``text`` with placeholders such as ``[EMAIL]`` and ``[IP]``, and add ``pii_spans``.

    Span offsets refer to the original text. Overlapping spans share the placeholder of the first. All
    other characters are unchanged, and a NULL text stays NULL.
    """
    get_deobfuscator = cache_per_worker(docs.sparkSession, Deobfuscator)

    def redact_batch(texts: pa.Array) -> dict[str, pa.Array]:
        originals = texts.to_pylist()
        spans = [find_spans(text or "", get_deobfuscator()) for text in originals]
        redacted = [
            _replace(text, text_spans, placeholder) if text_spans else text
            for text, text_spans in zip(originals, spans)
        ]
        return {
            "text": pa.array(redacted, texts.type),
            "pii_spans": pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        }

    return with_batch_columns(
        docs,
        F.make_valid_utf8(F.col("text").cast("string")),
        redact_batch,
        f"text STRING, {_SPANS_SCHEMA}",
    )


def find_spans(text: str, deobfuscator: Deobfuscator) -> list[Span]:
    """Return the PII spans in ``text``, including those found only after deobfuscation.

    An obfuscated match is reported only if it covers a character that no plain match does.
    """
    spans = list(_find_plain_spans(text))
    normalised = deobfuscator.normalise(text)
    if normalised.text != text:
        uncovered_mask = bytearray(b"\1") * len(text)
        for _, start, end, _ in spans:
            uncovered_mask[start:end] = bytes(end - start)
        for normalised_span in _find_plain_spans(normalised.text):
            start, end = normalised.source_span(
                normalised_span.start, normalised_span.end
            )
            if any(uncovered_mask[start:end]):
                spans.append(Span(normalised_span.kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not retried."""
    has_digit = _DIGIT.search(text) is not None
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return (
        12 <= len(digits) <= 19
        and (
            sum(digits[::2])
            + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2])
        )
        % 10
        == 0
    )


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    pieces, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            pieces += text[cursor:start], placeholder.format(kind=kind.upper())
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]
