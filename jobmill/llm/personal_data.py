"""Regex-based detection of personal data (PII): email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex

# After a failed attempt, (*SKIP) resumes the search past the leading run of characters. No match can start inside that
# run, so results are unchanged and the search stays linear on very long words.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)
# Every match of every pattern contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_NOT_DIGITS = regex.compile("[^0-9]+")
_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A code point range `[start, end)` and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def find_personal_data(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start, then `KINDS` order."""
    spans = [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_plausible(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical `kind:value` key for the span, ignoring number formatting and case."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGITS.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"


def replace_spans(text: str, spans: list[Span]) -> str:
    """Replace `spans`, which must be sorted by start. Overlapping spans are merged and use the first replacement."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], span.replacement]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = _NOT_DIGITS.sub("", value)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(_DOUBLED_DIGIT_SUMS[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0
