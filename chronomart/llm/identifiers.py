"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# The EMAIL and IP suffix groups are optional, and matches without them are discarded afterwards. This finds
# the same addresses as requiring the suffix, but keeps the search linear on long runs of prefix characters.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = "0123456789"

# Listed in tie-break order for spans with the same start offset.
IDENTIFIER_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A half-open range [`start`, `end`) of code point offsets."""

    kind: str
    start: int
    end: int


def find_identifier_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, sorted by start. Different kinds may overlap."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in EMAIL.finditer(text) if match[1]
        ]
    if any(digit in text for digit in DIGITS):
        spans += [
            Span("ip", *match.span())
            for match in IP.finditer(text)
            if match[1] and _is_ip_address(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        spans += [
            Span("phone", *match.span())
            for match in PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ]
    return sorted(spans, key=lambda span: span.start)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(digits: list[int]) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
