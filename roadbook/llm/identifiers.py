"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The first two patterns also consume prefixes that lead to no full match. Otherwise the regex engine would retry from
# each character, which takes quadratic time. Only matches that capture the ``rest`` group count.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9][0-9]*+(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Identifier(NamedTuple):
    """A PII match with its kind, code point offsets (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost matches that pass validation, ordered by kind and start. Different kinds may overlap."""
    has_digit = _DIGIT_PATTERN.search(text) is not None
    may_contain = {
        "email": "@" in text,
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit,
    }
    return [
        Identifier(kind, match.start(), match.end(), value)
        for kind in KINDS
        if may_contain[kind]
        for match in _PATTERNS[kind].finditer(text)
        if match["rest"] and (value := _validate_and_normalise(kind, match[0]))
    ]


def _validate_and_normalise(kind: str, raw_value: str) -> str | None:
    if kind == "email":
        return raw_value.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in raw_value.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = "".join(_DIGIT_PATTERN.findall(raw_value))
    if kind == "card":
        return digits if 16 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return digits if 8 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
