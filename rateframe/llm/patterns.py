"""Personal data with a fixed format: e-mail and network addresses, card and phone numbers."""

from __future__ import annotations

import re

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number is only tried from its first digit, which keeps long runs of digits linear
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end fits the others."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def formatted_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches, by kind, then start; ends are exclusive.

    Matches of one kind do not overlap. An address part above 255, a card number of other
    than 16 to 19 digits or with a wrong check digit, and a phone number of other than 8 to
    15 digits drop the match."""
    found = _emails(text)
    found += [("ip", *match.span()) for match in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in match[0].split("."))]
    found += [("card", *match.span()) for match in _CARD.finditer(text)
              if 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits)]
    found += [("phone", *match.span()) for match in _PHONE.finditer(text) if 8 <= len(_digits(match[0])) <= 15]
    return found
