"""Regex-based detection of structured PII and per-kind validation of PII spans."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])]) ?\w"
)


class Span(NamedTuple):
    """A labeled text range, given as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if not any(digit in text for digit in string.digits):
        return spans
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, lambda found: _is_card(found, 16)),
        ("phone", _PHONE, lambda found: 8 <= len(_extract_digits(found)) <= 15),
    ):
        spans += [
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        ]
    return spans


def is_plausible_span(kind: str, found: str) -> bool:
    """Check whether tagged text is plausible for its PII kind. Kinds with no rule always pass."""
    digit_count = len(_extract_digits(found))
    match kind:
        case "email":
            return _OBFUSCATED_EMAIL.search(found) is not None
        case "ip":
            return _IP.fullmatch(found) is not None and _is_ip(found)
        case "card":
            return _is_card(found, 14)
        case "phone":
            return 10 <= digit_count <= 15 and digit_count < len(found)
        case "national_id":
            return digit_count == 9 and digit_count < len(found)
        case "secret":
            has_letters_and_digits = digit_count > 0 and any(map(str.isalpha, found))
            is_long_token = len(found) >= 10 and len(found.split()) == 1
            return is_long_token and (
                has_letters_and_digits or found.startswith(KEY_PREFIXES)
            )
    return True


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each domain for linear time on long tokens."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char in string.digits]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(found: str, min_digits: int) -> bool:
    digits = _extract_digits(found)
    return min_digits <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def luhn_sum(digits: list[int]) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
