"""Extraction of PII mentions from a single text: rule matches, other candidate identifiers and their context patterns."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# PII regexes. The lookbehinds do not affect matches; they keep the search linear on very long words.
_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: groups of digits, or tokens of at least six characters containing a digit or an at sign.
_CANDIDATE = re.compile(
    r"""(?<![\w@.%+/\[\]-]) (?:
        [(+]?[0-9][0-9\ ().-]{5,40}[0-9] (?![\w@])
      | (?=[\w.%+/-]{0,128}? (?:[0-9@]|\[at\])) \w[\w@.%+/\[\]-]{4,126}\w (?![\w@])
    )""",
    re.VERBOSE,
)
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"[0-9]+")
_CONTEXT_CHARS = 80


class Mention(NamedTuple):
    """A text span with offsets in code points. ``kind`` is None unless a rule matched it."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]


def mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus the candidate identifiers that do not overlap any of them."""
    if (
        "@" not in text
        and "[at]" not in text
        and not any(digit in text for digit in "0123456789")
    ):
        return []
    spans: list[tuple[int, int, str | None]] = sorted(_find_rule_matches(text))
    starts = [span[0] for span in spans]
    running_max_end = [0, *accumulate((span[1] for span in spans), max)]
    for candidate in _CANDIDATE.finditer(text):
        if running_max_end[bisect_left(starts, candidate.end())] <= candidate.start():
            spans.append((*candidate.span(), None))
    return [
        Mention(
            start,
            end,
            kind,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _find_rule_matches(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation. Invalid matches are not retried."""
    pos = 0 if "@" in text else len(text)
    while email := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield *email.span(), "email"
        pos = email.end()
    for kind, regex, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _is_ip_address(value: str) -> bool:
    return all(
        (len(octet := raw_octet.lstrip("0")), octet) <= (3, "255")
        for raw_octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns such as ``call me on <>`` from nearby tokens on the span's line, with numbers normalised to 0."""

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))

    before = tokenize(text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2])
    after = tokenize(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    return [
        " ".join([*before[len(before) - left :], "<>", *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    ]
