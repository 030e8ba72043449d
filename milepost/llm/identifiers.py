"""Detect fixed-format personal identifiers (PII) and other candidate identifiers in a single text."""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Match only from the first digit of a run; retrying from later digits would take quadratic time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate contains digits (optionally grouped) or an at sign (optionally obfuscated, as in "[at]").
_CANDIDATE_ANCHOR = re.compile(r"[0-9@]|[\[(]at[\])]")
_CANDIDATE_PREFIX = re.compile(r"[\w.%+/-]*")
_CANDIDATE_SUFFIX = re.compile(
    r"(?: ?[\[(](?:at|dot)[\])] ?|(?<=[0-9])[ ()]{1,2}(?=[0-9])|[\w.%+/@:-])++"
)
_MIN_CANDIDATE_LENGTH = 6

IDENTIFIER_PREFILTER = _CANDIDATE_ANCHOR.pattern


def find_seed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, kind) for email and IPv4 addresses, payment cards and international phone numbers.

    Each kind is matched independently, using leftmost non-overlapping matches. A match that fails validation is not
    retried.
    """
    min_start = prev_at_pos = 0
    for match in _AT_DOMAIN.finditer(text):
        min_start = max(min_start, prev_at_pos)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        prev_at_pos = match.start()
        if start < match.start():
            yield start, match.end(), "email"
            min_start = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for every substring that looks like an identifier, whether or not its format is known.

    Candidates have at least six characters and no maximum length. The backward search for a candidate's start stops
    at the end of the previous match, which keeps the scan linear.
    """
    end = 0
    while anchor := _CANDIDATE_ANCHOR.search(text, end):
        start, min_start = anchor.start(), end
        start -= len(anchor[0]) > 1 and start > min_start and text[start - 1] == " "
        start -= _CANDIDATE_PREFIX.match(text[min_start:start][::-1]).end()
        end = _CANDIDATE_SUFFIX.match(text, anchor.start()).end()
        start -= start > min_start and text[start - 1] == "(" and ")" in text[start:end]
        candidate = text[start:end].rstrip(" ./:-")
        trimmed = candidate.lstrip("./%-")
        if len(trimmed) >= _MIN_CANDIDATE_LENGTH:
            yield start + len(candidate) - len(trimmed), start + len(candidate)


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(number: str) -> bool:
    return 10 <= sum(map(str.isdigit, number)) <= 15
