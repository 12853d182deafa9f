"""Rule-based PII detection using regular expressions and validators."""

import re
from collections.abc import Callable

Span = tuple[str, int, int]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in match[0] if digit.isdigit()]
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= sum(map(str.isdigit, match[0])) <= 15


# PII kind -> (required character, regex, validator). The optional domain and the lookbehind give
# the same results as the naive patterns, but avoid rescanning long runs of characters.
_RULES: dict[str, tuple[str, re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1] is not None,
    ),
    "ip": (".", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding invalid ones."""
    return [
        (kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def fails_validation(kind: str, value: str) -> bool:
    """Return whether `value` matches the regex for `kind` but fails its validator."""
    if kind not in _RULES:
        return False
    required_char, pattern, is_valid = _RULES[kind]
    match = required_char in value and pattern.fullmatch(value)
    return bool(match) and not is_valid(match)
